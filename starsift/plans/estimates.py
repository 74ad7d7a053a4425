"""Approximate aggregations using fixed-size, mergeable sketches that are robust to data skew."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
)

from starsift.plans.selection import with_polarity
from starsift.plans.statistics import DIMENSIONS
from starsift.plans.texts import explode_sentences

# 2^14 registers give distinct counts a standard error of 0.8%. Small sets use far less memory.
_HLL_PRECISION = 14

# Merge megabyte-sized sketches in two stages so that no task receives one from every partition.
_MERGE_BRANCHES = 512


def build_delivery_sketches(reviews: DataFrame) -> DataFrame:
    """Compute the row count and customer and product HyperLogLog sketches per ``delivered_on``."""
    sketches = (
        _hll_sketch(key).alias(f"{dimension}s") for dimension, key in DIMENSIONS.items()
    )
    return reviews.groupBy("delivered_on").agg(count("*").alias("n_reviews"), *sketches)


def distinct_key_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative distinct customers and products from the sketches."""
    cumulative_window = Window.orderBy(
        "delivered_on"
    )  # Unpartitioned: one row per delivery date.
    names = [f"{dimension}s" for dimension in DIMENSIONS]
    sketch_cols = {name: col(name) for name in names}
    sketch_cols |= {
        f"{name}_to_date": hll_union_agg(name).over(cumulative_window) for name in names
    }
    estimates = (
        hll_sketch_estimate(s).alias(f"approx_{name}")
        for name, s in sketch_cols.items()
    )
    return sketches.select("delivered_on", "n_reviews", *estimates)


def estimate_frequent_sentences(
    reviews: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Estimate the weights of sentences with at least ``min_share`` of a polarity's occurrences.

    A frequent-items sketch avoids shuffling every distinct sentence. It is sized to keep the
    estimation error below a quarter of ``min_share``, so a sentence with less than half that
    share is never returned.
    """
    max_results = lit(math.ceil(2 / min_share))
    max_tracked = lit(math.ceil(16 / min_share))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("sentence"), max_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        explode_sentences(with_polarity(reviews), ["polarity"])
        .groupBy("polarity", spark_partition_id() % _MERGE_BRANCHES)
        .agg(partial_sketch.alias("sketch"), count("*").alias("n_total"))
        .groupBy("polarity")
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .withColumn(
            "leaders",
            call_function("approx_top_k_estimate", col("sketch"), max_results),
        )
        .select(
            "polarity", inline("leaders").alias("sentence", "approx_weight"), "n_total"
        )
        .filter(col("approx_weight") >= 0.75 * min_share * col("n_total"))
    )


def estimate_tag_reach(tag_uses: DataFrame) -> DataFrame:
    """Return each tag's use count and its approximate distinct owner and photo counts."""

    def estimate_distinct(column: str) -> Column:
        return least(hll_sketch_estimate(_hll_sketch(column)), count("*"))

    return tag_uses.groupBy("tag").agg(
        count("*").alias("n_uses"),
        estimate_distinct("owner").alias("approx_owners"),
        estimate_distinct("photo_id").alias("approx_photos"),
    )


def _hll_sketch(column: str) -> Column:
    # HLL sketches ignore nulls and empty strings. The prefix makes each count as a distinct value.
    return hll_sketch_agg(concat_ws("=", lit("v"), column), _HLL_PRECISION)
