"""Checking the vectors that an outside encoder delivered against the reviews they are for.

Rows match by ``review_id`` alone, compared exactly. Each row gets the first outcome that applies:

* a vector row is ``no_vector`` (null), ``wrong_length``, ``not_finite`` (it holds a null, NaN or
  infinity), ``all_zero``, ``no_review`` (its id is null or unknown) or ``usable``;
* a review is ``no_id``, ``no_body`` (null), ``encoded`` (it has a usable vector row), ``failed``
  (it has only others) or ``pending``.

Only ids are shuffled to compare the tables. Repeated rows stay, and are never multiplied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    when,
)

from starsift.functions.names import named, make_unique_name
from starsift.operators.skew import lookup_join
from starsift.sources.scratch import materialize

STATUS_USABLE = "usable"
STATUSES_TO_ENCODE = ("failed", "pending")

_ROW_OVERHEAD_BYTES = 64


def vector_invalid_reason(vector: Column, dimensions: int) -> Column:
    """The first reason why no distance can be measured from a vector; null if there is none."""
    highest = array_max(vector)
    lowest = array_min(vector)
    # NaN is greater than infinity. The search for it gives null if it only meets a null instead.
    has_no_gap = array_contains(vector, lit(float("nan")).cast("float")).isNotNull()
    is_finite = has_no_gap & (highest < float("inf")) & (lowest > float("-inf"))
    return (
        when(vector.isNull(), "no_vector")
        .when(array_size(vector) != dimensions, "wrong_length")
        .when(~is_finite, "not_finite")
        .when((highest == 0) & (lowest == 0), "all_zero")
    )


class Reconciliation:
    """Compares the ids of two tables, now. ``vectors`` has a ``review_id`` and an ``embedding``."""

    def __init__(self, vectors: DataFrame, reviews: DataFrame, dimensions: int = 512):
        self._vectors, self._reviews = vectors, reviews
        self._fault = vector_invalid_reason(col("embedding"), dimensions)
        checked = vectors.select("review_id", "product_id", self._fault.alias("fault"))
        self._checked = materialize(checked)
        self._delivered = materialize(
            self._checked.select("review_id", col("fault").isNull(), lit(False))
            .union(reviews.select("review_id", lit(None), lit(True)))
            .toDF("review_id", "is_sound", "is_known")
            .groupBy("review_id")
            .agg(
                bool_or("is_sound").alias("is_sound"),
                bool_or("is_known").alias("is_known"),
            )
            .dropna()
        )
        n_bytes = F.sum(_ROW_OVERHEAD_BYTES + octet_length("review_id"))
        self._n_bytes = dict(self._delivered.groupBy("is_known").agg(n_bytes).collect())

    def counts(self) -> DataFrame:
        """The ``n_rows`` per ``side``, ``product_id`` and ``outcome``; every row counts once."""
        vectors, vector_outcome = self._judge_vectors(self._checked, col("fault"))
        written = when(col("review_body").isNotNull(), "").alias("review_body")
        reviews, outcome = self._judge_reviews(
            self._reviews.select("review_id", "product_id", written)
        )
        return (
            vectors.select(lit("vector"), "product_id", vector_outcome)
            .union(reviews.select(lit("review"), "product_id", outcome))
            .toDF("side", "product_id", "outcome")
            .groupBy("side", "product_id", "outcome")
            .agg(count("*").alias("n_rows"))
        )

    def quarantine(self) -> DataFrame:
        """The vector rows that are not usable, unchanged, followed by their ``outcome``."""
        columns = self._vectors.columns
        judged, outcome = self._judge_vectors(self._vectors, self._fault)
        reason = outcome.alias(make_unique_name("outcome", columns))
        return judged.filter(outcome != STATUS_USABLE).select(
            *map(named, columns), reason
        )

    def to_encode(self) -> DataFrame:
        """The failed and pending reviews, unchanged."""
        judged, outcome = self._judge_reviews(self._reviews)
        return judged.filter(outcome.isin(*STATUSES_TO_ENCODE)).select(
            *map(named, self._reviews.columns)
        )

    def _judge_vectors(
        self, rows: DataFrame, fault: Column
    ) -> tuple[DataFrame, Column]:
        """Looks for the ids without a review. They are usually few, so that no vector moves."""
        joined, orphan = self._with_soundness(rows, is_known=False)
        is_lost = col("review_id").isNull() | orphan.isNotNull()
        return joined, coalesce(
            fault, when(is_lost, "no_review").otherwise(STATUS_USABLE)
        )

    def _judge_reviews(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        joined, is_sound = self._with_soundness(rows, is_known=True)
        return joined, (
            when(col("review_id").isNull(), "no_id")
            .when(col("review_body").isNull(), "no_body")
            .when(is_sound, "encoded")
            .when(~is_sound, "failed")
            .otherwise("pending")
        )

    def _with_soundness(
        self, rows: DataFrame, is_known: bool
    ) -> tuple[DataFrame, Column]:
        """Join the known or unknown delivered ids: does one have a sound vector? Null if absent."""
        name = make_unique_name("is_sound", rows.columns)
        ids = self._delivered.filter(col("is_known") == is_known).select(
            "review_id", "is_sound"
        )
        n_bytes = self._n_bytes.get(is_known, 0)
        return lookup_join(
            rows, ids.toDF("review_id", name), ["review_id"], n_bytes
        ), col(name)
