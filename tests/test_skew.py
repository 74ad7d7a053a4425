"""Tests that skewed groups are sharded without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    rand,
    row_number,
    when,
)

from starsift import settings
from starsift.operators import histograms
from starsift.operators.ranking import number_rows
from starsift.operators.skew import SHARD, HotGroups, salted_join
from starsift.sources.scratch import materialize
from tests.compare import assert_rows


@pytest.fixture
def rows(spark):
    """Return skewed data: 1/3 duplicates of one row, 1/6 null keys, the rest small groups."""
    n = col("id")
    key = when(n % 3 == 0, "hot").when(n % 6 != 1, (n % 200).cast("string"))
    value = when(n % 3 == 0, 0).otherwise(n % 50)
    return spark.range(0, 1200, 1, 16).select(key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_keys", [100, 1])
def test_salted_join_matches_unsalted_join(
    rows, tight_limits, set_limit, how, broadcast_keys
):
    set_limit(settings.BROADCAST_KEYS, broadcast_keys)
    lookup = rows.where(~col("key").eqNullSafe("2")).groupBy("key").count()
    assert_rows(
        salted_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how).collect()
    )


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(rows):
    with pytest.raises(ValueError, match="right"):
        salted_join(rows, rows.select("key").distinct(), ["key"], "right")


def test_duplicate_rows_and_null_keys_are_distributed_across_shards(rows, tight_limits):
    shard_sizes = (
        HotGroups.find(rows, ["key"]).shard(rows).groupBy("key", SHARD).count()
    )
    assert shard_sizes.agg(F.max("count")).first()[0] == 25


def test_row_by_row_sharding_splits_duplicates_regardless_of_order(rows, tight_limits):
    hot_groups = HotGroups.find(rows, ["key"])
    first, second = (
        hot_groups.shard(
            materialize(rows.coalesce(1).sortWithinPartitions(rand(seed))),
            row_by_row=True,
        ).repartition(SHARD)
        for seed in (1, 2)
    )
    assert_rows(first, second.collect())
    assert first.groupBy("key", SHARD).count().agg(F.max("count")).first()[0] <= 4


@pytest.mark.parametrize("row_by_row", [False, True])
def test_shuffle_file_loss_does_not_drop_or_duplicate_rows(
    spark, rows, tight_limits, row_by_row
):
    distinct_rows = rows.withColumn("serial", monotonically_increasing_id())
    unordered = distinct_rows.mapInPandas(
        lambda batches: (batch.sample(frac=1) for batch in batches),
        distinct_rows.schema,
    )
    sharded = HotGroups.find(rows, ["key"]).shard(unordered, row_by_row=row_by_row)
    shuffled = sharded.repartition(4, SHARD).drop(SHARD).rdd

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    collected = []
    for partition in range(4):
        collected += spark.sparkContext.runJob(shuffled, list, [partition])
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(distinct_rows, collected)


def test_input_without_hot_groups_is_unchanged(rows):
    hot_groups = HotGroups.find(rows, ["key"])
    assert (
        not hot_groups
        and hot_groups.outside(rows) is rows
        and hot_groups.inside(rows).isEmpty()
    )


def test_row_numbers_of_hot_groups_span_partitions(spark, rows, tight_limits, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    order = [desc("value")]
    window = Window.partitionBy("key")
    position = row_number().over(window.orderBy(*order)) - 1
    expected = rows.select("*", position, count("*").over(window))
    assert_rows(number_rows(rows, ["key"], order), expected.collect())


def test_standard_and_legacy_medians(spark):
    groups = {
        "odd": [9, 5, 2],
        "even": [9, 5, 2, 1],
        "one": [4],
        "ties": [3, 1, 1, 1, 3],
    }
    sizes = spark.createDataFrame(
        [(g, n) for g, ns in groups.items() for n in ns], ["group", "n"]
    )
    medians = (
        histograms.cumulative_histogram(sizes, ["group"], "n")
        .groupBy("group")
        .agg(histograms.median(), histograms.positional_median())
    )
    expected = [
        ("odd", 5.0, 7.0),
        ("even", 3.5, 2.0),
        ("one", 4.0, 4.0),
        ("ties", 1.0, 2.0),
    ]
    assert_rows(medians, expected)
