"""Top-k selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from starsift.operators.skew import HotGroups
from starsift.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows, with a 1-based ``rank`` as the first column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark applies the limit in every input partition before it shuffles
    (``WindowGroupLimit``), so only ``k`` rows per partition of a hot group reach one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1).drop("rank")


def number_rows(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    Regular groups are numbered with a window function. That would send each hot group to a single
    task, so hot groups use a distributed sort instead.
    """
    df = materialize(df)
    hot_groups = HotGroups.find(df, keys)
    group_window = Window.partitionBy(*keys)
    numbered_df = hot_groups.outside(df).select(
        "*",
        (row_number().over(group_window.orderBy(*order_by)) - 1)
        .cast("bigint")
        .alias("position"),
        count("*").over(group_window).alias("group_size"),
    )
    if not hot_groups:
        return numbered_df
    return numbered_df.unionByName(
        _number_rows_by_range(hot_groups.inside(df), keys, order_by)
    )


def _number_rows_by_range(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows and number each as its local offset plus the rows in earlier partitions."""
    # The input partition id is the last range key, so that equal rows can also be split up.
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_origin"
    )
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*keys, *order_by).select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_serial"),
        )
    ).withColumn("_group", struct(*keys))

    group_window = Window.partitionBy("_group")
    rows_before = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    offsets_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(
            "_group",
            "_slice",
            (rows_before - col("_first")).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(offsets_df, ["_group", "_slice"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )
