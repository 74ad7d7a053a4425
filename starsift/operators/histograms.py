"""Exact order statistics of counts, computed from a histogram.

Counts that sum to N have fewer than sqrt(2N) distinct values, so a group's histogram stays small
regardless of its row count. The aggregate expressions below apply to the result of
:func:`cumulative_histogram`, grouped by the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, when


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with any additional ``aggregates``.

    ``frequency`` counts the rows with that value, ``cumulative`` those with that value or less,
    and ``total`` all rows in the group.
    """
    window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, col(value_column).alias("value"))
        .agg(count("*").alias("frequency"), *aggregates)
        .withColumn("cumulative", F.sum("frequency").over(window.orderBy("value")))
        .withColumn("total", F.sum("frequency").over(window))
    )


def value_sum() -> Column:
    """Return the sum of a group's values."""
    return F.sum(col("value") * col("frequency"))


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: the lowest value covering ``percent`` per cent of rows."""
    return F.min(when(col("cumulative") * 100 >= col("total") * percent, col("value")))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return (
        _value_at_index(expr("(total - 1) div 2"))
        + _value_at_index(expr("total div 2"))
    ) / 2


def positional_median() -> Column:
    """Return the legacy median, kept so that new reports can be compared with old ones.

    The odd and even cases are swapped: an even count returns the lower middle value, and an odd
    count returns the mean of the middle value and the next one.
    """
    lower = expr("(total - 1) div 2")
    upper = least(lower + col("total") % 2, col("total") - 1)
    return (_value_at_index(lower) + _value_at_index(upper)) / 2


def _value_at_index(index: Column) -> Column:
    """Return the value at a zero-based index in ascending order."""
    return F.min(when(col("cumulative") > index, col("value")))
