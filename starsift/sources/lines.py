"""Read and write plain text files as DataFrames with a ``line`` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files, which may be compressed."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but add each line's ``file_name`` and a sort key, ``place``.

    Files are identified by full path. Part files in a ``file_name=`` partition count as one file.
    """
    text_df = spark.read.text(path)
    file_name = col("_metadata.file_path")
    if "file_name" in text_df.columns:
        text_df = spark.read.schema("value string, file_name string").text(path)
        file_name = coalesce("file_name", lit(""))
    row_id = monotonically_increasing_id().alias("serial")
    sort_key = struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    return text_df.select(
        file_name.alias("file_name"),
        sort_key.alias("place"),
        col("value").alias("line"),
    )


def is_first_in_partition() -> Column:
    """Return whether a row is first in its partition. The ID's lower 33 bits are the row index."""
    return monotonically_increasing_id() % 2**33 == 0


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column unchanged, one file per partition."""
    lines_df.select("line").write.text(path)


def write_file_lines(lines_df: DataFrame, path: str) -> None:
    """Write lines partitioned by ``file_name`` and ordered by ``line_id``."""
    sorted_df = lines_df.orderBy("file_name", "line_id").select("file_name", "line")
    sorted_df.write.partitionBy("file_name").text(path)
