"""Format, write and read human-readable text reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    initcap,
    lit,
    pmod,
    posexplode,
    when,
)

_NUM_CATALOG_BUCKETS = 16
_CATALOG_SCHEMA = (
    "product_id string, polarity string, line_no int, line string, folder int"
)
_CATALOG_CSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_report_lines(
    ranked_df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Format each group's entries, ranked from 0, as rows of ``keys``, ``line_no`` and ``line``.

    A report has a title, such as ``Positive Reviews``, and one ``review_id : text`` entry per
    rank. A blank line follows the title and each entry.
    """
    title = concat(initcap("polarity"), lit(" Reviews"))
    entry = concat(coalesce("review_id", lit("None")), lit(" : "), text_col)
    is_first = col("rank") == 0
    blank = lit("")
    lines = when(is_first, array(title, blank, entry, blank)).otherwise(
        array(entry, blank)
    )
    line_no = when(is_first, 1).otherwise(2 * col("rank") + 3) + col("offset")
    return ranked_df.select(
        *keys, "rank", posexplode(lines).alias("offset", "line")
    ).select(*keys, line_no.alias("line_no"), "line")


def write_review_report(ranked_df: DataFrame, text_col: str, path: str) -> None:
    """Write a product's two materialized rankings, one file per ``polarity=`` partition."""
    lines_df = format_report_lines(ranked_df.coalesce(1), ["polarity"], text_col)
    sorted_df = lines_df.sortWithinPartitions("polarity", "line_no").select(
        "polarity", "line"
    )
    sorted_df.write.partitionBy("polarity").text(path)


def write_catalog_report(lines_df: DataFrame, path: str) -> None:
    """Write reports for many products as TSV, keeping each report's lines contiguous.

    Every row includes its product, polarity and line number. Partitioning by product would create
    millions of small files, so products are hashed into a fixed number of buckets instead.
    """
    keys = ["folder", "product_id", "polarity"]
    (
        lines_df.withColumn("folder", _catalog_bucket(col("product_id")))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys, "line_no")
        .write.partitionBy("folder")
        .options(**_CATALOG_CSV_OPTIONS, emptyValue="")
        .csv(path)
    )


def read_catalog_report(
    spark: SparkSession, path: str, product_id: str | None = None
) -> DataFrame:
    """Read the catalog's report lines, optionally for one product, scanning only its bucket."""
    raw_df = (
        spark.read.schema(_CATALOG_SCHEMA).options(**_CATALOG_CSV_OPTIONS).csv(path)
    )
    lines_df = raw_df.fillna("", ["product_id", "line"])
    if product_id is not None:
        target_id = lit(product_id)
        bucket_df = lines_df.filter(col("folder") == _catalog_bucket(target_id))
        lines_df = bucket_df.filter(col("product_id") == target_id)
    return lines_df.drop("folder")


def _catalog_bucket(product_id: Column) -> Column:
    return pmod(F.hash(product_id), lit(_NUM_CATALOG_BUCKETS))
