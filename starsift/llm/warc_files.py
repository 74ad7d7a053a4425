"""Read ``.warc`` and ``.warc.gz`` files into a DataFrame of raw records.

Spark's text reader decompresses the files and splits them into *fragments* before every WARC
version line, so tasks hold records in memory rather than whole files. A payload can also contain a
version line, for example in a nested archive. The record's first fragment is then shorter than its
Content-Length, and the fragments within that declared byte range are merged back into it. Ranges
are resolved from byte offsets alone, so the result is independent of input splits, an incorrect
length causes no buffering, and only fragments that need merging are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from starsift.operators.skew import broadcast_if_small
from starsift.sources.scratch import materialize, materialize_pass

_VERSION_PREFIX = "WARC/1."
_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH_PATTERN = r"(?i)\ncontent-length:[ \t]*([0-9]{1,18})"

# Bucket width for the range join between fragment start offsets and record byte ranges.
_OFFSET_BUCKET_BYTES = 1 << 16
_ROW_BYTES = 64


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each binary ``record`` and its ``file``, for :func:`starsift.llm.warc.parse_records`.

    The files are read eagerly. A record with an incorrect Content-Length ends at the next version
    line, so other records are unaffected. An empty file yields no records, and a non-WARC file
    yields a record with no parseable fields.
    """
    fragments = _read_fragments(spark, path)
    incomplete = fragments.filter(col("missing") > 0)
    if incomplete.isEmpty():
        return fragments.select("file", "record")
    files = incomplete.select("file").distinct()
    assignments = materialize(
        _assign_fragments_to_records(
            _with_offsets(fragments.join(files, "file", "left_semi"))
        )
    )
    assignments = broadcast_if_small(assignments, _ROW_BYTES)
    sorted_fragments = sort_array(collect_list(struct("serial", "record")))["record"]
    merged_record = (
        array_join(sorted_fragments.cast("array<string>"), "\n")
        .cast("binary")
        .alias("record")
    )
    reassembled = (
        fragments.join(assignments, "serial")
        .groupBy("file", "claim")
        .agg(merged_record)
    )
    standalone = fragments.join(assignments, "serial", "left_anti")
    return standalone.select("file", "record").union(
        reassembled.select("file", "record")
    )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Materialize each fragment as a ``record``, with a ``serial`` increasing within its ``split``."""
    # The reader strips the version prefix from every fragment except the first in each file.
    record = concat(lit(_VERSION_PREFIX), "value").cast("binary")
    fragments = materialize_pass(
        spark.read.text(path, lineSep=f"\n{_VERSION_PREFIX}").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            record.alias("record"),
            length(record).alias("size"),
            _missing_bytes(record).alias("missing"),
        )
    )
    first_fragments = (
        fragments.filter("split = 0")
        .groupBy("file")
        .agg(F.min("serial").alias("serial"))
    )
    first_fragments = first_fragments.select(
        "serial", lit(len(_VERSION_PREFIX)).alias("surplus")
    )
    joined = fragments.join(
        broadcast_if_small(materialize(first_fragments), _ROW_BYTES), "serial", "left"
    )
    return joined.withColumn(
        "record", substr("record", coalesce("surplus", lit(0)) + 1)
    )


def _missing_bytes(fragment: Column) -> Column:
    """Return a fragment's declared size minus its actual size, or null if none is declared."""
    text = decode(fragment, "ISO-8859-1")
    header = substring_index(text, _BLANK_LINE, 1)
    content_length = regexp_extract(header, _CONTENT_LENGTH_PATTERN, 1).try_cast(
        "bigint"
    )
    expected_size = length(header) + len(_BLANK_LINE) + content_length
    return when(text.contains(_BLANK_LINE), expected_size - length(fragment))


def _with_offsets(fragments: DataFrame) -> DataFrame:
    """Materialize each fragment's start and end file offsets. A line feed separates fragments."""
    stride = col("size") + 1
    keys = ["file", "split"]
    split_sizes = fragments.groupBy(*keys).agg(F.sum(stride).alias("total"))
    split_offset = F.sum("total").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("total")
    start = (
        col("base")
        + F.sum(stride).over(Window.partitionBy(*keys).orderBy("serial"))
        - stride
    )
    with_split_offset = fragments.join(
        split_sizes.select(*keys, split_offset.alias("base")), keys
    )
    offset_columns = start.alias("start"), (start + col("size")).alias("end")
    return materialize(
        with_split_offset.select("file", "serial", "missing", *offset_columns)
    )


def _assign_fragments_to_records(offsets: DataFrame) -> DataFrame:
    """Map the ``serial`` of each fragment to be merged to its record's start offset, ``claim``.

    A declared byte range is valid if some fragment ends at its end or within the blank line that
    follows, unless it starts inside an earlier range that also meets this condition.
    """
    declared_end = col("end") + col("missing")
    candidate_ends = explode(
        sequence(declared_end, declared_end + len(_BLANK_LINE))
    ).alias("end")
    ranges = offsets.filter(col("missing") > 0).select(
        "file", col("start").alias("claim"), candidate_ends
    )
    preceding_ranges = (
        Window.partitionBy("file")
        .orderBy("claim")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_ranges = (
        ranges.join(offsets.select("file", "end"), ["file", "end"], "left_semi")
        .withColumn("taken", coalesce(F.max("end").over(preceding_ranges), lit(0)))
        .filter(col("claim") >= col("taken"))
        .withColumn(
            "stretch", explode(sequence(_offset_bucket("claim"), _offset_bucket("end")))
        )
    )
    fragment_starts = offsets.select(
        "file", "serial", "start", _offset_bucket("start").alias("stretch")
    )
    is_in_range = col("start").between(col("claim"), col("end"))
    return (
        fragment_starts.join(valid_ranges, ["file", "stretch"])
        .filter(is_in_range)
        .select("serial", "claim")
    )


def _offset_bucket(offset_column: str) -> Column:
    return floor(col(offset_column) / _OFFSET_BUCKET_BYTES)
