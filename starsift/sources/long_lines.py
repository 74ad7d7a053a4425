"""Read tag index files whose lines may be too long to fit in a row.

Spark's text reader is configured to split rows on the entry separator instead of on newlines, so a
hot tag's line is read by one task per input split. Entries are grouped into *chunks* of a few
hundred, and most lines fit within one chunk. Chunk *edges*, the text before the first and after the
last line break, are reassembled into *sections* of bounded size. Only the position and size of each
edge are shuffled to a single task per file, never its text.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    floor,
    lead,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from starsift.functions.text import WHITESPACE
from starsift.sources.scratch import materialize

_ENTRY_SEPARATOR = ", "
_EDGE_KEYS = ["file", "chunk", "place"]
_SECTION_KEYS = ["file", "line_number", "section"]


def read_in_sections(
    spark: SparkSession,
    path: str,
    chunk_entries: int = 250,
    section_bytes: int = 16 << 10,
) -> DataFrame:
    """Read index files as ``line`` rows, splitting long lines into several with the same tag.

    Lines of up to ``section_bytes`` are returned unchanged. A longer line must have its tag and its
    only tab in its first section. Otherwise its sections are returned with tabs escaped as ``\\t``,
    so that none parses as a valid line. If a file is truncated right after a comma and a space, its
    last entry is returned without them.
    """
    chunks_df = materialize(_read_chunks(spark, path, chunk_entries))
    lines_df = chunks_df.select(
        "file", "chunk", split("text", r"\r\n|\r|\n", -1).alias("lines")
    )
    fragments_df = lines_df.select(
        "file",
        "chunk",
        F.size("lines").alias("n"),
        posexplode("lines").alias("place", "text"),
    )
    is_edge = (col("place") == 0) | (col("place") == col("n") - 1)
    sections_df = materialize(
        _merge_edges_into_sections(
            fragments_df.filter(is_edge).drop("n"), section_bytes
        )
    )
    complete_df = fragments_df.filter(~is_edge).select("text")
    reassembled_df = sections_df.filter(col("last_section") == 0).select("text")
    split_df = _prefix_sections_with_tag(sections_df.filter(col("last_section") > 0))
    return complete_df.union(reassembled_df).union(split_df).toDF("line")


def _read_chunks(spark: SparkSession, path: str, chunk_entries: int) -> DataFrame:
    """Read each ``file`` as text chunks keyed by a sortable ``chunk``.

    The separator between consecutive chunks is dropped.
    """
    entries_df = spark.read.text(path, lineSep=_ENTRY_SEPARATOR).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        "value",
    )
    chunk_key = struct(
        "split", expr(f"serial DIV {chunk_entries}").alias("number")
    ).alias("chunk")
    sorted_entries = sort_array(collect_list(struct("serial", "value")))["value"]
    text = array_join(sorted_entries, _ENTRY_SEPARATOR).alias("text")
    return entries_df.groupBy("file", chunk_key).agg(text)


def _merge_edges_into_sections(edges_df: DataFrame, section_bytes: int) -> DataFrame:
    """Concatenate each line's edges, starting a new ``section`` about every ``section_bytes``."""
    file_window = Window.partitionBy("file").orderBy("chunk", "place")
    line_window = Window.partitionBy("file", "line_number")
    size = col("size")
    is_line_start = col("place") > 0
    size_with_separator = size + len(_ENTRY_SEPARATOR)
    offset = (
        F.sum(size_with_separator).over(line_window.orderBy("chunk", "place"))
        - size_with_separator
    )
    assignments_df = (
        edges_df.select(*_EDGE_KEYS, octet_length("text").alias("size"))
        .withColumn("line_number", count_if(is_line_start).over(file_window))
        .withColumn(
            "is_past_end",
            is_line_start & (size == 0) & lead(size).over(file_window).isNull(),
        )
        .filter(~col("is_past_end"))
        .withColumn("section", floor(offset / (section_bytes + 1)))
        .withColumn("last_section", F.max("section").over(line_window))
    )
    sorted_texts = sort_array(collect_list(struct("chunk", "place", "text")))["text"]
    return (
        edges_df.join(assignments_df.hint("merge"), _EDGE_KEYS)
        .groupBy(*_SECTION_KEYS, "last_section")
        .agg(array_join(sorted_texts, _ENTRY_SEPARATOR).alias("text"))
    )


def _prefix_sections_with_tag(sections_df: DataFrame) -> DataFrame:
    """Turn each section of a long line into a standalone line that starts with the tag."""
    is_first = col("section") == 0
    is_last = col("section") == col("last_section")
    text = when(is_first, ltrim("text", lit(WHITESPACE))).otherwise(col("text"))
    text = when(is_last, rtrim(text, lit(WHITESPACE))).otherwise(concat(text, lit(",")))
    trimmed_df = sections_df.select(*_SECTION_KEYS, text.alias("text")).filter(
        col("text") != ""
    )

    line_window = Window.partitionBy("file", "line_number")
    tags_df = trimmed_df.select(
        *_SECTION_KEYS,
        when(is_first, substring_index("text", "\t", 1)).alias("tag"),
        (regexp_count("text", lit("\t")) == is_first.cast("int")).alias("is_sound"),
    ).withColumns(
        {
            "tag": F.max("tag").over(line_window),
            "is_sound": bool_and("is_sound").over(line_window),
        }
    )
    return trimmed_df.join(tags_df.hint("merge"), _SECTION_KEYS).select(
        when(~col("is_sound"), replace("text", lit("\t"), lit("\\t")))
        .when(is_first, col("text"))
        .otherwise(concat("tag", lit("\t"), "text"))
    )
