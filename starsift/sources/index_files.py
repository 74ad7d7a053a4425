"""Read and write tag index files: one line of arbitrary length per tag, sorted by tag.

Spark's text writer treats each line as one row, which must fit in memory and cannot exceed 2 GB.
However, the row separator is configurable, and every piece of a line ends in a comma. Long lines
are therefore written one piece per row with a comma as the separator, and each line is prefixed
with the previous line's newline. A task only sorts, spilling as needed, and streams pieces to disk.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, substring_index, when

from starsift.sources import files
from starsift.sources.lines import is_first_in_partition, read_lines

_log = logging.getLogger(__name__)

_APPENDABLE_WRITE_OPTIONS = {
    "compression": "none",
    "maxRecordsPerFile": "0",
    # Hadoop's default local file system writes checksum files, which an append would invalidate.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class IndexLines(NamedTuple):
    """Rows of ``tag``, ``piece`` and ``text``. A tag's line is its texts in ``piece`` order."""

    pieces: DataFrame
    has_long_lines: bool


def write_tag_index(
    index_lines: IndexLines, path: str, num_partitions: int = 3
) -> None:
    """Write the index to at most ``num_partitions`` files, each sorted by tag.

    If there are long lines, each file's trailing newline is appended after the write. It is omitted
    on file systems without append support, such as S3, which does not affect line readers.
    """
    sorted_df = index_lines.pieces.repartition(
        num_partitions, "tag"
    ).sortWithinPartitions("tag", "piece")
    if not index_lines.has_long_lines:
        sorted_df.select("text").write.text(path)
        return
    newline_prefix = when(
        ~is_first_in_partition() & (col("piece") == 0), "\n"
    ).otherwise("")
    output_text = concat(newline_prefix, left("text", length("text") - 1))
    sorted_df.select(output_text).write.options(**_APPENDABLE_WRITE_OPTIONS).text(
        path, lineSep=","
    )
    if not files.append_to_parts(sorted_df.sparkSession, path, b"\n"):
        _log.warning("the files in %s end without a line feed", path)


def read_tag_index(spark: SparkSession, path: str) -> DataFrame:
    """Read index files as ``tag`` and ``index_line``. Each line must fit in a single row."""
    return read_lines(spark, path).select(
        substring_index("line", "\t", 1).alias("tag"), col("line").alias("index_line")
    )
