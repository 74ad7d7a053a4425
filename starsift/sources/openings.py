"""Read the first line of each text file without scanning the rest of the file."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, regexp_replace, struct, when

from starsift import settings
from starsift.sources import files
from starsift.sources.lines import is_first_in_partition

_HEAD_BYTES = 4 << 10
_FIRST_LINE_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?[\r\n]*([^\r\n]*)")

# Ignored when comparing paths: the local URI prefix and part names in a ``file_name=`` partition.
_LOCAL_PREFIX_PATTERN = r"^file:/+"
_PART_FILE_PATTERN = r"(/file_name=[^/]*)/[^/]*$"

_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    # AQE eliminates a stage that produces no rows, along with its observed metrics.
    "spark.sql.adaptive.enabled": "false",
}


class FirstLine(NamedTuple):
    """A file's URI, as returned by ``DataFrame.inputFiles``, and its first non-empty line."""

    file: str
    line: str


def read_first_lines(lines_df: DataFrame, path: str) -> Iterator[FirstLine]:
    """Return the first line of each file in ``lines_df``, a scan of ``path``, in file name order.

    Files without a non-empty line are skipped, and part files in a ``file_name=`` partition count
    as one file. A small number of uncompressed files are read on the driver, avoiding a Spark job.
    Otherwise each file gets a task that stops after its first line.
    """
    spark = lines_df.sparkSession
    max_files = settings.MAX_PEEKED_FILES.of(spark)
    file_uris = sorted(files.first_input_files(lines_df, max_files + 1))
    first_lines = (
        [_peek_first_line(spark, uri) for uri in file_uris]
        if len(file_uris) <= max_files
        else [None]
    )
    if None in first_lines:
        first_lines = _read_first_lines_distributed(spark, path)
    non_empty_lines = (first_line for first_line in first_lines if first_line.line)
    return (next(parts) for _, parts in groupby(non_empty_lines, _logical_file_path))


def filter_lines_by_file(
    lines_df: DataFrame, selected_files: Iterable[FirstLine]
) -> DataFrame:
    """Filter a scan to the selected files. Spark prunes the others without opening them."""
    logical_path = regexp_replace(
        regexp_replace("_metadata.file_path", _LOCAL_PREFIX_PATTERN, ""),
        _PART_FILE_PATTERN,
        "$1",
    )
    return lines_df.filter(
        logical_path.isin(list(map(_logical_file_path, selected_files)))
    )


def _peek_first_line(spark: SparkSession, file_uri: str) -> FirstLine | None:
    """Read the first line on the driver. Return None for a compressed file or an overlong line."""
    if files.is_compressed(spark, file_uri):
        return None
    match = _FIRST_LINE_PATTERN.match(files.read_head(spark, file_uri, _HEAD_BYTES))
    return (
        FirstLine(file_uri, match[1].decode(errors="replace"))
        if match.end() < _HEAD_BYTES
        else None
    )


def _read_first_lines_distributed(spark: SparkSession, path: str) -> list[FirstLine]:
    """Read first lines on the executors, collecting one row per file like Spark's file listing."""
    non_empty_df = (
        settings.clone_session(spark, _TASK_PER_FILE_CONF)
        .read.text(path)
        .filter("value != ''")
    )
    first_line = when(is_first_in_partition(), struct("_metadata.file_path", "value"))
    observation = Observation()
    observed_df = non_empty_df.select(first_line.alias("first")).observe(
        observation, collect_set("first")
    )
    # The result comes from the observation. The limit only stops each task after its first row.
    observed_df.limit(1).write.format("noop").mode("append").save()
    (rows,) = observation.get.values()
    return sorted(FirstLine(*row) for row in rows)


def _logical_file_path(opening: FirstLine) -> str:
    return re.sub(
        _PART_FILE_PATTERN, r"\1", re.sub(_LOCAL_PREFIX_PATTERN, "", opening.file)
    )
