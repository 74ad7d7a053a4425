"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they accept any path that Spark can read.
"""

import posixpath
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def first_input_files(rows: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` of ``rows.inputFiles()`` without copying the full list into Python."""
    input_files = rows._jdf.inputFiles()
    return [input_files[index] for index in range(min(limit, len(input_files)))]


def total_size(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total size in bytes of files, given their ``DataFrame.inputFiles`` URIs."""
    resolved_paths = (
        _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri)) for uri in file_uris
    )
    return sum(
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    )


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_head(spark: SparkSession, file_uri: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, given its ``DataFrame.inputFiles`` URI."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, spark._jvm.java.net.URI(file_uri)
    )
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def is_compressed(spark: SparkSession, file_uri: str) -> bool:
    """Return whether Spark's text reader would decompress a file."""
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(
        _resolve_hadoop_path(spark, file_uri)[1]
    )
    return codec is not None or file_uri.lower().endswith((".gzip", ".zstd"))


def append_to_parts(spark: SparkSession, folder: str, ending: bytes) -> bool:
    """Append ``ending`` to each non-empty part file. Return False if appends are unsupported."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.getUri().getScheme() == "file":
        file_system = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
        file_system.initialize(file_system.getUri(), spark._jsc.hadoopConfiguration())
    if not file_system.hasPathCapability(hadoop_path, "fs.capability.paths.append"):
        return False
    for status in file_system.listStatus(hadoop_path):
        if status.getPath().getName().startswith("part-") and status.getLen():
            with closing(file_system.append(status.getPath())) as stream:
                stream.write(ending)
    return True


class ScratchFolder:
    """A uniquely named temporary directory, deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = posixpath.join(parent, f"starsift-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def publish(rows: DataFrame, path: str) -> None:
    """Atomically write a Parquet table to ``path``.

    The rows are written to a hidden sibling staging directory, which is then renamed. If ``path``
    exists, the table is therefore complete, and an interrupted write is safe to retry. Like Spark's
    streaming checkpoints, this requires a file system with atomic rename.
    """
    spark = rows.sparkSession
    file_system, target_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_pending-{uuid.uuid4().hex}"
    )
    rows.write.parquet(staging_path)
    if not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not publish {staging_path} as {path}")


def _resolve_hadoop_path(spark: SparkSession, path):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
