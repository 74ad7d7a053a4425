"""Materialize intermediate results to shared storage so that they survive executor loss."""

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift import settings
from starsift.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the cluster's shared directory, valid until the application ends."""
    return f"{files.ScratchFolder(spark, _get_checkpoint_dir(spark)).path}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``. It also allows column pruning downstream and
    lets Spark plan from the actual table size instead of an estimate.
    """
    return store(rows, scratch_path(rows.sparkSession))


def materialize_pass(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but for one pass of a multi-pass, shuffle-heavy job.

    Spark deletes the shuffle files as soon as the table is written instead of waiting for garbage
    collection, so executors only need disk space for one pass at a time. The config is
    session-wide: queries that start concurrently also clean up their shuffle files, which does not
    affect their results.
    """
    spark = rows.sparkSession
    with settings.overridden(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return store(rows, path or scratch_path(spark), compression="zstd")


def materialize_partitions(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize_pass`, but preserve the partitioning and sort order.

    Only a checkpoint preserves these, and only with AQE disabled. The checkpoint is written to a
    scratch directory because Spark does not delete checkpoints when the application ends.
    """
    spark = rows.sparkSession
    sc = spark.sparkContext
    previous_dir = sc.getCheckpointDir()
    sc.setCheckpointDir(scratch_path(spark))
    try:
        with (
            settings.overridden(spark, _SHUFFLE_CLEANUP_KEY, "true"),
            settings.overridden(spark, _AQE_ENABLED_KEY, "false"),
        ):
            # A DataFrame keeps the config it was created with, so create a new one.
            return rows.select("*").checkpoint()
    finally:
        # getCheckpointDir() returns a subdirectory of the configured directory.
        sc.setCheckpointDir(previous_dir and posixpath.dirname(previous_dir))


def as_source(rows: DataFrame) -> DataFrame:
    """Wrap ``rows`` as a single RDD-backed source, without writing or caching it.

    Spark does not recognize two scans of a :func:`materialize_partitions` result as identical.
    Without this, derived DataFrames are computed and shuffled once for each side of a self-join.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    source_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(source_jdf, spark)


def store(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class RollingScratchTable:
    """A scratch table for iterative jobs that retains only its latest version."""

    def __init__(self, write_fn: Callable[[DataFrame, str], DataFrame] = store):
        self._write = write_fn
        self._folder: files.ScratchFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the new version. The previous version becomes unreadable."""
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, files.ScratchFolder(
            spark, _get_checkpoint_dir(spark)
        )
        materialized_df = self._write(rows, f"{self._folder.path}/data")
        if previous_folder:
            previous_folder.release()
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.conf.get("spark.master").split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
