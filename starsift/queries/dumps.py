"""Queries that ingest and profile raw review dumps."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import dumps
from starsift.plans import profiling
from starsift.queries import inputs
from starsift.sources.dumps import DUMP_COLUMNS
from starsift.sources.scratch import scratch_path


def load_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump as string columns, including records with too few or too many fields."""
    source = inputs.stage_dump_files(spark, data_dir)
    return dumps.load_dump(spark, source, scratch_path(spark), DUMP_COLUMNS)


def profile_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dump's shape and inferred column types, skipping lines with too many fields."""
    source = inputs.stage_dump_files(spark, data_dir)
    return dumps.profile_dump(spark, source, scratch_path(spark), DUMP_COLUMNS)


def review_dump_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable batch job and return the dump's statistics before and after cleaning."""
    source = inputs.stage_dump_files(spark, data_dir)
    return dumps.run_batch(spark, source, scratch_path(spark), DUMP_COLUMNS)


def review_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, short, long and well-formed lines per dump file, with quoting on and off."""
    return dumps.audit_dump(
        spark, inputs.stage_dump_files(spark, data_dir), scratch_path(spark)
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty reviews, sorted by all columns."""
    return profiling.first_rows(inputs.load_reviews(spark, data_dir))
