"""Shared helpers for loading and staging query inputs from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_date

from starsift.models.encoders import create_word_encoder
from starsift.operators.encoding import Encoder
from starsift.operators.skew import coalesce_if_small
from starsift.sources.lines import write_file_lines, write_lines
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import read_table, table_path


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews table."""
    return read_table(spark, data_dir, "reviews")


def reviews_path(data_dir: str) -> str:
    """Return the path of the reviews table, for use as a job source."""
    return table_path(data_dir, "reviews")


def load_encoded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review embeddings produced by an external model."""
    return read_table(spark, data_dir, "review_vectors")


def photo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unparsed photo lines."""
    return read_table(spark, data_dir, "photo_lines")


def encoder(spark: SparkSession, data_dir: str) -> Encoder:
    """Build the text encoder from the weights bundled with the dataset."""
    return create_word_encoder(read_table(spark, data_dir, "encoder_weights"))


def stage_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Stage a table of raw lines as text files for a job and return the directory path."""
    staging_dir = scratch_path(spark)
    write_lines(read_table(spark, data_dir, table), staging_dir)
    return staging_dir


def stage_dump_files(spark: SparkSession, data_dir: str) -> str:
    """Stage the raw dump lines in their original files and order, and return the directory path."""
    staging_dir = scratch_path(spark)
    write_file_lines(
        coalesce_if_small(read_table(spark, data_dir, "review_lines")), staging_dir
    )
    return staging_dir


def get_latest_delivery_date(df: DataFrame) -> date:
    """Return the maximum ``delivered_on``, or the current date if there are no rows."""
    return df.agg(coalesce(F.max("delivered_on"), current_date())).first()[0]
