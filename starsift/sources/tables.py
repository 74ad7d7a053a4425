"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": (
        "review_id string, customer_id string, product_id string, star_rating string, "
        "helpful_votes string, verified_purchase string, review_body string, "
        "review_date string, delivered_on date"
    ),
    "review_lines": "line_id bigint, file_name string, line string",
    "review_vectors": (
        "vector_id bigint, review_id string, product_id string, star_rating string, "
        "embedding array<float>"
    ),
    "photo_lines": "line_id bigint, file_name string, delivered_on date, line string",
    "tag_index_lines": "line_id bigint, file_name string, line string",
    "text_pairs": "pair_id bigint, left_text string, right_text string",
    "encoder_weights": "token string, weights array<float>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_file_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    # Use a glob because the file source otherwise rejects single-file tables.
    return read_file_stream(
        spark, table_path(data_dir, "{" + table_name + "}"), table_name
    )
