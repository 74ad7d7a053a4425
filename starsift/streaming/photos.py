"""Streaming jobs that process raw photo lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starsift.plans import photos, tag_index
from starsift.sources.commits import AppendTable, UpsertTable
from starsift.sources.scratch import cached
from starsift.streaming.base import RunningAggregate, StreamJob


class TagIndexStream(RunningAggregate):
    """Maintains usage counts and the first and last delivery dates per tag and owner."""

    source_table = "photo_lines"
    keys = ("tag", "owner")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return tag_index.count_postings(
            photos.explode_tag_uses(stream_df),
            F.min("delivered_on").alias("first_delivered"),
            F.max("delivered_on").alias("last_delivered"),
        )


class PhotoAuditStream(StreamJob):
    """Quarantines lines that cannot be indexed and counts lines per file and outcome."""

    source_table = "photo_lines"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.counts = UpsertTable(spark, f"{output}/counts", ["file_name", "outcome"])
        self.quarantine = AppendTable(spark, f"{output}/quarantine")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return photos.with_line_outcome(stream_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as lines_df:
            self.quarantine.commit(
                lines_df.filter(col("outcome") != photos.OUTCOME_INDEXED), label
            )
            counts_df = lines_df.withColumns(
                {"n_lines": lit(1), "first_line_id": col("line_id")}
            )
            self.counts.merge(self._tally(counts_df), label, self._tally)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _tally(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self.counts.keys).agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_id").alias("first_line_id"),
        )
