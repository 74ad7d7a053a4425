"""Base classes for streaming jobs, providing checkpointing and exactly-once output.

After a failure, Spark replays the unfinished micro-batch with the same batch ID and rows. Each job
commits its output under that ID, so writes that already completed are skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift import settings
from starsift.sources.commits import UpsertTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one ``output`` directory.

    Restarting a job with the same directory resumes it from its checkpoint.
    """

    # Name of the table that defines the schema of the input files.
    source_table: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. The resulting micro-batches are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Commit one micro-batch under ``label``. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data committed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Trigger every ``interval``, or process available data and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.plan(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()


class RunningAggregate(StreamJob):
    """A job whose :meth:`plan` is an aggregation. Changed rows are upserted into ``table``."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = UpsertTable(spark, f"{output}/table", self.keys)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, defaulting to the RocksDB state store because keys never expire.

        By default, long-running jobs use changelog checkpointing. ``availableNow`` jobs write
        snapshots instead, since Spark would have no idle time to upload them in the background.
        """
        provider = (
            self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
        )
        use_changelog = self.spark.conf.get(
            _CHANGELOG_CHECKPOINTING_KEY, "true" if interval else "false"
        )
        with (
            settings.overridden(
                stream_df.sparkSession, _STATE_STORE_PROVIDER_KEY, provider
            ),
            settings.overridden(
                stream_df.sparkSession, _CHANGELOG_CHECKPOINTING_KEY, use_changelog
            ),
        ):
            return super().start(stream_df, interval)

    def store(self, batch_df: DataFrame, label: str) -> None:
        if not self.table.commit(batch_df, label):
            # Spark only commits aggregation state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()
