"""Streaming jobs that process incoming reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starsift.operators.skew import HotGroups
from starsift.plans import cleaning, statistics
from starsift.sources.commits import AppendTable, UpsertTable
from starsift.sources.dumps import DUMP_COLUMNS
from starsift.sources.scratch import cached
from starsift.streaming.base import RunningAggregate, StreamJob


class ReviewStatisticsStream(RunningAggregate):
    """Maintains review counts per customer and per product, and summarizes them on read."""

    source_table = "reviews"
    keys = ("dimension", "key_value")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return statistics.compute_group_sizes(stream_df)

    def result(self) -> DataFrame:
        return statistics.summarize_group_sizes_with_top_key(self.table.read())


class MonthlyRatingsStream(RunningAggregate):
    """Counts reviews per product and review month. Late-arriving rows update past months."""

    source_table = "reviews"
    keys = ("product_id", "review_month")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return statistics.monthly_rating_counts(stream_df)


class LatestReviewsStream(StreamJob):
    """Upserts the latest version of each review and quarantines rows with a null ID.

    Versions are merged into the output table because a streaming aggregation would hold a second
    copy of every review in the state store.
    """

    source_table = "reviews"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.current = UpsertTable(spark, f"{output}/current", ["review_id"])
        self.unidentified = AppendTable(spark, f"{output}/unidentified")

    def store(self, batch_df: DataFrame, label: str) -> None:
        has_id = col("review_id").isNotNull()
        self.unidentified.commit(batch_df.filter(~has_id), label)
        valid_df = batch_df.filter(has_id).withColumn("n_received", lit(1))
        self.current.merge(_get_latest_versions(valid_df), label, _get_latest_versions)

    def result(self) -> DataFrame:
        return self.current.read()


class CleanReviewsStream(StreamJob):
    """Emits reviews with at least ``min_sentences`` once their product has ``min_reviews`` rows.

    Until then, reviews are buffered in ``held``, which is compacted to drop emitted rows whenever
    it exceeds ``max_commits``. Processing whole micro-batches spreads a hot product across many
    tasks, whereas per-key state would route all of its rows through a single task.
    """

    source_table = "reviews"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_reviews: int = 2,
        min_sentences: int = 2,
        max_commits: int = 32,
    ):
        super().__init__(spark, output)
        self.min_reviews = min_reviews
        self.min_sentences = min_sentences
        self.counts = UpsertTable(
            spark, f"{output}/counts", ["product_id"], max_commits
        )
        self.held = AppendTable(spark, f"{output}/held", ["product_id"])
        self.cleaned = AppendTable(spark, f"{output}/cleaned")

    def store(self, batch_df: DataFrame, label: str) -> None:
        below_threshold = col("n_reviews") < self.min_reviews
        with cached(batch_df.filter(col("product_id").isNotNull())) as reviews_df:
            batch_counts_df = statistics.count_reviews_per_key(reviews_df, "product_id")
            self.counts.merge(batch_counts_df, label, _sum_review_counts)
            counts = self.counts.read_commit(label)

            eligible_df = cleaning.filter_by_min_sentences(
                reviews_df, self.min_sentences
            )
            hot_products = HotGroups.find(reviews_df, ["product_id"])
            self.held.commit(
                hot_products.join(
                    eligible_df, counts.filter(below_threshold), "left_semi"
                ),
                label,
            )
            output_df = hot_products.join(
                eligible_df, counts.filter(below_threshold), "left_anti"
            )

            previous_counts_df = self.counts.read_before(
                label, matching=counts.filter(~below_threshold)
            )
            if previous_counts_df is not None:
                output_df = output_df.unionByName(
                    self.held.read_matching(previous_counts_df.filter(below_threshold))
                )
            self.cleaned.commit(output_df, label)
        if self.held.n_live_commits() > self.counts.max_commits:
            self.held.compact(
                self.held.read_matching(self.counts.read().filter(below_threshold))
            )

    def result(self) -> DataFrame:
        return self.cleaned.read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per review ID. Other columns break ties, so arrival order is irrelevant."""
    value_cols = [name for name in DUMP_COLUMNS if name != "review_id"]
    return (
        versions.groupBy("review_id")
        .agg(
            F.max(struct("delivered_on", *value_cols)).alias("newest"),
            F.sum("n_received").alias("n_received"),
        )
        .select("review_id", "newest.*", "n_received")
        .select(*DUMP_COLUMNS, "delivered_on", "n_received")
    )


def _sum_review_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("product_id").agg(F.sum("n_reviews").alias("n_reviews"))
