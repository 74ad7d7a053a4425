"""Streaming jobs that maintain class centroids or score reviews against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.vectors import rounded
from starsift.operators.centrality import merge_vector_sums
from starsift.operators.encoding import Encoder, Vectors
from starsift.operators.skew import count_by_key_hash
from starsift.plans import classes
from starsift.plans.selection import CLASS_KEYS
from starsift.sources.commits import AppendTable, UpsertTable
from starsift.sources.scratch import cached
from starsift.streaming.base import StreamJob


class ClassCentresStream(StreamJob):
    """Maintains each class's count and sum of unit vectors to derive its centroid and spread."""

    source_table = "review_vectors"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.sums = UpsertTable(spark, f"{output}/sums", CLASS_KEYS)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.sums.merge(
            classes.sum_class_vectors(batch_df),
            label,
            lambda df: merge_vector_sums(df, CLASS_KEYS),
        )

    def result(self) -> DataFrame:
        return classes.compute_centroids_and_spreads(self.sums.read())


class ReviewScoringStream(StreamJob):
    """Scores each incoming review against its product's positive and negative classes."""

    source_table = "reviews"

    def __init__(
        self, spark: SparkSession, output: str, encoder: Encoder, history: DataFrame
    ):
        super().__init__(spark, output)
        self.history = history
        self.vectors = Vectors("review_body", encoder)
        self.centres = AppendTable(spark, f"{output}/centres", ["product_id"])
        self.scores = AppendTable(spark, f"{output}/scores")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Write class summaries from ``history``, then start. Resumed jobs reuse the existing ones."""
        if not self.centres.n_live_commits():
            self.centres.compact(
                classes.build_class_summaries(self.history, self.vectors)
            )
        return super().start(stream_df, interval)

    def store(self, batch_df: DataFrame, label: str) -> None:
        reviews_df = batch_df.filter(col("product_id").isNotNull())
        passthrough_cols = ["review_id", "product_id", "star_rating"]
        rounded_distances = {
            name: rounded(name) for name in ("positive_distance", "negative_distance")
        }
        # Cache the counts so the centroid lookup and hot key detection don't rescan the batch.
        with cached(reviews_df.groupBy("product_id").count()) as product_counts_df:
            centroids_df = self.centres.read_matching(
                product_counts_df.select("product_id")
            )
            key_counts_df = count_by_key_hash(
                product_counts_df, ["product_id"], "count"
            )
            scored_df = classes.distances_to_classes(
                reviews_df, centroids_df, self.vectors, passthrough_cols, key_counts_df
            )
            self.scores.commit(scored_df.withColumns(rounded_distances), label)

    def result(self) -> DataFrame:
        return self.scores.read()
