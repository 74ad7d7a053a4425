"""Tables that are updated incrementally, one delivery at a time.

Each delivery is a single atomic, idempotent commit: reapplying it is a no-op, and an interrupted
update leaves no partial results and can be retried.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from starsift.operators.encoding import Encoder, Vectors
from starsift.operators.skew import salted_join
from starsift.plans import photos, tag_index
from starsift.plans.representatives import score_centrality
from starsift.plans.selection import CLASS_KEYS, filter_class_members
from starsift.sources.commits import AppendTable, UpsertTable
from starsift.sources.dumps import read_reviews
from starsift.sources.lines import read_lines
from starsift.sources.long_lines import read_in_sections
from starsift.sources.scratch import materialize, store


class TagIndexStore:
    """The tag index in long format, with columns ``tag``, ``owner`` and ``n_uses``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, ["tag", "owner"])
        self.rejected = AppendTable(spark, f"{path}/rejected")

    def merge(self, lines: DataFrame, delivery: str) -> None:
        """Merge the tag counts from a delivery's photo lines. Deliveries may arrive in any order."""
        self.table.merge(
            tag_index.count_postings(photos.explode_tag_uses(lines)),
            delivery,
            self._add_up,
        )

    def merge_index(self, lines: DataFrame, delivery: str) -> None:
        """Merge the tag counts from existing index lines, quarantining malformed input."""
        entries = tag_index.parse_index_lines(lines)
        is_malformed = col("rejected").isNotNull()
        self.rejected.commit(
            entries.filter(is_malformed).select("tag", "rejected"), delivery
        )
        self.table.merge(
            self._add_up(entries.filter(~is_malformed)), delivery, self._add_up
        )

    def changes_since(self, delivery: str) -> DataFrame:
        """Return the index with each row's count before ``delivery`` and a change ``status``."""
        compared = _with_previous_value(self.table, delivery, "n_uses", "n_before")
        previous_count = coalesce("n_before", lit(0))
        status = (
            when(previous_count == 0, "inserted")
            .when(previous_count == col("n_uses"), "unchanged")
            .otherwise("updated")
        )
        return compared.select(
            "tag",
            "owner",
            previous_count.alias("n_before"),
            "n_uses",
            status.alias("status"),
        )

    def _add_up(self, postings: DataFrame) -> DataFrame:
        return postings.groupBy(*self.table.keys).agg(F.sum("n_uses").alias("n_uses"))


class MedoidStore:
    """The medoid of each class, with its ``review_id``, ``mean_distance`` and refresh date."""

    def __init__(self, spark: SparkSession, path: str, encoder: Encoder):
        self.table = UpsertTable(spark, path, CLASS_KEYS)
        self.vectors = Vectors("review_body", encoder)

    def refresh(self, reviews: DataFrame, through: date) -> None:
        """Process the reviews delivered since the last refresh, up to and including ``through``.

        ``reviews`` is the full history, but only classes with new rows are encoded and scored.
        """
        last_refresh = max(map(date.fromisoformat, self.table.labels()), default=None)
        if last_refresh is not None and through <= last_refresh:
            return
        members = filter_class_members(reviews.filter(col("delivered_on") <= through))
        is_new = (
            lit(True) if last_refresh is None else col("delivered_on") > last_refresh
        )
        if last_refresh is not None:
            affected_classes = members.filter(is_new).select(*CLASS_KEYS).distinct()
            members = salted_join(members, affected_classes, CLASS_KEYS, "left_semi")
        passthrough_cols = ["review_id", "delivered_on"]
        members = materialize(
            members.select(*CLASS_KEYS, *passthrough_cols, "review_body")
        )

        scored = score_centrality(members, CLASS_KEYS, self.vectors, passthrough_cols)
        sort_key = struct("mean_distance", col("review_id").isNull(), "review_id")
        medoids = (
            scored.groupBy(*CLASS_KEYS)
            .agg(
                F.min(sort_key).alias("medoid"), bool_or(is_new).alias("has_new_vector")
            )
            .filter("has_new_vector")
            .select(*CLASS_KEYS, "medoid.review_id", "medoid.mean_distance")
        )
        self.table.commit(
            medoids.withColumn("refreshed_on", lit(through)), through.isoformat()
        )

    def changes_since(self, refresh_date: date) -> DataFrame:
        """Return each medoid with its review id before the given refresh and a ``status``."""
        compared = _with_previous_value(
            self.table, refresh_date.isoformat(), "review_id", "previous_review_id"
        )
        status = (
            when(col("existed").isNull(), "inserted")
            .when(col("refreshed_on") < refresh_date, "untouched")
            .otherwise("recomputed")
        )
        return compared.withColumn("status", status).drop("existed", "refreshed_on")


def import_tag_index(
    spark: SparkSession,
    source: str,
    output: str,
    delivery: str,
    long_lines: bool = False,
) -> DataFrame:
    """Merge index text files into the tag index stored at the output path.

    Malformed lines, and malformed entries with their tag, go to the index's ``rejected`` table.
    With ``long_lines``, lines may be of any length, at the cost of shuffling the text.
    """
    index = TagIndexStore(spark, output)
    read_index = read_in_sections if long_lines else read_lines
    index.merge_index(read_index(spark, source), delivery)
    return index.table.read()


def merge_tag_index(
    spark: SparkSession, source: str, output: str, delivery: str
) -> DataFrame:
    """Merge one named delivery of photo files into the tag index stored at the output path."""
    index = TagIndexStore(spark, output)
    index.merge(read_lines(spark, source), delivery)
    return index.table.read()


def refresh_medoids(
    spark: SparkSession, source: str, output: str, encoder: Encoder, through: date
) -> DataFrame:
    """Refresh the class medoids stored at the output path through a given delivery date."""
    medoids = MedoidStore(spark, output, encoder)
    medoids.refresh(read_reviews(spark, source), through)
    return medoids.table.read()


def search_tag_index(
    spark: SparkSession, source: str, output: str, tags: list[str], min_matches: int = 2
) -> DataFrame:
    """Search a stored tag index for owners who used a minimum number of the given tags."""
    postings = TagIndexStore(spark, source).table.read()
    return store(tag_index.search_owners(postings, tags, min_matches), output)


def _with_previous_value(
    table: UpsertTable, label: str, column: str, alias: str
) -> DataFrame:
    """Return the table with the value of ``column`` before a commit and an ``existed`` flag."""
    current = table.read()
    previous = table.read_before(label)
    previous_values = (current.limit(0) if previous is None else previous).select(
        *table.keys, col(column).alias(alias), lit(True).alias("existed")
    )
    return current.join(previous_values, table.keys, "left")
