"""Vector-space analyses of rating classes: centroids, medoids, distances and clusters.

``encoded`` is a DataFrame of reviews with a unique ``vector_id`` and, by default, an ``embedding``
produced by an external model. Rows with a malformed or zero vector are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, least, transform, try_divide, when

from starsift.functions.ratings import POLARITIES, POSITIVE
from starsift.functions.vectors import dot, rounded
from starsift.operators.centrality import (
    centroid,
    distances_to_anchors,
    distances_to_summaries,
    group_summaries,
    vector_sums,
)
from starsift.operators.encoding import StoredVectors, Vectors
from starsift.operators.kmeans import spherical_k_means
from starsift.operators.medoids import k_medoids
from starsift.operators.neighbours import nearest_neighbours
from starsift.operators.ranking import first_per_group, top_k_per_group
from starsift.operators.skew import HotGroups, salted_join, repartition_if_small
from starsift.operators.tiles import pairwise_distances
from starsift.plans.representatives import (
    score_centrality,
    rank_by_centrality,
    with_medoid_entry,
)
from starsift.plans.selection import CLASS_KEYS, filter_class_members
from starsift.plans.texts import with_text
from starsift.sources.reports import format_report_lines
from starsift.sources.scratch import cached, materialize

EMBEDDING = Vectors("embedding", StoredVectors(512))


def score_member_centrality(
    encoded: DataFrame, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Return each member's ``mean_distance`` to its class, along with the ``class_size``."""
    scored = score_centrality(
        filter_class_members(encoded), CLASS_KEYS, vectors, ["vector_id", "review_id"]
    )
    return scored.withColumnRenamed("total_weight", "class_size")


def class_medoids(encoded: DataFrame, vectors: Vectors = EMBEDDING) -> DataFrame:
    """Return the medoid (most central member) of each class."""
    return rank_by_centrality(
        score_member_centrality(encoded, vectors), ["vector_id"], 1
    ).drop("rank")


def rank_central_members(
    encoded: DataFrame,
    k: int = 10,
    repeat_ties: bool = False,
    vectors: Vectors = EMBEDDING,
) -> DataFrame:
    """Return each class's medoid as rank 0, followed by its ``k`` most central members.

    With ``repeat_ties`` (legacy behaviour), all tied ranks show the first of the tied members.
    """
    ranked = rank_by_centrality(
        score_member_centrality(encoded, vectors), ["vector_id"], k
    )
    if repeat_ties:
        tie_window = Window.partitionBy(*CLASS_KEYS, "mean_distance").orderBy("rank")
        ranked = ranked.withColumns(
            {c: first(c).over(tie_window) for c in ("vector_id", "review_id")}
        )
    return with_medoid_entry(ranked).select(
        *CLASS_KEYS, "rank", "vector_id", "review_id", "mean_distance"
    )


def build_catalog_report(central_members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build each class's report lines from :func:`rank_central_members` and the review texts."""
    entries = materialize(central_members.select(*CLASS_KEYS, "rank", "review_id"))
    review_ids = entries.select("review_id").distinct()
    matched_reviews = salted_join(reviews, review_ids, ["review_id"], "left_semi")
    texts = (
        with_text(matched_reviews).groupBy("review_id").agg(F.max("text").alias("text"))
    )
    entries_with_text = salted_join(entries, texts, ["review_id"], "left").fillna(
        "", ["text"]
    )
    return format_report_lines(entries_with_text, CLASS_KEYS, "text")


def nearest_to_medoid(
    encoded: DataFrame, k: int = 10, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Return the ``k`` members nearest to each class's medoid, excluding the medoid itself."""
    members = filter_class_members(encoded)
    distances = k_medoids(
        members, CLASS_KEYS, vectors, "vector_id", 1, 0, keep=["review_id"]
    )
    non_medoids = distances.filter(col("vector_id") != col("medoid_id"))
    return top_k_per_group(
        non_medoids, CLASS_KEYS, ["distance", "vector_id"], k
    ).select(*CLASS_KEYS, "rank", "medoid_id", "vector_id", "review_id", "distance")


def cluster_opinions(
    encoded: DataFrame, k: int = 3, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Split each class into up to ``k`` clusters, each identified by its ``medoid_id``."""
    clustered = k_medoids(
        filter_class_members(encoded), CLASS_KEYS, vectors, "vector_id", k
    )
    return clustered.select("vector_id", *CLASS_KEYS, "medoid_id", "distance")


def pairwise_member_distances(
    encoded: DataFrame, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Return the full distance matrix of each class. A class of n members produces n * n rows."""
    return pairwise_distances(
        filter_class_members(encoded), CLASS_KEYS, vectors, ["vector_id"]
    ).select(
        col("vector_id_a").alias("vector_a"),
        col("vector_id_b").alias("vector_b"),
        *CLASS_KEYS,
        rounded("distance").alias("distance"),
    )


def sum_class_vectors(reviews: DataFrame, vectors: Vectors = EMBEDDING) -> DataFrame:
    """Return each class's size and sum of unit vectors. Results are additive across batches."""
    return vector_sums(filter_class_members(reviews), CLASS_KEYS, vectors)


def compute_centroids_and_spreads(class_sums: DataFrame) -> DataFrame:
    """Compute each class's centroid (``centre``) and mean pairwise distance (``spread``).

    ``class_sums`` is the output of :func:`sum_class_vectors`.
    """
    return class_sums.withColumn("centre", centroid()).select(
        *CLASS_KEYS,
        col("total_weight").alias("class_size"),
        transform("centre", rounded).alias("centre"),
        _mean_distance_between("centre", "centre").alias("spread"),
    )


def compute_product_centroids(
    reviews: DataFrame, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Return one row per product with each class's size and centroid (0 and null if absent)."""

    def pivot_value(polarity: str, column: str) -> Column:
        return first(when(col("polarity") == polarity, col(column)), ignorenulls=True)

    return (
        sum_class_vectors(reviews, vectors)
        .withColumn("centre", centroid())
        .groupBy("product_id")
        .agg(
            *(pivot_value(p, "total_weight").alias(f"n_{p}") for p in POLARITIES),
            *(pivot_value(p, "centre").alias(f"{p}_centre") for p in POLARITIES),
        )
        .fillna(0, [f"n_{polarity}" for polarity in POLARITIES])
    )


def build_class_summaries(reviews: DataFrame, vectors: Vectors) -> DataFrame:
    """Summarize each class compactly for scoring: its centroid or, if small, its member texts."""
    return group_summaries(filter_class_members(reviews), CLASS_KEYS, vectors)


def class_separation(centroids: DataFrame) -> DataFrame:
    """Return mean within- and between-class distances from :func:`compute_product_centroids`."""
    return centroids.select(
        "product_id",
        "n_positive",
        "n_negative",
        _mean_distance_between("positive_centre", "positive_centre").alias(
            "within_positive"
        ),
        _mean_distance_between("negative_centre", "negative_centre").alias(
            "within_negative"
        ),
        _mean_distance_between("positive_centre", "negative_centre").alias(
            "between_classes"
        ),
    )


def distances_to_classes(
    reviews: DataFrame,
    centroids: DataFrame,
    vectors: Vectors,
    keep: list[str],
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each review's unrounded ``positive_distance`` and ``negative_distance``.

    Distances are to the classes of the review's own product. ``centroids`` is the output of
    :func:`compute_product_centroids` or :func:`build_class_summaries`. Reviews are first counted
    per product, unless the caller passes ``group_sizes`` from ``count_by_key_hash``.
    """
    hot_groups = HotGroups.find(reviews, ["product_id"], sizes=group_sizes)
    if "polarity" in centroids.columns:
        labels = {f"{polarity}_distance": polarity for polarity in POLARITIES}
        return distances_to_summaries(
            reviews, centroids, hot_groups, vectors, keep, "polarity", labels
        )
    centroid_cols = {
        f"{polarity}_distance": f"{polarity}_centre" for polarity in POLARITIES
    }
    return distances_to_anchors(
        reviews, centroids, hot_groups, vectors, keep, centroid_cols
    )


def find_rating_mismatches(
    encoded: DataFrame, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Return members closer to their product's opposite class than to the rest of their own."""
    id_cols = ["vector_id", "review_id", *CLASS_KEYS]
    centroids = compute_product_centroids(encoded, vectors).filter(
        least("n_positive", "n_negative") > 0
    )
    distances = distances_to_classes(
        filter_class_members(encoded),
        centroids,
        vectors,
        [*id_cols, "n_positive", "n_negative"],
    )

    def select_by_polarity(if_positive: str, if_negative: str) -> Column:
        is_positive = col("polarity") == POSITIVE
        return when(is_positive, col(if_positive)).otherwise(col(if_negative))

    # A member's distance to itself is 0, so the leave-one-out mean only changes the divisor.
    size = select_by_polarity("n_positive", "n_negative")
    own_distance = try_divide(
        select_by_polarity("positive_distance", "negative_distance") * size, size - 1
    )
    other_distance = select_by_polarity("negative_distance", "positive_distance")
    return distances.select(
        *id_cols,
        rounded(own_distance).alias("own_distance"),
        rounded(other_distance).alias("other_distance"),
    ).filter(col("other_distance") < col("own_distance"))


def cluster_themes(
    encoded: DataFrame, k: int = 10, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Cluster all rows into ``k`` themes and flag the row nearest to each theme's centroid."""
    id_cols = ["vector_id", "review_id"]
    with cached(
        repartition_if_small(encoded.select(*id_cols, vectors.column))
    ) as points:
        assignments = spherical_k_means(points, vectors, k).assign(
            points, vectors, id_cols
        )
        members = materialize(
            assignments.select(
                *id_cols,
                col("cluster").alias("theme"),
                rounded("distance").alias("distance"),
            )
        )
    medoids = first_per_group(members, ["theme"], ["distance", "vector_id"]).collect()
    return members.withColumn(
        "is_medoid", col("vector_id").isin([m.vector_id for m in medoids])
    )


def find_similar_reviews(
    encoded: DataFrame, k: int = 10, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Return each row's ``k`` approximate nearest neighbours across all products and ratings."""
    return nearest_neighbours(encoded, vectors, "vector_id", k)


def find_similar_products(
    reviews: DataFrame, k: int = 5, vectors: Vectors = EMBEDDING
) -> DataFrame:
    """Return each product's ``k`` approximate nearest neighbours by summed review vector."""
    reviews_with_product = reviews.filter(col("product_id").isNotNull())
    product_sums = materialize(
        vector_sums(reviews_with_product, ["product_id"], vectors)
    )
    product_vectors = Vectors("vector_sum", StoredVectors(vectors.dimensions))
    neighbours = nearest_neighbours(product_sums, product_vectors, "product_id", k)
    return neighbours.withColumnRenamed("neighbour_id", "similar_product_id")


def _mean_distance_between(centroid_a: str, centroid_b: str) -> Column:
    """Compute the mean pairwise distance between two groups from their centroids alone."""
    return rounded(1 - dot(centroid_a, centroid_b))
