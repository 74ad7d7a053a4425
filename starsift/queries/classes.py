"""Queries over the stored review embeddings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import reports
from starsift.plans import classes
from starsift.plans.selection import CLASS_KEYS
from starsift.queries import inputs
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import table_path


def review_mean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encoded review's mean cosine distance to the members of its class."""
    scored = classes.score_member_centrality(
        inputs.load_encoded_reviews(spark, data_dir)
    )
    return scored.select("vector_id", *CLASS_KEYS, "class_size", "mean_distance")


def class_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medoid (most central review) of each class."""
    return classes.class_medoids(inputs.load_encoded_reviews(spark, data_dir))


def central_reviews_repeat_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's medoid and ten most central reviews, repeating the first of any tie."""
    return classes.rank_central_members(
        inputs.load_encoded_reviews(spark, data_dir), repeat_ties=True
    )


def catalog_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the representative-review report lines for every encoded product."""
    source_path = inputs.reviews_path(data_dir)
    vectors_path = table_path(data_dir, "review_vectors")
    embedding_dim = classes.EMBEDDING.dimensions
    return reports.report_catalog(
        spark, source_path, scratch_path(spark), vectors_path, dimensions=embedding_dim
    )


def medoid_nearest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each class's medoid, not necessarily the most central."""
    return classes.nearest_to_medoid(inputs.load_encoded_reviews(spark, data_dir))


def review_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's pairwise cosine distance matrix in long format."""
    return classes.pairwise_member_distances(
        inputs.load_encoded_reviews(spark, data_dir)
    )


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean within-class and between-class cosine distances per product."""
    centroids = classes.compute_product_centroids(
        inputs.load_encoded_reviews(spark, data_dir)
    )
    return classes.class_separation(centroids)


def rating_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose embedding is closer to their product's opposite class than to their own."""
    return classes.find_rating_mismatches(inputs.load_encoded_reviews(spark, data_dir))


def review_k_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class into up to three opinion clusters using k-medoids."""
    return classes.cluster_opinions(inputs.load_encoded_reviews(spark, data_dir))


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all encoded reviews into ten themes and flag each theme's most representative review."""
    return classes.cluster_themes(inputs.load_encoded_reviews(spark, data_dir))


def approx_similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each encoded review across the whole catalog."""
    return classes.find_similar_reviews(inputs.load_encoded_reviews(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each encoded product by review similarity."""
    return classes.find_similar_products(inputs.load_encoded_reviews(spark, data_dir))
