"""Review statistics and cleaning jobs. ``source`` is a review table or a dump with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.operators.concurrency import run_concurrently
from starsift.plans import cleaning, estimates, statistics, texts
from starsift.sources.dumps import read_reviews
from starsift.sources.scratch import materialize, store


def summarise(spark: SparkSession, source: str, output: str, k: int = 10) -> DataFrame:
    """Summarize review counts per customer and per product.

    Writes the statistics to ``summary`` and the ``k`` largest groups per dimension to ``leaders``.
    """
    group_sizes = materialize(
        statistics.compute_group_sizes(read_reviews(spark, source))
    )
    summary, _ = run_concurrently(
        spark,
        lambda: store(
            statistics.summarize_group_sizes(group_sizes), f"{output}/summary"
        ),
        lambda: statistics.largest_groups(group_sizes, k).write.parquet(
            f"{output}/leaders"
        ),
    )
    return summary


def rank_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rank all customers and all products by review count.

    The output is partitioned by ``dimension``. Within a partition, file name order is rank order.
    """
    group_sizes = statistics.compute_group_sizes(read_reviews(spark, source))
    ranking = statistics.rank_group_sizes(group_sizes)
    ranking.orderBy("dimension", "position").write.partitionBy("dimension").parquet(
        output
    )
    return spark.read.schema(ranking.schema).parquet(output).select(ranking.columns)


def query_counts(
    spark: SparkSession,
    source: str,
    output: str,
    sql: str = statistics.SIZE_DISTRIBUTION_QUERY,
) -> DataFrame:
    """Run a SQL query against the customer_review_counts and product_review_counts views."""
    return store(
        statistics.query_review_counts(read_reviews(spark, source), sql), output
    )


def estimate_distinct_keys(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Estimate distinct customer and product counts, per delivery and cumulatively.

    Writes the ``estimates`` and the per-delivery ``sketches``. Sketches from later deliveries can
    be merged with these without rescanning the reviews.
    """
    sketches = store(
        estimates.build_delivery_sketches(read_reviews(spark, source)),
        f"{output}/sketches",
    )
    return store(estimates.distinct_key_estimates(sketches), f"{output}/estimates")


def clean(
    spark: SparkSession,
    source: str,
    output: str,
    min_reviews: int = 2,
    min_sentences: int = 2,
) -> DataFrame:
    """Drop short reviews and reviews of products with too few reviews.

    Writes the cleaned ``reviews`` and the input's approximate ``medians``, which are useful for
    tuning the thresholds.
    """
    reviews = read_reviews(spark, source)
    medians = statistics.approx_size_medians(statistics.compute_group_sizes(reviews))

    def write_reviews() -> DataFrame:
        cleaned = cleaning.clean_reviews(reviews, min_reviews, min_sentences)
        return store(cleaned, f"{output}/reviews")

    return run_concurrently(
        spark, write_reviews, lambda: medians.write.parquet(f"{output}/medians")
    )[0]


def clean_by_median(
    spark: SparkSession, source: str, output: str, min_sentences: int = 2
) -> DataFrame:
    """Drop short reviews and reviews whose customer or product is below the median review count."""
    return store(
        cleaning.clean_by_median(read_reviews(spark, source), min_sentences), output
    )


def audit_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    min_reviews: int = 2,
    min_sentences: int = 2,
) -> DataFrame:
    """Audit which reviews cleaning keeps or drops, and why.

    Writes the ``dropped`` rows with their outcome and a ``summary`` per outcome.
    """
    audited = cleaning.with_cleaning_outcome(
        read_reviews(spark, source), min_reviews, min_sentences
    )
    dropped = audited.filter(col("outcome") != cleaning.OUTCOME_KEPT).drop(
        "n_sentences"
    )
    dropped.write.parquet(f"{output}/dropped")
    return store(cleaning.summarize_outcomes(audited), f"{output}/summary")


def index_words(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Build an inverted index from review words to products, sorted by word within each file."""
    index = texts.build_word_index(read_reviews(spark, source))
    return store(index.sortWithinPartitions("word", "product_id"), output)
