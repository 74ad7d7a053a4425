"""Jobs that write reports of representative reviews and sentences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit, mode, nullif

from starsift.functions.text import strip_text
from starsift.models.sentence_vectors import SentenceVectors
from starsift.operators.encoding import Encoder, StoredVectors, Vectors
from starsift.plans import classes, embeddings, representatives, texts
from starsift.plans.selection import (
    filter_by_products,
    collect_top_product_counts,
    top_product_reviews,
)
from starsift.sources import reports
from starsift.sources.dumps import read_reviews
from starsift.sources.scratch import materialize, store


def report_reviews(
    spark: SparkSession, source: str, output: str, encoder: Encoder, k: int = 10
) -> DataFrame:
    """Report the most central positive and negative reviews of the most-reviewed product.

    Writes the ranked ``entries`` as a table and the ``report`` as text.
    """
    reviews = read_reviews(spark, source)
    top_counts = collect_top_product_counts(reviews)
    n_reviews = sum(top_counts.values())
    ranked = representatives.rank_central_reviews(
        filter_by_products(reviews, top_counts), encoder, k, n_reviews
    )
    return _write_report(ranked, "text", output)


def report_sentences(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: Encoder | None = None,
    k: int = 10,
    drop_empty: bool = False,
    vectors: str | None = None,
) -> DataFrame:
    """Report the most central positive and negative sentences of the most-reviewed product.

    Sentences are encoded with ``encoder`` or looked up in a saved ``vectors`` table; those without
    a vector are excluded. If neither is given, the job trains a model per class and writes the
    table to ``vectors``. If the table is given, the job writes lookup statistics to ``coverage``.
    ``drop_empty`` excludes blank sentences, such as the one after a trailing period, which
    otherwise tend to rank first. Writes the ranked ``entries`` as a table and ``report`` as text.
    """
    if encoder is not None and vectors is not None:
        raise ValueError("give an encoder or saved vectors, not both")
    reviews = top_product_reviews(read_reviews(spark, source))
    sentences = texts.class_sentences(reviews)
    if encoder is None:
        sentences = materialize(sentences)
    candidates = (
        sentences.filter(strip_text("sentence") != "") if drop_empty else sentences
    )
    if encoder is not None:
        vector_reader = representatives.encoded_sentence_vectors(encoder)
    elif vectors is None:
        saved_vectors = SentenceVectors.save(
            embeddings.with_class_vectors(sentences), f"{output}/vectors"
        )
        candidates = materialize(saved_vectors.lookup(candidates))
        vector_reader = saved_vectors.weighted
    else:
        saved_vectors = SentenceVectors.load(spark, vectors)
        candidates = materialize(saved_vectors.lookup(candidates))
        vector_reader = saved_vectors.weighted
        embeddings.vector_coverage(candidates).write.parquet(f"{output}/coverage")
    return _write_report(
        representatives.rank_central_sentences(candidates, vector_reader, k),
        "sentence",
        output,
    )


def report_catalog(
    spark: SparkSession,
    source: str,
    output: str,
    vectors: str,
    k: int = 10,
    dimensions: int | None = None,
) -> DataFrame:
    """Write the representative-review report for every product in a table of review vectors.

    Only vectors of length ``dimensions`` are used, which defaults to the most common length.
    """
    encoded = spark.read.parquet(vectors)
    most_common_length = mode(
        nullif(array_size("embedding"), lit(0)), deterministic=True
    )
    dimensions = dimensions or encoded.agg(most_common_length).first()[0] or 1
    stored_vectors = Vectors("embedding", StoredVectors(dimensions))
    ranked = classes.rank_central_members(encoded, k, vectors=stored_vectors)
    lines = classes.build_catalog_report(ranked, read_reviews(spark, source))
    reports.write_catalog_report(lines, output)
    return reports.read_catalog_report(spark, output)


def _write_report(ranked: DataFrame, text_col: str, output: str) -> DataFrame:
    entries = store(representatives.build_report_entries(ranked), f"{output}/entries")
    reports.write_review_report(entries, text_col, f"{output}/report")
    return entries
