"""Test that duplicates of one row can fill a third of the table without task skew or wrong results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from starsift import settings
from starsift.llm import backoff, substring_dedup, suffix_dedup
from starsift.llm.bundles import BUNDLE_BYTES, Bundles
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, overlapping_documents, random_text

BUDGET = 4_000
PASSAGE = random_text(9, 30)
ROWS = [
    *overlapping_documents(3, 100),
    *[(500, PASSAGE)] * 100,
    *[(None, f"{PASSAGE} again")] * 100,
]


@pytest.fixture
def documents(spark, set_limit):
    set_limit(BUNDLE_BYTES, BUDGET)
    return make_documents_df(spark, ROWS)


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_duplicate_rows_are_spread_across_bundles(
    documents, set_limit, broadcast_bytes
):
    set_limit(settings.BROADCAST_BYTES, broadcast_bytes)
    by_bundle = Bundles.deal(documents).rows.groupBy("bundle")
    bundle_stats_df = by_bundle.agg(
        count("*").alias("n_rows"), F.sum(length("text")).alias("size")
    )
    n_rows, max_bundle_size = bundle_stats_df.agg(
        F.sum("n_rows"), F.max("size")
    ).first()
    assert n_rows == len(ROWS)
    assert max_bundle_size < 2 * BUDGET < 100 * len(PASSAGE)


def test_language_model_counts_every_duplicate(documents):
    scored_df = backoff.score_documents(documents).drop("perplexity")
    expected = [
        (*fields, round(score, 5))
        for *fields, score in brute_force.backoff_scores(ROWS, None, 3)
    ]
    assert_rows(
        scored_df.withColumn("log10_score", F.round("log10_score", 5)), expected
    )


def test_word_dedup_preserves_identical_rows_across_bundles(documents):
    reference_rows = brute_force.remove_repeats(ROWS, bytes.split, 13)
    expected = [
        (*fields, b" ".join(retained).decode()) for *fields, retained in reference_rows
    ]
    assert_rows(substring_dedup.remove_repeated_words(documents), expected)


def test_byte_dedup_preserves_identical_rows_across_bundles(documents):
    expected = [
        (*fields, bytes(retained))
        for *fields, retained in brute_force.remove_repeats(ROWS, bytes, 50)
    ]
    assert_rows(suffix_dedup.remove_repeated_bytes(documents), expected)
