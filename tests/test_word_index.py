"""Tests for partitioning and sharding in the word index."""

import math
from pathlib import Path

import pytest

from starsift import settings
from starsift.plans.texts import build_word_index
from starsift.queries import inputs, texts_sql
from starsift.queries.texts import review_word_index
from tests.compare import assert_matches_sql, assert_rows

REVIEWS_SCHEMA = "product_id string, star_rating string, review_body string"


def test_partition_count_scales_with_input_size(spark, sample_dir, set_limit):
    set_limit(settings.INDEX_BYTES, 3_000)
    n_bytes = Path(inputs.reviews_path(sample_dir)).stat().st_size
    index = build_word_index(inputs.load_reviews(spark, sample_dir))
    assert index.rdd.getNumPartitions() == math.ceil(n_bytes / 3_000) > 8


def test_unskewed_products_are_not_shuffled_by_word(spark, sample_dir, capsys):
    index = build_word_index(inputs.load_reviews(spark, sample_dir))
    assert index.collect()
    index.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        "hashpartitioning(product_id" in final_plan
        and "hashpartitioning(word" not in final_plan
    )


@pytest.mark.parametrize("index_rows", [1, 5, 1_000])
def test_edge_case_counts_match_sql_with_or_without_sharding(
    spark, odd_dir, set_limit, index_rows
):
    set_limit(settings.INDEX_ROWS, index_rows)
    assert_matches_sql(
        review_word_index(spark, odd_dir), texts_sql.REVIEW_WORD_INDEX, odd_dir
    )


@pytest.mark.parametrize("index_rows", [1, 1_000])
def test_handles_nulls_empty_strings_and_duplicate_rows(spark, set_limit, index_rows):
    set_limit(settings.INDEX_ROWS, index_rows)
    # These reviews are synthetic.
    rows = [("P", "5", "Good, good")] * 2 + [
        ("P", None, "good"),
        ("P", "1", None),
        ("P", "1", ""),
    ]
    rows += [(None, "5", "good"), ("", "2", "bad")]
    expected = [("good", "P", 5, 3, 2, 0), ("bad", "", 1, 1, 0, 1)]
    assert_rows(build_word_index(spark.createDataFrame(rows, REVIEWS_SCHEMA)), expected)
    assert_rows(build_word_index(spark.createDataFrame([], REVIEWS_SCHEMA)), [])
