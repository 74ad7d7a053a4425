"""Test the per-class summaries persisted by the review scoring stream."""

import pytest

from starsift import settings
from starsift.operators.skew import HotGroups, count_by_key_hash
from starsift.plans.classes import build_class_summaries, compute_product_centroids
from starsift.queries import inputs, streams_sql
from starsift.sources.tables import stream_table
from starsift.streaming.classes import ReviewScoringStream
from tests import brute_force as brute
from tests.compare import assert_matches_sql, assert_rows


def _make_scoring_job(spark, data_dir: str, output_dir) -> ReviewScoringStream:
    encoder = inputs.encoder(spark, data_dir)
    history_df = inputs.load_reviews(spark, data_dir)
    return ReviewScoringStream(spark, str(output_dir), encoder, history_df)


def _assert_scores_match_sql(job: ReviewScoringStream, data_dir: str) -> None:
    scores_df = job.catch_up(stream_table(job.spark, data_dir, "reviews"))
    assert_matches_sql(scores_df, streams_sql.STREAM_REVIEW_SCORING, data_dir)


def _with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_stored_summaries_are_smaller_than_review_text(spark, sample_dir, tmp_path):
    _assert_scores_match_sql(_make_scoring_job(spark, sample_dir, tmp_path), sample_dir)
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "centres").rglob("*.parquet")
    )
    assert stored_bytes < sum(
        len(row["review_body"] or "") for row in brute.table(sample_dir, "reviews")
    )


@pytest.mark.parametrize("listed_rows", [0, 2, 1_000])
def test_scores_are_exact_regardless_of_summary_format_and_batching(
    spark, odd_dir, tmp_path, tight_limits, set_limit, set_conf, listed_rows
):
    set_limit(settings.MAX_LISTED_ROWS, listed_rows)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    _assert_scores_match_sql(_make_scoring_job(spark, odd_dir, tmp_path), odd_dir)


def test_resumes_from_state_with_centroid_for_every_class(spark, odd_dir, tmp_path):
    job = _make_scoring_job(spark, odd_dir, tmp_path)
    job.centres.compact(compute_product_centroids(job.history, job.vectors))
    _assert_scores_match_sql(job, odd_dir)


def test_edge_case_batch_is_scanned_once_for_products_and_once_for_scoring(
    spark, odd_dir, tmp_path, set_limit
):
    set_limit(settings.HOT_KEY_ROWS, 5)
    job = _make_scoring_job(spark, odd_dir, tmp_path)
    job.centres.compact(build_class_summaries(job.history, job.vectors))
    batch_df, rows_read = _with_read_counter(job.history)
    job.store(batch_df, "all")
    assert rows_read.value == 2 * job.history.count()
    assert_matches_sql(job.result(), streams_sql.STREAM_REVIEW_SCORING, odd_dir)


def test_history_is_counted_once_before_aggregating_large_classes(
    spark, odd_dir, tmp_path, set_limit
):
    set_limit(settings.MAX_LISTED_ROWS, 2)
    job = _make_scoring_job(spark, odd_dir, tmp_path)
    history_df, rows_read = _with_read_counter(job.history)
    build_class_summaries(history_df, job.vectors)
    assert rows_read.value == 2 * job.history.count()


def test_precomputed_sizes_yield_same_hot_groups_with_null_keys(spark, set_limit):
    set_limit(settings.HOT_KEY_ROWS, 2)
    df = spark.createDataFrame([(None,)] * 3 + [("a",)] * 5 + [("",)] * 2, "key string")
    sizes_df = count_by_key_hash(df.groupBy("key").count(), ["key"], "count")
    actual = HotGroups.find(df, ["key"], sizes=sizes_df)
    expected = HotGroups.find(df, ["key"])
    assert_rows(actual.shard_counts, expected.shard_counts.collect())
    assert_rows(actual.outside(df), [("",)] * 2)
