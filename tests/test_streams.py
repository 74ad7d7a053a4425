"""Tests that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.queries import inputs, streams_sql
from starsift.sources import files
from starsift.sources.tables import read_file_stream
from starsift.streaming import classes, photos, reviews
from starsift.streaming.base import RunningAggregate
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file and returns the directory's stream."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_file(table: str, rows: list[tuple]):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(odd_tables.to_arrow(table, rows), landing_dir / file_name)
        return read_file_stream(spark, str(landing_dir), table, files_per_batch=1)

    return write_file


@pytest.fixture
def run_with_crashes(deliver, monkeypatch):
    """Return a helper that runs a job on three files, crashing after every commit of the second."""
    original_publish = files.publish

    def publish_then_crash(rows, path):
        original_publish(rows, path)
        raise RuntimeError("planned crash")

    def run(make_job):
        table = make_job().source_table
        rows = odd_tables.build()[table]
        make_job().catch_up(deliver(table, rows[2::3]))

        stream_df = deliver(table, rows[1::3])
        n_crashes = 0
        with monkeypatch.context() as patch:
            patch.setattr(files, "publish", publish_then_crash)
            while n_crashes < 5:
                try:
                    make_job().catch_up(stream_df)
                    break
                except StreamingQueryException as error:
                    assert "planned crash" in str(error)
                    n_crashes += 1
        assert 0 < n_crashes < 5

        job = make_job()
        job.catch_up(deliver(table, rows[0::3]))
        return job

    return run


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (reviews.ReviewStatisticsStream, streams_sql.STREAM_REVIEW_STATISTICS),
        (reviews.MonthlyRatingsStream, streams_sql.STREAM_MONTHLY_RATING_CLASSES),
        (classes.ClassCentresStream, streams_sql.STREAM_CLASS_CENTRES),
        (photos.TagIndexStream, streams_sql.STREAM_TAG_INDEX),
    ],
    ids=["statistics", "monthly", "centres", "tags"],
)
def test_running_aggregates_match_batch(
    spark, odd_dir, tmp_path, run_with_crashes, job_class, sql
):
    job = run_with_crashes(lambda: job_class(spark, f"{tmp_path}/out"))
    assert_matches_sql(job.result(), sql, odd_dir)
    if isinstance(job, RunningAggregate):
        assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()


def test_keeps_latest_reviews_and_quarantines_null_ids(
    spark, odd_dir, tmp_path, run_with_crashes
):
    job = run_with_crashes(
        lambda: reviews.LatestReviewsStream(spark, f"{tmp_path}/out")
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_LATEST_REVIEWS, odd_dir)
    null_id_df = inputs.load_reviews(spark, odd_dir).filter("review_id IS NULL")
    assert_rows(job.unidentified.read(), null_id_df.collect())


def test_cleaning_emits_each_row_once(spark, odd_dir, tmp_path, run_with_crashes):
    job = run_with_crashes(lambda: reviews.CleanReviewsStream(spark, f"{tmp_path}/out"))
    cleaned = job.result().drop(
        "helpful_votes", "verified_purchase", "review_date", "delivered_on"
    )
    assert_matches_sql(cleaned, streams_sql.STREAM_CLEAN_REVIEWS, odd_dir)


def test_first_review_is_buffered_until_any_second_review_arrives(
    spark, tmp_path, deliver
):
    job = reviews.CleanReviewsStream(spark, f"{tmp_path}/out", max_commits=1)

    def ingest_and_get_ids(review_id: str, body: str | None) -> list[str]:
        row = (
            review_id,
            "C",
            "P",
            "5",
            None,
            None,
            body,
            None,
            odd_tables.DELIVERY_DATES[0],
        )
        return sorted(
            r.review_id for r in job.catch_up(deliver("reviews", [row])).collect()
        )

    assert ingest_and_get_ids("R1", "Two. Sentences") == []
    assert job.held.read().count() == 1
    assert ingest_and_get_ids("R2", None) == ["R1"]
    assert job.held.read().isEmpty()
    assert ingest_and_get_ids("R3", "Two. More") == ["R1", "R3"]


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path, deliver):
    line = (1, "f", odd_tables.DELIVERY_DATES[0], "1\tann\tsea\tT\tp\t0")
    job = photos.TagIndexStream(spark, f"{tmp_path}/out")
    query = job.start(deliver("photo_lines", [line]), interval="1 second")
    try:
        query.processAllAvailable()
        pq.write_table(
            odd_tables.to_arrow("photo_lines", [line]), tmp_path / "old.parquet"
        )
        os.utime(tmp_path / "old.parquet", (86_400, 86_400))
        (tmp_path / "old.parquet").rename(tmp_path / "landing" / "old.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("tag", "owner", "n_uses"), [("sea", "ann", 2)])


def test_catch_up_resumes_from_changelog_checkpoint(spark, tmp_path, deliver):
    line = (1, "f", odd_tables.DELIVERY_DATES[0], "1\tann\tsea\tT\tp\t0")
    job = photos.TagIndexStream(spark, f"{tmp_path}/out")
    query = job.start(deliver("photo_lines", [line]), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert_rows(job.catch_up(deliver("photo_lines", [line])).select("n_uses"), [(2,)])
    state_files = {
        file.name for file in (tmp_path / "out/checkpoint/state").rglob("*.*")
    }
    assert {"1.changelog", "2.zip"} <= state_files and "2.changelog" not in state_files


def test_scoring_scores_each_row_once(spark, odd_dir, tmp_path, run_with_crashes):
    job_args = (
        f"{tmp_path}/out",
        inputs.encoder(spark, odd_dir),
        inputs.load_reviews(spark, odd_dir),
    )
    job = run_with_crashes(lambda: classes.ReviewScoringStream(spark, *job_args))
    assert_matches_sql(job.result(), streams_sql.STREAM_REVIEW_SCORING, odd_dir)


def test_audit_counts_and_quarantine(spark, odd_dir, tmp_path, run_with_crashes):
    job = run_with_crashes(lambda: photos.PhotoAuditStream(spark, f"{tmp_path}/out"))
    assert_matches_sql(job.result(), streams_sql.STREAM_PHOTO_LINE_AUDIT, odd_dir)
    quarantined = job.quarantine.read()
    assert (
        quarantined.drop("outcome")
        .exceptAll(inputs.photo_lines(spark, odd_dir))
        .isEmpty()
    )
    rejected_counts = job.result().filter("outcome != 'indexed'").drop("first_line_id")
    assert_rows(
        quarantined.groupBy("file_name", "outcome").count(), rejected_counts.collect()
    )
