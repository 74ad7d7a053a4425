"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from starsift.plans import cleaning, selection
from starsift.queries import classes, inputs, representatives, statistics, tags, texts
from starsift.queries.cleaning import top_by_median_sentences
from starsift.sources.commits import UpsertTable
from tests.spark_jobs import count_jobs


@pytest.fixture
def explain(capsys, set_conf):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's plan."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def _scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


def test_top_products_scans_one_column_and_avoids_global_sort(spark, odd_dir, explain):
    plan = explain(statistics.top_products(spark, odd_dir))
    assert _scanned_columns(plan) == {"product_id"} and "TakeOrderedAndProject" in plan


def test_top_product_and_tag_filters_are_pushed_down(spark, odd_dir, explain):
    reviews_df = selection.top_product_reviews(inputs.load_reviews(spark, odd_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(product_id,HOT\)", explain(reviews_df))
    assert re.search(
        r"PushedFilters: .*In\(tag", explain(tags.tag_index_search(spark, odd_dir))
    )


def test_cleaning_joins_on_a_salted_key(spark, odd_dir, tight_limits, explain):
    plan = explain(cleaning.clean_reviews(inputs.load_reviews(spark, odd_dir)))
    assert len(re.findall(r"hashpartitioning\(product_id#\d+, _shard#\d+", plan)) == 2


def test_salting_preserves_column_pruning(spark, odd_dir, tight_limits, explain):
    plan = explain(top_by_median_sentences(spark, odd_dir))
    assert _scanned_columns(plan) == {"customer_id", "product_id", "review_body"}


def test_medoids_avoid_expensive_joins_and_apply_limit_before_shuffle(
    spark, odd_dir, tight_limits, explain
):
    plan = explain(classes.class_medoids(spark, odd_dir))
    assert not re.search("SortMergeJoin|ShuffledHashJoin|Cartesian|NestedLoop", plan)
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        statistics.product_rating_classes,
        texts.distinct_class_sentences,
        texts.approx_frequent_sentences,
        tags.tag_usage_summary,
        tags.top_tags_by_place_and_year,
    ],
)
def test_count_queries_use_partial_aggregation_and_no_python_udfs(
    spark, odd_dir, explain, query
):
    plan = explain(query(spark, odd_dir))
    assert "partial_count" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_skewed_class_does_not_rescan_input(spark, odd_dir, tight_limits, explain):
    plan = explain(classes.review_mean_distances(spark, odd_dir))
    assert plan.count("review_vectors.parquet") == 1


def test_catalog_is_ranked_before_rare_products_are_filtered(spark, odd_dir, explain):
    plan = explain(representatives.representative_reviews_all_products(spark, odd_dir))
    assert plan.index("Join LeftSemi") < plan.index("WindowGroupLimit")


@pytest.mark.parametrize(
    ("n_keys", "pushed"), [(3, r"In\(id"), (1_500, r"LessThanOrEqual\(id,1499")]
)
def test_merge_pushes_down_key_filter_without_shuffling_stored_rows(
    spark, tmp_path, explain, n_keys, pushed
):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(5_000), "first")
    matched_df = table.read_before("second", matching=spark.range(n_keys))
    plan = explain(matched_df)
    assert (
        re.search(f"PushedFilters: .*{pushed}", plan) and "hashpartitioning" not in plan
    )
    assert matched_df.count() == n_keys


@pytest.mark.parametrize(
    ("query", "n_jobs"),
    [(representatives.representative_reviews, 9)],
)
def test_reports_with_small_model_stay_within_job_limit(
    spark, sample_dir, query, n_jobs
):
    assert count_jobs(spark, lambda: query(spark, sample_dir).collect()) <= n_jobs
