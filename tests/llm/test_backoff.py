import math
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starsift.llm import cli
from starsift.llm.backoff import _join_other_bundle_counts, score_documents
from starsift.llm.bundles import BUNDLE_BYTES, Bundles
from starsift.llm.ngrams import PARTS, NGramCounts, explode_ngrams, mark_shared_ngrams
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, edge_case_rows, overlapping_documents


@pytest.mark.parametrize(
    ("training", "order"),
    [
        (None, 3),
        (None, 1),
        (overlapping_documents(1, 20) + edge_case_rows(), 4),
        ([], 2),
    ],
)
def test_scores_match_reference_implementation(spark, set_limit, training, order):
    set_limit(BUNDLE_BYTES, 8_000)
    rows = edge_case_rows() + overlapping_documents(1)
    training_df = None if training is None else make_documents_df(spark, training)
    scored_df = score_documents(
        make_documents_df(spark, rows), training_df, order
    ).drop("perplexity")
    expected = brute_force.backoff_scores(rows, training, order)
    expected_rounded = [(*counts, round(score, 5)) for *counts, score in expected]
    assert_rows(
        scored_df.withColumn("log10_score", F.round("log10_score", 5)), expected_rounded
    )


def test_scores_match_hand_computed_example(spark):
    training_df = make_documents_df(spark, [(1, "a b c"), (2, "a b d"), (3, "b c")])
    scored_df = score_documents(
        make_documents_df(spark, [(1, "A b c, d e"), (2, None)]), training_df
    )
    product = (2 / 8) * (2 / 2) * (1 / 2) * (0.4**2 * 1 / 8) * (0.4**3 * 1 / 8)
    expected = [
        (1, 5, 2, 1, math.log10(product), product ** (-1 / 5)),
        (2, 0, 0, 0, 0.0, None),
    ]
    assert_rows(scored_df, expected)


def test_empty_table(spark):
    assert_rows(score_documents(make_documents_df(spark, [])), [])


def test_input_is_scanned_only_for_sizing_and_bundling(spark):
    rows = edge_case_rows() + overlapping_documents(1)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    documents_df = make_documents_df(spark, rows)
    scored_df = score_documents(
        documents_df.mapInArrow(count_rows, documents_df.schema)
    ).drop("perplexity")
    expected = [
        (*counts, round(score, 5))
        for *counts, score in brute_force.backoff_scores(rows, None, 3)
    ]
    assert_rows(
        scored_df.withColumn("log10_score", F.round("log10_score", 5)), expected
    )
    assert n_rows_read.value == 2 * len(rows)


def test_stored_bundles_join_counts_without_shuffle_or_sort(spark, capsys):
    score_documents(make_documents_df(spark, overlapping_documents(1))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange shufflepartitionid") == plan.count("Sort [bundle") == 1


def test_count_aggregation_and_join_reuse_exchange(spark, capsys):
    bundles = Bundles.deal(make_documents_df(spark, overlapping_documents(1))).stored()
    ngrams_df = explode_ngrams(bundles, 3, PARTS, mark_shared_ngrams(bundles, 3))
    joined_df = _join_other_bundle_counts(ngrams_df)
    assert joined_df.collect()
    joined_df.explain()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(ngram", capsys.readouterr().out
    )


def test_storing_bundles_checkpoints_to_scratch_dir_and_restores_config(
    spark, tmp_path
):
    sc = spark.sparkContext
    sc.setCheckpointDir(str(tmp_path))
    try:
        stored_df = (
            Bundles.deal(make_documents_df(spark, overlapping_documents(1)))
            .stored()
            .rows
        )
        assert Path(urlparse(sc.getCheckpointDir()).path).parent == tmp_path
    finally:
        sc.setCheckpointDir(None)
    assert (
        "/starsift-"
        in stored_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_incrementally_updated_model_matches_training_on_all_texts(spark, tmp_path):
    tables = {
        "may": overlapping_documents(1, 20),
        "june": edge_case_rows(),
        "corpus": edge_case_rows() + overlapping_documents(1),
    }
    for name, rows in tables.items():
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/{name}")
    base_model_path, updated_model_path, scores_path = (
        f"{tmp_path}/{name}" for name in ("first", "both", "scores")
    )
    cli.main(["count-ngrams", f"{tmp_path}/may", base_model_path, "--order", "2"])
    cli.main(
        [
            "count-ngrams",
            f"{tmp_path}/june",
            updated_model_path,
            "--model",
            base_model_path,
        ]
    )
    cli.main(
        ["score", f"{tmp_path}/corpus", scores_path, "--model", updated_model_path]
    )

    scored_df = spark.read.parquet(scores_path).drop("perplexity")
    expected = brute_force.backoff_scores(
        tables["corpus"], tables["may"] + tables["june"], 2
    )
    expected_rounded = [(*counts, round(score, 5)) for *counts, score in expected]
    assert_rows(
        scored_df.withColumn("log10_score", F.round("log10_score", 5)), expected_rounded
    )


def test_model_retains_rare_ngrams_and_rejects_higher_order(spark, tmp_path):
    documents_df = make_documents_df(spark, [(1, "a b c"), (1, "A b"), (None, None)])
    model = NGramCounts.build(documents_df, f"{tmp_path}/model", order=2)
    counts = sorted(row["count"] for table in model.tables for row in table.collect())
    assert counts == [1, 1, 2, 2, 2, 5]
    with pytest.raises(ValueError, match="up to 2 words"):
        score_documents(documents_df, model, order=3)


def test_hot_ngram_is_preaggregated_per_bundle_before_join(spark):
    bundles = Bundles.deal(
        make_documents_df(spark, [(doc_id, "la " * 50) for doc_id in range(400)])
    )
    counts = [row.uses for row in explode_ngrams(bundles, 2, PARTS).collect()]
    assert len(counts) <= 3 * bundles.n_shards and sum(counts) == 400 * (50 + 50 + 49)
