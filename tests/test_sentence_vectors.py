"""Tests for sentence vector storage, lookup by text and reporting, using synthetic reviews."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from starsift import cli, settings
from starsift.models.sentence_vectors import SentenceVectors
from tests.compare import assert_rows

UP, DOWN = "positive", "negative"
SAVED_VECTORS_SCHEMA = "polarity string, sentence string, vector array<double>"
DUMP = """\
review_id\tproduct_id\tstar_rating\treview_body
R1\tP\t5\tLoud.Warm.New
R2\tP\t4\tLoud.Fast
R3\tP\t1\tLoud
R4\tQ\t5\tWarm.
"""


@pytest.fixture(
    params=[settings.BROADCAST_BYTES.default, 1], ids=["broadcast", "shuffled"]
)
def both_routes(request, set_limit, tight_limits):
    set_limit(settings.BROADCAST_BYTES, request.param)


def _vectors(spark, *rows) -> SentenceVectors:
    return SentenceVectors.of(spark.createDataFrame(list(rows), SAVED_VECTORS_SCHEMA))


def test_lookup_requires_exact_text_and_polarity_match(spark, both_routes):
    saved = _vectors(spark, (UP, "Café", [1.0]), (DOWN, "Café", [2.0]), (UP, "", [3.0]))
    known = {(UP, "Café"): [1.0], (DOWN, "Café"): [2.0], (UP, ""): [3.0]}
    texts = [
        "café",
        " Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        " ",
        None,
        "x" * 100_000,
    ]
    keys = [*known, *known, (DOWN, ""), (None, "Café"), *((UP, text) for text in texts)]
    columns = ["a.b", "vector", "polarity", "sentence"]
    result_df = saved.lookup(
        spark.createDataFrame([(7, "old", *key) for key in keys], columns)
    )
    assert result_df.columns == ["a.b", "polarity", "sentence", "found", "vector"]
    assert_rows(result_df, [(7, *key, key in known, known.get(key)) for key in keys])


def test_duplicate_and_incomplete_saved_rows_do_not_fan_out_lookup(spark, both_routes):
    duplicates = [(UP, "a", [2.0, 0.0]), (UP, "a", [1.0, 5.0]), (UP, "a", None)] * 2
    saved = _vectors(
        spark, *duplicates, (UP, "b", None), (UP, "c", []), (UP, None, [1.0])
    )
    keys_df = spark.createDataFrame(
        [(UP, s) for s in [*"abc", None]], ["polarity", "sentence"]
    )
    expected = [
        (UP, "a", True, [1.0, 5.0]),
        *((UP, s, False, None) for s in [*"bc", None]),
    ]
    assert_rows(saved.lookup(keys_df), expected)
    assert_rows(_vectors(spark).lookup(keys_df).select("found"), [(False,)] * 4)


def test_rejects_mixed_vector_dimensions(spark):
    with pytest.raises(ValueError, match="one length, not 1 to 2"):
        _vectors(spark, (UP, "a", [1.0]), (DOWN, "b", [1.0, 2.0]))


def test_lookup_salts_matched_and_unmatched_hot_keys(
    spark, set_limit, set_conf, capsys
):
    set_limit(settings.BROADCAST_BYTES, 1)
    set_limit(settings.HOT_KEY_ROWS, 1_000)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")
    text = "CASE id % 3 WHEN 0 THEN 'known' WHEN 1 THEN 'unknown' ELSE string(id) END AS sentence"
    keys_df = spark.range(30_000, numPartitions=32).selectExpr(
        f"'{UP}' AS polarity", text
    )
    result_df = _vectors(spark, (UP, "known", [1.0]), (UP, "2", [2.0])).lookup(keys_df)
    result_df.explain()
    assert re.search(
        r"SortMergeJoin \[[^]]*sentence#\d+, _shard", capsys.readouterr().out
    )
    assert_rows(
        result_df.groupBy("vector").count(),
        [([1.0], 10_000), ([2.0], 1), (None, 19_999)],
    )
    sizes = result_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), count("vector")
    )
    assert max(row.n for row in sizes.collect()) < 4_000


def test_report_with_custom_vectors_excludes_unmatched_sentences(spark, tmp_path):
    (dump := tmp_path / "dump").write_text(DUMP)
    rows = [
        (UP, "Loud", [1.0, 0.0]),
        (UP, "Warm", [0.0, 2.0]),
        (UP, "Fast", [-3.0, 0.0]),
    ]
    spark.createDataFrame(rows, SAVED_VECTORS_SCHEMA).write.parquet(
        path := f"{tmp_path}/own"
    )
    cli.main(
        ["representative-sentences", str(dump), f"{tmp_path}/out", "--vectors", path]
    )
    entries = spark.read.parquet(f"{tmp_path}/out/entries")
    expected = [
        (0, "Loud", 0.75),
        (1, "Loud", 0.75),
        (2, "Warm", 0.75),
        (3, "Fast", 1.25),
    ]
    assert_rows(entries.select("rank", "sentence", "mean_distance"), expected)
    coverage = spark.read.parquet(f"{tmp_path}/out/coverage")
    assert_rows(coverage, [("P", UP, 4, 3, 5, 4), ("P", DOWN, 1, 0, 1, 0)])


def test_cli_saves_and_looks_up_encoder_vectors(spark, tmp_path):
    (dump := tmp_path / "dump").write_text(DUMP)
    words = [("loud", [1.0]), ("warm", [2.0])]
    spark.createDataFrame(words, ["word", "vector"]).write.parquet(
        model := f"{tmp_path}/words"
    )
    cli.main(
        ["save-sentence-vectors", str(dump), f"{tmp_path}/saved", "--encoder", model]
    )
    cli.main(
        [
            "lookup-sentences",
            str(dump),
            f"{tmp_path}/out",
            "--vectors",
            f"{tmp_path}/saved",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/out").filter(
        "review_id IN ('R1', 'R4')"
    )
    expected = [
        ("Loud", [1.0]),
        ("Warm", [2.0]),
        ("New", None),
        ("Warm", [2.0]),
        ("", None),
    ]
    assert_rows(result_df.select("sentence", "vector"), expected)
