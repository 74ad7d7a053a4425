"""Tests for semantic search against a brute-force comparison of every query with every review."""

import numpy as np
import pyarrow as pa
import pytest

from starsift import cli, settings
from starsift.jobs.search import EncodedReviews
from starsift.models.encoders import HashingEncoder, TextHashEncoder
from starsift.operators.encoding import StoredVectors, Vectors
from starsift.operators.search import (
    PackedVectors,
    nearest_per_group,
    pack_unit_vectors,
)
from starsift.queries import inputs
from starsift.sources.tables import table_path
from tests import brute_force as brute
from tests.compare import assert_rows

TEXTS = [
    "Great album, warm",
    " dull PIANO",
    "музыка",
    "up down",
    "10/10",
    "",
    None,
    "музыка",
]


def _expected_results(data_dir: str, k: int) -> list[tuple]:
    model = brute.load_encoder_weights(data_dir)
    expected = []

    def to_unit_vector(text):
        vector = brute.encode(text, model)
        return brute.units([vector])[0] if vector is not None and vector.any() else None

    def sort_key(row: tuple) -> list:
        return [-row[-1], *((value is None, value or "") for value in row[:-1])]

    reviews = [
        r
        for r in brute.table(data_dir, "reviews")
        if to_unit_vector(r["review_body"]) is not None
    ]
    for text in (text for text in set(TEXTS) if to_unit_vector(text) is not None):
        for polarity in ("positive", "negative"):
            scored = [
                (
                    r["review_id"],
                    r["product_id"],
                    body,
                    round(float(to_unit_vector(text) @ to_unit_vector(body)), 9),
                )
                for r in reviews
                if brute.polarity(r) == polarity and (body := r["review_body"].strip())
            ]
            ranked = enumerate(sorted(scored, key=sort_key)[:k], start=1)
            expected += [(text, polarity, rank, *row) for rank, row in ranked]
    return expected


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory) -> str:
    store_path = f"{tmp_path_factory.mktemp('search')}/s"
    model_path = table_path(odd_dir, "encoder_weights")
    cli.main(
        [
            "index-reviews",
            table_path(odd_dir, "reviews"),
            store_path,
            "--encoder",
            model_path,
        ]
    )
    return store_path


@pytest.mark.parametrize(
    ("k", "lowered"),
    [(10, None), (1, settings.BROADCAST_BYTES), (500, settings.MODEL_BYTES)],
    ids=["plain", "a_block_per_text", "joined_model"],
)
def test_search_matches_brute_force(spark, odd_dir, stored, set_limit, k, lowered):
    if lowered:
        set_limit(lowered, 1)
    results_df = EncodedReviews.open(
        spark, stored, inputs.encoder(spark, odd_dir)
    ).search(TEXTS, k)
    assert_rows(results_df, _expected_results(odd_dir, k))


def test_search_reads_only_the_store_and_skips_tokenization(
    spark, odd_dir, stored, capsys
):
    results_df = EncodedReviews.open(
        spark, stored, inputs.encoder(spark, odd_dir)
    ).search(["live"])
    results_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        all(stored in file for file in results_df.inputFiles()) and "regexp" not in plan
    )
    assert "row_number(), 10, Partial" in plan


def test_queries_without_an_embedding_return_no_results(
    spark, odd_dir, stored, tmp_path
):
    options = ["--encoder", table_path(odd_dir, "encoder_weights"), "--texts", "10/10"]
    cli.main(["search-reviews", stored, f"{tmp_path}/out", *options])
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [])
    assert_rows(
        EncodedReviews.open(spark, stored, inputs.encoder(spark, odd_dir)).search([]),
        [],
    )


@pytest.mark.parametrize("encoder", [HashingEncoder(512), TextHashEncoder(100)])
def test_rejects_mismatched_encoder(spark, stored, encoder):
    with pytest.raises(ValueError, match="another model"):
        EncodedReviews.open(spark, stored, encoder)


def test_tie_breaking_considers_all_tied_rows(spark):
    columns = "id % 2 AS half", "-id AS name", "array(1.0D, id * 1e-9) AS vector"
    df = spark.range(9_000, numPartitions=2).selectExpr(*columns)
    packed_df = pack_unit_vectors(
        df, Vectors("vector", StoredVectors(2)), ["half", "name"]
    )
    results_df = nearest_per_group(
        packed_df, np.array([[1.0, 0.0]]), "half", ["name"], 1
    )
    assert_rows(results_df, [(0, -8_998, 0, 1.0, 1), (1, -8_999, 0, 1.0, 1)])


def test_store_uses_under_two_bytes_per_dimension(spark, sample_dir, tmp_path):
    reviews_df = inputs.load_reviews(spark, sample_dir)
    encoder = inputs.encoder(spark, sample_dir)
    n_stored = EncodedReviews.build(
        reviews_df, encoder, f"{tmp_path}/store"
    ).table.count()
    n_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert n_bytes < 2 * encoder.dimensions * n_stored


def test_packing_preserves_double_precision_at_any_scale(spark):
    random_vectors = np.random.default_rng(0).standard_normal((3, 4)) * [
        [1e-100],
        [1],
        [1e100],
    ]
    edge_cases = [
        [-128, 127, 0, 1],
        [np.nextafter(1, 0), -1e-300, 0, 0],
        [0.5, -0.25, 0, 0],
    ]
    matrix = np.vstack([random_vectors, edge_cases, np.zeros(4), [1, np.inf, 0, 0]])
    df = spark.createDataFrame(enumerate(matrix.tolist()), "id int, v array<double>")
    packed = (
        pack_unit_vectors(df, Vectors("v", StoredVectors(4)), ["id"])
        .toArrow()
        .sort_by("id")
    )
    assert (
        np.abs(PackedVectors(4).encode(packed["unit"]) - brute.units(matrix[:6])).max()
        < 3e-16
    )
    assert len(packed["unit"][5].as_py()) == 4


def test_reads_legacy_float64_store_format():
    raw_vectors = pa.array([np.array([0.6, -0.8], "<f8").tobytes()])
    assert np.abs(PackedVectors(2).encode(raw_vectors) - [0.6, -0.8]).max() < 3e-16
