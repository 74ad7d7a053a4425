"""Test whitening against a single-node singular value decomposition (SVD)."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starsift.llm import cli, queries, row_blocks
from starsift.llm.whitening import Whitening, whiten
from tests.compare import assert_rows

CONFLICTING_COLUMNS = (
    "kept matrix block serial value values place length n partition".split()
)


def _make_vectors_df(spark, vectors: list, n_partitions: int = 3):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))).repartition(
        n_partitions
    )


def _correlated_vectors(n: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.standard_normal((n, dim)) @ rng.standard_normal((dim, dim))


def _assert_whitened(actual, vectors: np.ndarray) -> np.ndarray:
    """Assert that ``actual`` matches the SVD up to each component's sign, and return all variances."""
    actual = np.array(actual)
    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    expected = u[:, : actual.shape[1]] * np.sqrt(len(vectors))
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-6
    )
    return singular_values**2 / len(vectors)


@pytest.mark.parametrize("block_bytes", [row_blocks.BLOCK_BYTES.default, 300])
def test_handles_large_mean_duplicates_and_invalid_rows(spark, set_limit, block_bytes):
    set_limit(row_blocks.BLOCK_BYTES, block_bytes)
    vectors = _correlated_vectors(300, 5) + 1e6
    vectors[:100] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *([1.0] * 4 + [x] for x in (None, nan, inf, -inf)),
    ]
    result, model = whiten(
        _make_vectors_df(spark, vectors.tolist() + invalid_vectors),
        keep=["vec_id", *CONFLICTING_COLUMNS],
    )
    assert result.columns == ["vec_id", *CONFLICTING_COLUMNS, "whitened"]
    result = sorted(result.collect())
    assert [row[:2] for row in result] == [(vec_id, "other") for vec_id in range(300)]
    variances = _assert_whitened([row.whitened for row in result], vectors)
    np.testing.assert_allclose(model.variances, variances)
    assert model.explained.sum() == pytest.approx(1)


def test_both_matrix_products_are_distributed_across_tasks(
    spark, set_limit, set_conf, monkeypatch
):
    set_limit(row_blocks.BLOCK_BYTES, 200)
    set_conf("spark.sql.files.minPartitionNum", "16")
    partition_sizes = []
    original_blocks_of = row_blocks._blocks_of

    def record_partition_sizes(product):
        partition_sizes.append(product.blocks.glom().map(len).collect())
        return original_blocks_of(product)

    monkeypatch.setattr(row_blocks, "_blocks_of", record_partition_sizes)
    whiten(_make_vectors_df(spark, _correlated_vectors(2_000, 3).tolist(), 16))
    assert len(partition_sizes) == 2 and all(
        max(sizes) <= sum(sizes) / 8 for sizes in partition_sizes
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, [nan]], []),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 5.0, -1.0], [5.0, 5.0, -2.0]], [[-1.0], [1.0]]),
    ],
    ids=["empty", "unusable", "copies", "on_a_line"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    assert_rows(whiten(_make_vectors_df(spark, vectors))[0], enumerate(expected))


def test_whitens_components_with_equal_variance(spark):
    whitened_df, _ = whiten(
        _make_vectors_df(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]),
        keep=[],
    )
    actual = np.array([row.whitened for row in whitened_df.collect()])
    np.testing.assert_allclose(actual.T @ actual / 4, np.eye(2), atol=1e-12)


def test_applies_saved_model_to_new_vectors(spark, tmp_path):
    vectors = _correlated_vectors(40, 4).tolist()
    _make_vectors_df(spark, vectors).write.parquet(f"{tmp_path}/all")
    _make_vectors_df(spark, [*vectors[:2], *[[1.0]] * 3]).write.parquet(
        f"{tmp_path}/some"
    )
    cli.main(["whiten", f"{tmp_path}/all", f"{tmp_path}/first", "--components", "2"])
    cli.main(
        [
            "whiten",
            f"{tmp_path}/some",
            f"{tmp_path}/later",
            "--fit",
            f"{tmp_path}/first/fit",
        ]
    )
    expected_df = spark.read.parquet(f"{tmp_path}/first/vectors").filter("vec_id < 2")
    assert_rows(spark.read.parquet(f"{tmp_path}/later/vectors"), expected_df.collect())
    assert Whitening.load(spark, f"{tmp_path}/later/fit").components.shape == (2, 4)


def test_report_matches_fixed_point_reference(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    first_vector = table["embedding"][0].as_py()
    invalid_rows = [
        {"embedding": v}
        for v in (None, [nan, *first_vector[1:]], [*first_vector[1:], None])
    ]
    input_table = pa.concat_tables(
        [table, pa.Table.from_pylist(invalid_rows, table.schema)]
    )
    pq.write_table(input_table, tmp_path / "embeddings.parquet")
    rows = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())

    x = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    expected_deviations = zip(table["vec_id"].to_pylist(), deviations.tolist())
    assert [row[:4] for row in rows] == [
        (i, c, len(x), d) for i, d in expected_deviations for c in range(1, 9)
    ]
    variances = _assert_whitened(np.reshape([row.whitened for row in rows], (-1, 8)), x)
    np.testing.assert_allclose(
        [row.explained for row in rows[:8]], variances[:8] / variances.sum()
    )
    (error,) = {row.identity_error for row in rows}
    assert error < 1e-12


@pytest.mark.parametrize("n_rows", [0, 1])
def test_report_is_empty_for_zero_variance_input(spark, sample_dir, tmp_path, n_rows):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    pq.write_table(table[:n_rows], tmp_path / "embeddings.parquet")
    assert_rows(queries.whitened_embeddings(spark, str(tmp_path)), [])
