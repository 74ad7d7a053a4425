"""Tests for sparse vector similarity search, using synthetic items with high feature overlap."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsift import settings
from starsift.operators.sparse_neighbours import find_similar_items
from starsift.operators.tiles import SEARCH_TILE_KEYS, build_search_tiles
from tests import brute_force as brute
from tests.compare import assert_rows
from tests.spark_jobs import measure_io_bytes


def _random_count_matrix(n_items: int) -> np.ndarray:
    weights = 1 / np.arange(10, 410)
    return np.random.default_rng(0).multinomial(20, weights / weights.sum(), n_items)


def _entries(spark: SparkSession, counts: np.ndarray) -> DataFrame:
    items, features = np.nonzero(counts)
    columns = {"item": items, "feature": features, "value": counts[items, features]}
    return spark.createDataFrame(pa.table(columns))


def test_search_reaches_high_recall_with_bounded_io_per_entry(spark, tmp_path):
    counts, results = _random_count_matrix(3_000), []
    entries = _entries(spark, counts)
    io_bytes = measure_io_bytes(
        spark,
        tmp_path,
        lambda: results.extend(find_similar_items(entries, 5, 0.3).collect()),
    )
    similarities = 1 - brute.distance_matrix(counts)
    np.fill_diagonal(similarities, 0)
    top_k = np.sort(similarities, axis=1)[:, -5:]
    assert all(
        abs(row.similarity - similarities[row.item, row.other]) < 1e-9
        for row in results
    )
    hits = {
        (row.item, row.other)
        for row in results
        if row.similarity > top_k[row.item, 0] - 1e-9
    }
    assert len(hits) >= 0.9 * (top_k >= 0.3).sum()
    assert io_bytes < 400 * np.count_nonzero(counts)


def test_tiles_are_bounded_and_pair_each_query_and_indexed_row_once(spark, set_limit):
    set_limit(settings.TILE_ROWS, 2)
    exprs = "int(id < 9) AS key", "id % 3 > 0 AS searches", "id % 2 = 0 AS is_filed"
    rows = spark.range(200).selectExpr("id", *exprs)

    def get_candidate_pairs(df: DataFrame, join_keys: list[str]) -> DataFrame:
        indexed_df = df.filter("is_filed").withColumnRenamed("id", "found")
        return df.filter("searches").join(indexed_df, join_keys).select("id", "found")

    tiles = build_search_tiles(rows)
    assert_rows(
        get_candidate_pairs(tiles, SEARCH_TILE_KEYS),
        get_candidate_pairs(rows, ["key"]).collect(),
    )
    assert tiles.groupBy(SEARCH_TILE_KEYS).count().filter("count > 50").isEmpty()
