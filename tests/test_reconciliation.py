"""Tests for reconciling delivered vectors with their reviews. All test data is synthetic."""

from math import inf, nan

import pytest

from starsift import cli, settings
from tests.compare import assert_rows

VECTORS = [
    ("sound", [1.0, 0.0], "usable"),
    ("sound", [0.0, -1e-30], "usable"),
    ("sound", None, "no_vector"),
    ("silent", [1.0, 1.0], "usable"),
    ("broken", [], "wrong_length"),
    ("broken", [nan], "wrong_length"),
    ("broken", [0.0, None], "not_finite"),
    ("broken", [None, None], "not_finite"),
    ("broken", [nan, None], "not_finite"),
    ("broken", [1.0, nan], "not_finite"),
    ("broken", [inf, 1.0], "not_finite"),
    ("gone", [-inf, 1.0], "not_finite"),
    (None, [0.0, -0.0], "all_zero"),
    (None, [1.0, 1.0], "no_review"),
    ("NEW", [1.0, 1.0], "no_review"),
    ("new ", [1.0, 1.0], "no_review"),
]
REVIEWS = [
    *[("sound", "Fine.", "encoded")] * 20,
    *[("broken", " ", "failed")] * 2,
    ("new", "", "pending"),
    ("silent", None, "no_body"),
    (None, None, "no_id"),
]


@pytest.mark.parametrize("broadcast_bytes", [settings.BROADCAST_BYTES.default, 1])
def test_invalid_rows_are_quarantined_unchanged(
    spark, tmp_path, tight_limits, set_limit, broadcast_bytes
):
    set_limit(settings.BROADCAST_BYTES, broadcast_bytes)
    tables = {
        "vectors": (VECTORS, "embedding array<float>"),
        "in": (REVIEWS, "review_body string"),
    }
    for name, (rows, field) in tables.items():
        schema = f"product_id string, is_sound int, review_id string, {field}, outcome string"
        df = spark.createDataFrame([(None, 7, *row) for row in rows], schema)
        df.write.parquet(f"{tmp_path}/{name}")
    options = ["--vectors", f"{tmp_path}/vectors", "--dimensions", "2"]
    cli.main(["reconcile-vectors", f"{tmp_path}/in", f"{tmp_path}/out", *options])

    def read(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}")

    unusable_df = (
        read("vectors")
        .filter("outcome != 'usable'")
        .selectExpr("*", "outcome AS _outcome")
    )
    assert read("out/quarantine").columns == unusable_df.columns
    assert read("out/quarantine").intersectAll(unusable_df).count() == 13
    assert read("out/quarantine").count() == 13
    assert_rows(read("out/to_encode"), [(None, 7, *row) for row in REVIEWS[20:23]])
    for side, name in (("vector", "vectors"), ("review", "in")):
        counts_df = read("out/counts").filter(f"side = '{side}'").drop("side")
        assert_rows(
            counts_df, read(name).groupBy("product_id", "outcome").count().collect()
        )
