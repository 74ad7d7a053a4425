import random

import pytest

from starsift import settings
from starsift.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
)


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def rows():
    base_text = random_text(9, 600)
    return edge_case_rows() + [
        (100 + n, f"{base_text} {random_text(n, n % 12)}") for n in range(40)
    ]


def _expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.components(set(fingerprints), 2)
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = {
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        } - {None}
        yield doc_id, _to_signed_int64(fp), min(member_ids, default=None)


@pytest.mark.parametrize("tight", [False, True])
def test_groups_match_brute_force_connected_components(spark, set_limit, rows, tight):
    if tight:
        set_limit(settings.HOT_KEY_ROWS, 2)
        set_limit(settings.IN_MEMORY_ROWS, 10)
    expected = list(_expected_groups(rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5
    assert_rows(near_duplicate_groups(make_documents_df(spark, rows)), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_spanning_edges_are_within_radius_and_preserve_connectivity(spark, radius):
    rng = random.Random(radius)
    bits = [*range(17), 63]
    fingerprints = {
        _to_signed_int64(sum(1 << bit for bit in rng.sample(bits, n % 6)))
        for n in range(90)
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in find_spanning_edges(fingerprints_df, radius).collect():
        assert 0 < ((a ^ b) % 2**64).bit_count() <= radius
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    assert components == brute_force.components(fingerprints, radius)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, set_limit, broadcast_bytes
):
    set_limit(settings.BROADCAST_BYTES, broadcast_bytes)
    a, b, c = (random_text(seed, 30) for seed in range(3))
    rows = [(5, a), (5, a), (9, f" {a}\n"), (None, a), (5, b), (None, c), (None, c)]
    rows += [(2, ""), (1, None)]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(5, a), (5, b), (None, c), (1, None)]
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert_rows(near_duplicate_groups(make_documents_df(spark, [])), [])
