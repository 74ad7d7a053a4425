import pytest

from starsift import settings
from starsift.llm import decontamination
from starsift.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from starsift.sources.scratch import materialize
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
)

BENCHMARK = [
    (1, random_text(1, 25)),
    (20, random_text(1, 12).replace(" ", ", ")),
    (20, random_text(2, 10)),
    (3, "ONE-two"),
    (4, "a a a"),
    (None, random_text(3, 11)),
    (5, "?!"),
    (6, None),
]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1_000])
def test_contamination_matches_brute_force(spark, set_limit, broadcast_bytes):
    set_limit(settings.BROADCAST_BYTES, broadcast_bytes)
    result_df = find_contamination(
        make_documents_df(spark, edge_case_rows()),
        make_documents_df(spark, BENCHMARK, "item_id"),
    )
    assert_rows(result_df, brute_force.contamination(edge_case_rows(), BENCHMARK))


def test_large_benchmark_uses_single_scan_and_bounded_filter(
    spark, set_limit, monkeypatch
):
    set_limit(settings.BROADCAST_BYTES, 4 << 20)
    words_expr = "transform(sequence(1009 * id, 1009 * id + 1008), n -> string(n))"
    benchmark = spark.range(1_000).selectExpr(
        "id AS item_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    leaked_text = " ".join(map(str, range(2_010, 2_030)))
    documents = make_documents_df(
        spark,
        [(1, f"{random_text(1, 50_000)} {leaked_text}"), (2, random_text(2, 50_000))],
    )
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    expected = [(1, 50_020, [(50_008, 50_020)], 12, [2]), (2, 50_000, [], 0, [])]
    assert_rows(find_contamination(documents, benchmark), expected)
    n_ngrams, n_candidates, n_contaminated = (df.count() for df in materialized_dfs)
    assert (n_ngrams, n_contaminated) == (1_000_000, 1) and n_candidates < 1_000


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, edge_case_rows()),
        make_documents_df(spark, BENCHMARK, "item_id"),
    )
    rows_with_reports = zip(
        edge_case_rows(), brute_force.contamination(edge_case_rows(), BENCHMARK)
    )
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row, report in rows_with_reports if not report[2]],
    )
    assert_extra_columns_preserved(clean_df)


def test_cut_contaminated_preserves_surrounding_text(spark):
    mixed_text = "« Keep: Red, FOX red fox; this é. red\nfox"
    rows = [(1, mixed_text), (2, "...red fox"), (3, "red"), (4, None)]
    result_df = cut_contaminated(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(1, "red fox")], "item_id"),
    )
    expected = [(1, "« Keep: this é. "), (2, "..."), (3, "red"), (4, None)]
    assert_rows(result_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result_df)


def test_empty_tables(spark):
    non_empty_df = make_documents_df(spark, [(1, "two words")])
    empty_df = make_documents_df(spark, [])
    assert_rows(
        find_contamination(non_empty_df, make_documents_df(spark, [], "item_id")),
        [(1, 2, [], 0, [])],
    )
    assert_rows(
        find_contamination(empty_df, make_documents_df(spark, BENCHMARK, "item_id")), []
    )
