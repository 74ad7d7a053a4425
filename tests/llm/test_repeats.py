import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from starsift import settings
from starsift.llm import substring_dedup, suffix_dedup, texts
from starsift.llm.bundles import BUNDLE_BYTES, Bundles
from starsift.llm.sections import SECTION_BYTES
from starsift.llm.substring_dedup import remove_repeated_words
from starsift.llm.suffix_dedup import remove_repeated_bytes
from starsift.llm.suffix_sort import sort_suffixes
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    overlapping_documents,
    random_text,
)


def _check_words(spark, rows, window):
    reference_rows = brute_force.remove_repeats(rows, bytes.split, window)
    expected = [
        (*fields, b" ".join(retained).decode()) for *fields, retained in reference_rows
    ]
    assert_rows(remove_repeated_words(make_documents_df(spark, rows), window), expected)


def _check_bytes(spark, rows, window):
    expected = [
        (*fields, bytes(retained))
        for *fields, retained in brute_force.remove_repeats(rows, bytes, window)
    ]
    assert_rows(remove_repeated_bytes(make_documents_df(spark, rows), window), expected)


CASES = [(_check_words, 13), (_check_bytes, 50)]


@pytest.mark.parametrize("hot_count", [50_000, 3])
@pytest.mark.parametrize(("check", "window"), CASES)
def test_removed_spans_match_brute_force(spark, set_limit, check, window, hot_count):
    set_limit(BUNDLE_BYTES, 8_000)
    set_limit(settings.HOT_KEY_ROWS, hot_count)
    check(spark, edge_case_rows() + overlapping_documents(hot_count, 150), window)


@pytest.mark.parametrize("window", [1, 4])
@pytest.mark.parametrize("check", [_check_words, _check_bytes])
def test_short_windows(spark, check, window):
    check(spark, overlapping_documents(window, 20), window)


@pytest.mark.parametrize(("check", "window"), CASES)
def test_seed_hash_collisions_do_not_affect_results(spark, monkeypatch, check, window):
    original_window_hashes = texts.window_hashes
    for module in (substring_dedup, suffix_dedup):
        monkeypatch.setattr(
            module,
            "window_hashes",
            lambda *args: original_window_hashes(*args) >> 61 << 61,
        )
    check(spark, overlapping_documents(5), window)


@pytest.mark.parametrize("section_bytes", [7, 150])
@pytest.mark.parametrize(("check", "window"), [*CASES, (_check_words, 1)])
def test_results_are_independent_of_section_size(
    spark, set_limit, check, window, section_bytes
):
    set_limit(SECTION_BYTES, section_bytes)
    passage = random_text(1, 80)
    multibyte_text = "żółć 日本語 🎵 " * 30
    edge_cases = [
        *[(900, passage)] * 2,
        *[(None, f"{passage} and more")] * 2,
        (901, " \n" * 200),
        (902, "x" * 400),
        (903, passage.replace(" ", " " * 20)),
        (904, multibyte_text),
        (905, f"é{multibyte_text}ü"),
        (906, None),
        (907, ""),
    ]
    check(spark, overlapping_documents(section_bytes, 25) + edge_cases, window)


@pytest.mark.parametrize(("check", "window"), CASES)
def test_long_documents_are_split_across_bundles(
    spark, set_limit, monkeypatch, check, window
):
    set_limit(BUNDLE_BYTES, 8_000)
    set_limit(SECTION_BYTES, 1_000)
    max_bundle_sizes, original_map = [], Bundles.map

    def spy_map(bundles, *args):
        sizes_df = bundles.rows.groupBy("bundle").agg(
            F.sum(length("text")).alias("size")
        )
        max_bundle_sizes.append(sizes_df.agg(F.max("size")).first()[0] or 0)
        return original_map(bundles, *args)

    monkeypatch.setattr(Bundles, "map", spy_map)
    text = random_text(2, 20_000)
    check(
        spark,
        [(1, text), (2, f"{text[:30_000]} {random_text(3, 50)} {text[50_000:]}")],
        window,
    )
    assert 0 < max(max_bundle_sizes) < 24_000 < len(text) / 3


def test_repeats_are_detected_against_original_input(spark):
    rows = [
        (1, "a b c"),
        (2, "a  b c d e"),
        (3, "x c d\ne y"),
        (4, "p q r p q r"),
        (5, "A b c"),
    ]
    expected = [
        (1, 3, [], "a b c"),
        (2, 5, [(0, 3)], "d e"),
        (3, 5, [(1, 4)], "x y"),
        (4, 6, [], "p q r p q r"),
        (5, 3, [], "A b c"),
    ]
    assert_rows(remove_repeated_words(make_documents_df(spark, rows), 3), expected)


@pytest.mark.parametrize(("check", "window"), CASES)
def test_empty_table(spark, check, window):
    check(spark, [], window)


@examples(deadline=None)
@given(
    st.text("ab\0", min_size=1, max_size=40),
    st.integers(1, 3),
    st.sampled_from([101, 2**31 - 1]),
)
def test_suffixes_are_sorted_even_if_hashes_collide(text, n_buckets, modulus):
    starts = np.arange(len(text) + 1)
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.full(len(starts), len(text))
    result = sort_suffixes(data, starts, ends, starts % n_buckets, modulus)
    expected = sorted((start % n_buckets, text[start:], start) for start in starts)
    assert result.order.tolist() == [start for *_, start in expected]
    assert result.shared.tolist()[1:] == [
        len(os.path.commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(expected, expected[1:])
    ]
