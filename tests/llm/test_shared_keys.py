from collections import Counter

import pytest

from starsift.llm.bundles import BUNDLE_BYTES, Bundles
from starsift.llm.ngrams import PARTS, explode_ngrams, mark_shared_ngrams
from tests.compare import assert_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, overlapping_documents


@pytest.mark.parametrize("parts", [PARTS, PARTS[1:3]])
def test_join_input_is_exactly_the_ngrams_shared_across_bundles(
    spark, set_limit, parts
):
    set_limit(BUNDLE_BYTES, 4_000)
    bundles = Bundles.deal(
        make_documents_df(spark, edge_case_rows() + overlapping_documents(4, 80))
    )
    ngram_rows = explode_ngrams(bundles, 3, parts).collect()
    bundle_counts = Counter(row.ngram for row in ngram_rows)
    expected = [row for row in ngram_rows if bundle_counts[row.ngram] > 1]
    assert 0 < len(expected) < len(ngram_rows)
    assert_rows(
        explode_ngrams(bundles, 3, parts, mark_shared_ngrams(bundles, 3)), expected
    )
