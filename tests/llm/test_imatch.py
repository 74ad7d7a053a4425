import math
from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import combinations, groupby

import pytest
import regex
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from starsift import settings
from starsift.llm.imatch import (
    compute_fingerprints,
    build_idf_lexicon,
    fingerprint_similarity,
)
from starsift.llm.queries import similarity_under_edits
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    overlapping_documents,
    random_text,
)


def _terms(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()))


@pytest.mark.parametrize("tight", [False, True])
def test_fingerprints_match_iff_lexicon_terms_match(spark, set_limit, tight):
    if tight:
        set_limit(settings.BROADCAST_BYTES, 1)
        set_limit(settings.HOT_KEY_ROWS, 4)
    variants = [
        "red fox",
        "FOX, red red",
        "red fox typo",
        "red owl",
        "owl",
        "",
        "unique",
    ]
    rows = edge_case_rows() + [
        (20 + n, f"the {text}") for n, text in enumerate(variants)
    ]
    doc_frequency = Counter(term for _, text in rows for term in _terms(text))
    lexicon_terms = {term for term, count in doc_frequency.items() if 2 <= count <= 6}

    documents = make_documents_df(spark, rows).withColumn("content", col("text"))
    lexicon = build_idf_lexicon(
        documents, math.log(len(rows) / 6.5), math.log(len(rows) / 1.5)
    )
    assert lexicon.count() == len(lexicon_terms) and "the" not in lexicon_terms
    actual = compute_fingerprints(documents, lexicon, ["doc_id", "content"]).collect()
    assert Counter(row[:2] for row in actual) == Counter(set(rows))
    terms_and_fingerprints = [
        (_terms(row.content) & lexicon_terms or row.content or "", row[2])
        for row in actual
    ]
    for (terms, fingerprint), (other_terms, other_fingerprint) in combinations(
        terms_and_fingerprints, 2
    ):
        assert (fingerprint == other_fingerprint) == (terms == other_terms)


@pytest.mark.parametrize("n_words", [40, 3_000])
def test_similarity_decreases_with_edit_size(spark, n_words):
    words = random_text(1, n_words).split()
    replacements = [f"x{n}" for n in range(n_words)]
    edit_sizes = [0, n_words // 40, n_words // 4, n_words]
    documents = make_documents_df(
        spark,
        [(size, " ".join(replacements[:size] + words[size:])) for size in edit_sizes],
    )
    fingerprints_df = compute_fingerprints(
        documents, build_idf_lexicon(documents, min_idf=0)
    ).orderBy("doc_id")
    original = lit(fingerprints_df.first().fingerprint)
    scores = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(original, col("fingerprint"))
        ).collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] == 0


def _fingerprint(text: str | None, lexicon: set[str]) -> str:
    def hash_ints(*values: int) -> int:
        return reduce(
            lambda seed, n: xxh64_intdigest(n.to_bytes(8, "little"), seed), values, 42
        )

    def encode_term(term: str) -> int:
        term_hash = xxh64_intdigest(term.encode(), 42)
        uniform = (hash_ints(term_hash) >> 11) / 2**53
        return (
            math.floor(-16 * math.log2(1 - uniform * 255 / 256)) << 52 | term_hash >> 12
        )

    codes = sorted(map(encode_term, _terms(text) & lexicon))
    if not codes:
        return f"{xxh64_intdigest((text or '').encode(), 42):016X}"
    subset_hashes = (
        f"{hash_ints(*subset) >> 32:08X}"
        for _, subset in groupby(codes, lambda code: code >> 52)
    )
    return "-".join([f"{hash_ints(*codes):016X}", *subset_hashes])


def _dice_similarity(left: str, right: str) -> float:
    left = set(left.split("-"))
    right = set(right.split("-"))
    return 2 * len(left & right) / (len(left) + len(right))


def test_similarity_report_matches_reference(spark):
    rows = [*edge_case_rows(), *overlapping_documents(1)]
    doc_frequency = Counter(term for _, text in rows for term in _terms(text))
    lexicon = {
        term for term, count in doc_frequency.items() if 2 <= count <= len(rows) / 10
    }
    versions, expected = [], []
    for i, (doc_id, text) in enumerate(rows):
        text, next_text = text or "", rows[(i + 1) % len(rows)][1] or ""
        edited = text[20:]
        versions += [
            (i, 1, False, doc_id, text, edited),
            (i, 2, True, None, next_text, ""),
        ]
        original_fp, edited_fp, next_fp = (
            _fingerprint(content, lexicon) for content in (text, edited, next_text)
        )
        digest = sha256(edited.encode()).hexdigest()
        scores = _dice_similarity(original_fp, edited_fp), _dice_similarity(
            original_fp, next_fp
        )
        expected.append((doc_id, len(text), digest, original_fp, edited_fp, *scores))
    columns = ["id_range", "place", "is_guest", "doc_id", "text", "edited"]
    result_df = similarity_under_edits(
        spark.createDataFrame(versions, columns), make_documents_df(spark, rows)
    )
    assert len(lexicon) > 100 and 1 in doc_frequency.values()
    assert_rows(result_df, expected)


def test_empty_table(spark):
    assert_rows(
        compute_fingerprints(
            make_documents_df(spark, []),
            build_idf_lexicon(make_documents_df(spark, [])),
        ),
        [],
    )
