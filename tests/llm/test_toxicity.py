"""Test toxicity scoring against a brute-force search and held-out labels. All insults are synthetic."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift import settings
from starsift.llm import cli, queries
from starsift.llm.folding import normalize_text
from starsift.llm.toxic_terms import learn_lexicon
from starsift.llm.toxicity import Lexicon, LexiconMatcher, drop_toxic, score_toxicity
from tests import brute_force as tables
from tests.compare import assert_rows
from tests.llm import corpora

LEXICON = Lexicon.of(
    {"Idiot": 1, "trash*": 0.5, "trash bag": 2, "shut up": 0.75, "ass": 1},
    exceptions=["trash can", "the trash", "trashi*"],
)


def _brute_force_matches(entries: dict, words: list[str]) -> list[tuple[float, str]]:
    """Find matches by checking every lexicon entry at every word position."""
    spans = []
    for entry, weight in entries.items():
        n_words = len(entry.split())
        for i in range(len(words) - n_words + 1):
            phrase = " ".join(words[i : i + n_words])
            if phrase == entry or (
                entry.endswith("*") and phrase.startswith(entry[:-1])
            ):
                spans.append((i, i + n_words, weight, entry))
    exception_spans = [span[:2] for span in spans if span[2] is None]
    valid_spans = [
        s for s in spans if not any(a <= s[0] and s[1] <= b for a, b in exception_spans)
    ]
    starts = sorted({span[0] for span in valid_spans})
    return [
        max(span[2:] for span in valid_spans if span[0] == start) for start in starts
    ]


def _make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("1D10T!", "idiot"),
        ("іdіот", "idiot"),
        (
            "ｉｄｉｏｔ \U0001d422\U0001d41d\U0001d422\U0001d428\U0001d42d",
            "idiot idiot",
        ),
        ("id\N{ZERO WIDTH SPACE}io\N{SOFT HYPHEN}t", "idiot"),
        ("|id!ot|, @s$ 1o$3r", "idiot ass loser"),
        ("SHUT\n\t-- up", "shut up"),
        ("cafe\N{COMBINING ACUTE ACCENT}", "café"),
    ],
)
def test_normalizes_obfuscated_text(written, plain):
    assert normalize_text(written) == normalize_text(plain)


def test_normalization_preserves_numbers_and_accents():
    assert (
        normalize_text("455 $5, café!") == "455 5 café"
        and normalize_text(None) == normalize_text(" ?! ") == ""
    )


_WORDS = st.text("ab", min_size=1, max_size=3)
_ENTRIES = st.builds(
    lambda words, is_stem: " ".join(words) + "*" * is_stem,
    st.lists(_WORDS, min_size=1, max_size=3),
    st.booleans(),
)


@given(
    st.dictionaries(_ENTRIES, st.sampled_from([None, 0.5, 1.0])),
    st.lists(_WORDS, max_size=30),
)
def test_automaton_matches_brute_force_search(entries, words):
    assert list(
        LexiconMatcher(entries).hits(" ".join(words)).values()
    ) == _brute_force_matches(entries, words)


def test_scores_and_filters_edge_case_rows(spark):
    rows = [
        *corpora.edge_case_rows(),
        *[(20, "You 1d10t, shut up!")] * 2,
        (21, "The trash can, the trash bag and a classic trashier 455"),
        (None, f"{corpora.random_text(6, 50_000)} idiot idiot"),
    ]
    expected = []
    for doc_id, text in rows:
        words = normalize_text(text).split()
        hits = _brute_force_matches(LEXICON.entries, words)
        weight = float(sum(w for w, _ in hits))
        match_counts = Counter(entry for _, entry in hits)
        score = 1 / (1 + math.exp(3 - 4 * weight / math.sqrt(1 + len(words) / 100)))
        expected.append(
            (doc_id, len(words), weight, sorted(match_counts.items()), score)
        )
    documents_df = corpora.make_documents_df(spark, rows)
    assert_rows(score_toxicity(documents_df, LEXICON), expected)
    assert [row[2] for row in expected[-3:]] == [1.75, 2, 2]

    filtered_df = drop_toxic(documents_df, LEXICON)
    corpora.assert_extra_columns_preserved(filtered_df)
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] not in (20, 21)],
    )


def test_learns_stems_and_exceptions_despite_near_duplicates(spark, tmp_path):
    rng, rows, duplicate_text = random.Random(0), [], corpora.random_text(1, 300)
    for doc_id in range(400):
        insults = [f"zarb{rng.choice('aeuwxy')}{rng.choice('qrst')}" for _ in range(2)]
        if doc_id % 4 == 0:
            suffix = " ".join([*insults, "vux"])
        else:
            suffix = "vux tree" * (doc_id % 20 == 1)
        rows.append((doc_id, f"{corpora.random_text(doc_id + 2, 40)} {suffix}"))
    rows += [
        (4 * i, f"{duplicate_text} zarbat vux zarbus {i}") for i in range(100, 300)
    ]
    corpora.make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents")
    _make_labels_df(spark, [(i, int(i % 4 == 0)) for i, _ in rows]).write.parquet(
        f"{tmp_path}/labels"
    )
    lexicon_path = f"{tmp_path}/lexicon"
    labels_path = f"{tmp_path}/labels"
    cli.main(
        [
            "learn-toxic-terms",
            f"{tmp_path}/documents",
            lexicon_path,
            "--labels",
            labels_path,
        ]
    )
    lexicon = Lexicon.load(spark, lexicon_path)
    assert "zar*" in lexicon.weights and lexicon.exceptions == ["vux tree"]

    unseen_texts = [
        "a Z4RBOOM and a zаrbing vux",
        "vux tree, vux tree, vux tree",
        duplicate_text,
        None,
    ]
    corpora.make_documents_df(spark, list(enumerate(unseen_texts))).write.parquet(
        f"{tmp_path}/new"
    )
    options = ["--lexicon", lexicon_path, "--drop-from", "0.7"]
    cli.main(["score-toxicity", f"{tmp_path}/new", f"{tmp_path}/kept", *options])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/kept").select("doc_id"), [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(7, 1), (7, 0), (-3, 0), (2, None), (3, 5), (None, 0), (99, 0)],
        [(2, 0), (3, 1)],
    ],
)
def test_insufficient_labels_yield_constant_score(spark, labels):
    documents_df = corpora.make_documents_df(spark, corpora.edge_case_rows())
    scores = score_toxicity(
        documents_df, learn_lexicon(documents_df, _make_labels_df(spark, labels))
    ).collect()
    (score,) = {row.score for row in scores}
    assert len(scores) == len(corpora.edge_case_rows()) and 0 < score < 0.7


def test_handles_empty_input_and_rejects_invalid_lexicons(spark, set_limit):
    empty_df = corpora.make_documents_df(spark, [])
    assert_rows(
        score_toxicity(
            empty_df, learn_lexicon(empty_df, _make_labels_df(spark, [(1, 1), (2, 0)]))
        ),
        [],
    )
    with pytest.raises(ValueError, match="needs a word"):
        Lexicon.of({"*": 1})
    set_limit(settings.MODEL_BYTES, 10)
    with pytest.raises(ValueError, match="exceeds"):
        score_toxicity(empty_df, LEXICON)


def test_recall_and_false_positive_rate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(tables.table(data_dir, "documents"))
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in rows_by_id.values()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    labels = tables.table(data_dir, "labels")
    held_out = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    recall, false_positive_rate = (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted
                for label in held_out
                if label["toxic"] == toxic
            ]
        )
        for toxic in (1, 0)
    )
    assert recall > 0.9 and false_positive_rate < 0.01
