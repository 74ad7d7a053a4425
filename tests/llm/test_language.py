import random
from dataclasses import replace
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsift.llm import crf
from starsift.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from starsift.llm.texts import window_hashes
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
)

# Three synthetic languages that all share the word "na".
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["sch", "ber", "ung", "ne", "ö"],
    "cc": ["жа", "ло", "ти"],
}


def _random_language_text(lang: str, seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(3, 4)))
        for _ in range(n_words)
    )
    return " ".join("na" if i % 5 == 2 else word for i, word in enumerate(words))


def _make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


TRAINING_ROWS = [
    (lang, _random_language_text(lang, seed))
    for lang in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no label"), ("dd", None), ("ee", "123")]
    return LanguageModel.train(_make_labelled_df(spark, TRAINING_ROWS + invalid_rows))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for seq_scores in filter(len, np.split(scores, np.cumsum(lengths)[:-1])):
        paths = np.array(list(product(range(3), repeat=len(seq_scores))))
        label_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            seq_scores[np.arange(len(seq_scores)), paths].sum(1)
            + transitions[label_pairs].sum(1)
        )
        log_partition += np.log(weights.sum())
        marginals += [
            np.bincount(labels, weights / weights.sum()) for labels in paths.T
        ]
        np.add.at(transition_counts, label_pairs, weights[:, None] / weights.sum())
    result = crf.forward_backward(scores, lengths, transitions)
    for actual, expected in zip(result, (marginals, transition_counts, log_partition)):
        np.testing.assert_allclose(actual, expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 2])
    scores = rng.normal(size=(5, 2))
    transitions = rng.normal(size=(2, 2))
    deltas = 1e-6 * rng.normal(size=(5, 2)), 1e-6 * rng.normal(size=(2, 2))
    labels = np.array([0, 1, 1, 0, 1])
    loss, *gradients = crf.loss_and_gradients(scores, labels, lengths, transitions)
    perturbed_loss, *_ = crf.loss_and_gradients(
        scores + deltas[0], labels, lengths, transitions + deltas[1]
    )
    assert perturbed_loss - loss == pytest.approx(
        sum(map(np.vdot, gradients, deltas)), rel=1e-3
    )


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    mixed_text = " ".join(
        [
            _random_language_text("aa", 91, 20),
            _random_language_text("cc", 92, 50),
            _random_language_text("bb", 93, 10),
        ]
    )
    long_text = (
        _random_language_text("aa", 94, 4_000)
        + " "
        + _random_language_text("bb", 95, 16_000)
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, mixed_text), (2, long_text)]), model
    ).orderBy("doc_id")
    first, second = result_df.collect()
    assert list(map(tuple, first.segments)) == [
        ("aa", 0, 20),
        ("cc", 20, 70),
        ("bb", 70, 80),
    ]
    assert (first.lang, first.score) == ("cc", pytest.approx(50 / 80, abs=0.02))
    assert (second.lang, second.score) == ("bb", pytest.approx(0.8, abs=0.02))
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*edge_case_rows(), (9, "12 + 3")]
    result_df = identify_languages(make_documents_df(spark, rows), model)
    flags_df = result_df.select(
        "doc_id", col("lang") != "und", col("share").between(1 / 3, 1)
    )
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert_rows(flags_df, [(doc_id, flag, flag) for doc_id, flag in has_letters])
    assert all(0 <= row.score <= row.share for row in result_df.collect())


def test_language_share_matches_brute_force_over_reference_features(spark, model):
    words = ["kalomi", "na", "ö", "schberung", "жало"]

    def compute_emission_scores(word: str) -> np.ndarray:
        padded = f" {word} "
        ngrams = [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]
        ngrams += [
            affix
            for n in (4, 5)
            if n <= len(padded)
            for affix in (padded[:n], padded[-n:])
        ]
        feature_ids = [
            int(window_hashes(np.array([*map(ord, ngram)]), len(ngram))[0]) >> 48
            for ngram in ngrams
        ]
        lexicon_ids = [
            i for i, lexicon in enumerate(model.lexicons) if word in lexicon.to_pylist()
        ]
        return model.weights[:, feature_ids + [2**16 + i for i in lexicon_ids]].sum(
            axis=1
        )

    paths = np.array(list(product(range(3), repeat=5)))
    scores = np.array([*map(compute_emission_scores, words)])
    transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]]
    weights = np.exp(
        scores[range(5), paths].sum(axis=1) + transition_scores.sum(axis=1)
    )
    shares = [
        np.average((paths == label).mean(axis=1), weights=weights) for label in range(3)
    ]
    result_df = identify_languages(
        make_documents_df(spark, [(1, " ".join(words))]), model
    )
    assert_rows(
        result_df.select("lang", "share"),
        [(model.languages[np.argmax(shares)], max(shares))],
    )


def test_ties_are_broken_alphabetically(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, _random_language_text("cc", 1))]), uniform_model
    )
    assert_rows(result_df.select("lang", "share"), [("aa", 1 / 3)])


def test_unknown_scripts_and_random_letters_score_low(spark, model):
    rng = random.Random(0)
    alphabets = ["αβγδεζηθ", "漢字文章言語", "абвгдежзиклмно", ascii_lowercase]
    texts = [
        " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(40))
        for alphabet in alphabets * 5
    ]
    predictions = identify_languages(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    assert all(row.score < 0.2 and row.lang in model.languages for row in predictions)


def test_learns_three_hundred_languages(spark):
    def generate_text(lang_index: int, seed: int) -> str:
        rng = random.Random(seed)
        letters = [chr(0x4E00 + 2 * lang_index + i) for i in (0, 1)]
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(6))

    model = LanguageModel.train(
        _make_labelled_df(spark, [(str(n), generate_text(n, 1)) for n in range(300)])
    )
    result_df = identify_languages(
        make_documents_df(spark, [(n, generate_text(n, 2)) for n in range(300)]), model
    )
    assert_rows(result_df.select("doc_id", "lang"), [(n, str(n)) for n in range(300)])


def test_filters_out_low_confidence_documents(spark, model):
    monolingual_text = _random_language_text("bb", 96)
    mixed_text = f"{_random_language_text('aa', 97)} {_random_language_text('bb', 98)}"
    filtered_df = filter_by_language_score(
        make_documents_df(
            spark, [(1, monolingual_text), (2, mixed_text), (3, "1"), (4, None)]
        ),
        model,
        0.6,
    )
    assert_rows(filtered_df.select("doc_id", "text"), [(1, monolingual_text)])
    assert_extra_columns_preserved(filtered_df)


def test_training_sample_ignores_row_order_and_duplicates(spark):
    first, second = (
        LanguageModel.train(
            _make_labelled_df(spark, rows), max_documents=15, max_runs=24
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 50)
    )
    np.testing.assert_array_equal(first.weights, second.weights)


def test_single_language_and_empty_models(spark):
    documents = make_documents_df(spark, [(1, "word"), (2, "")])
    single_language_model = LanguageModel.train(
        _make_labelled_df(spark, [("aa", "only")])
    )
    expected = [(1, "aa", 1.0, 1.0, [("aa", 0, 1)]), (2, "und", 0.0, 0.0, [])]
    assert_rows(identify_languages(documents, single_language_model), expected)
    assert_rows(
        identify_languages(make_documents_df(spark, []), single_language_model), []
    )
    empty_model = LanguageModel.train(_make_labelled_df(spark, []))
    assert_rows(
        identify_languages(documents, empty_model),
        [(n, "und", 0.0, 0.0, []) for n in (1, 2)],
    )
    assert_rows(
        filter_by_language_score(documents, empty_model, 0.6).select("doc_id"), [(1,)]
    )
