"""Tests for column functions against known examples and Python's built-in string methods."""

import sys
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsift.functions import parsing, text, vectors
from starsift.functions.ratings import rating_class
from tests import brute_force as brute
from tests.compare import assert_rows

ALPHABET = [
    *text.WHITESPACE,
    *"....aBzÉßΣ9'\N{ZERO WIDTH SPACE}\N{CAMERA}\N{COMBINING TILDE}İ",
]


def _assert_examples(spark, function, examples: dict) -> None:
    df = spark.createDataFrame([(value,) for value in examples], "value string")
    assert_rows(df.select("value", function(col("value"))), examples.items())


def test_whitespace_matches_python_isspace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.sampled_from(ALPHABET)), min_size=50, max_size=100))
def test_text_functions_match_python_reference(spark, texts):
    reference_fns = {
        text.strip_text: str.strip,
        text.tokens: str.split,
        text.words: brute.words,
        text.raw_sentences: brute.raw_sentences,
        text.trimmed_sentences: brute.trimmed_sentences,
        text.lowered_sentences: lambda body: [
            sentence for sentence in body.lower().split(".") if sentence
        ],
        text.sentence_count: lambda body: sum(map(bool, body.split("."))),
    }
    df = spark.createDataFrame([(value,) for value in [*texts, None]], "body string")
    expected = [
        [reference_fn(value) for reference_fn in reference_fns.values()]
        for value in texts
    ]
    assert_rows(df.select([f("body") for f in reference_fns]), [*expected, [None] * 7])


def test_ratings_are_classified_by_integer_part(spark):
    examples = {
        **dict.fromkeys(["4", " 5 ", "4.0", "+4", "10", "9" * 400], "positive"),
        **dict.fromkeys(["2", "2.5", "0", "-4", "2." + "9" * 30], "negative"),
        **dict.fromkeys(["3", "3.9", "3." + "9" * 30], "neutral"),
        **dict.fromkeys(
            [None, "", "five", "1e1", "NaN", "5d", "5\n", "2013-05-17"], "unrated"
        ),
    }
    _assert_examples(spark, rating_class, examples)


def test_date_parsing_requires_valid_date_in_exact_format(spark):
    invalid_values = [
        None,
        "",
        "2013-02-29",
        "2013-2-3",
        "2013-02-03 ",
        "0000-01-01",
        "02/03/2013",
    ]
    examples = {"2012-02-29": date(2012, 2, 29), **dict.fromkeys(invalid_values)}
    _assert_examples(spark, parsing.calendar_day, examples)
    invalid_values = [
        "2009-03-08",
        "2009-03-08 24:00:00",
        "2009-03-08T02:30:00",
        "2009-03-08 02:30:60",
    ]
    examples = {
        "2009-03-08 02:30:00": date(2009, 3, 8),
        **dict.fromkeys(invalid_values),
    }
    _assert_examples(spark, parsing.timestamp_day, examples)


def test_cosine_is_scale_invariant_and_null_for_invalid_vectors(spark):
    others = [[6.0, 8.0], [-4.0, 3.0], [-3.0, -4.0], [0.0, 0.0], [1.0], None]
    pairs_df = spark.createDataFrame(
        [([3.0, 4.0], other) for other in others], ["a", "b"]
    )
    scores_df = pairs_df.select(
        vectors.cosine_similarity("a", "b"), vectors.cosine_distance("a", "b")
    )
    assert_rows(scores_df, [(1.0, 0.0), (0.0, 1.0), (-1.0, 2.0), *[(None, None)] * 3])
