"""Tests for encoders and batch inference."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from starsift import settings
from starsift.models.encoders import (
    HashingEncoder,
    JoinedWordEncoder,
    TextHashEncoder,
    create_word_encoder,
)
from starsift.models.neural import ModelEncoder, WindowedModel
from starsift.queries import inputs
from starsift.queries.representatives import representative_reviews
from starsift.queries.streams import stream_review_scoring
from tests import brute_force as brute
from tests.compare import assert_rows


def _hash(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_long_text_is_not_truncated(spark, odd_dir):
    texts_df = spark.createDataFrame([("zzz " * 50_000 + "great",)], ["text"])
    vector = texts_df.select(
        inputs.encoder(spark, odd_dir).embedding(col("text"))
    ).first()[0]
    assert np.allclose(vector, brute.load_encoder_weights(odd_dir)["great"])


@pytest.mark.parametrize(
    ("n_words", "width", "is_joined"),
    [(7, 2, False), (8, 2, False), (9, 2, False), (3, 3_000, False), (3, 6_000, True)],
)
def test_encoder_keeps_full_vocabulary_around_size_limits(
    spark, set_limit, n_words, width, is_joined
):
    set_limit(settings.MODEL_BYTES, 64 << 10)
    columns = "char(97 + id) AS word", f"array_repeat(float(id), {width}) AS vector"
    encoder = create_word_encoder(spark.range(n_words).selectExpr(*columns))
    assert isinstance(encoder, JoinedWordEncoder) == is_joined
    encoded_df = encoder.with_embedding(
        spark.sql("SELECT 'a b c d e f g h i' AS text"), "text"
    )
    assert_rows(
        encoded_df.selectExpr("n_known", "embedding[1]"), [(n_words, (n_words - 1) / 2)]
    )


def test_hash_encoders_match_reference_formulas():
    token_vectors = HashingEncoder(8).encode(pa.array([["é", "b", "é"], [], None]))
    expected = np.zeros(8)
    for token in ("é", "b", "é"):
        expected[_hash(token) % 8] += 1 if _hash(token) < 2**31 else -1
    assert (
        (token_vectors[0] == expected).all()
        and not token_vectors[1].any()
        and np.isnan(token_vectors[2]).all()
    )

    text_vectors = TextHashEncoder(3).encode(pa.array([None, " é"]))
    assert np.isnan(text_vectors[0]).all()
    assert text_vectors[1].tolist() == [
        _hash(f" é:{i}") / 2**32 - 0.5 for i in range(3)
    ]


def test_model_encoder_deduplicates_and_batches_texts():
    calls = []

    def encode_lengths(texts):
        calls.append(texts)
        return [[len(text)] for text in texts]

    texts = pa.array(["a", None, "bb", "a", "ccc"])
    vectors = ModelEncoder(lambda: encode_lengths, 1, batch_size=2).encode(texts)
    assert calls == [["a", "bb"], ["ccc"]]
    assert np.array_equal(vectors[:, 0], [1, np.nan, 2, 1, 3], equal_nan=True)


def test_model_encoder_raises_on_dimension_mismatch():
    with pytest.raises(ValueError, match="expected 2 numbers"):
        ModelEncoder(lambda: lambda texts: [[1.0]], 2).encode(pa.array(["a"]))


def test_windowed_model_encodes_full_text_in_bounded_windows():
    tokenizer = Tokenizer(
        models.WordLevel({"[UNK]": 0, "[CLS]": 1, "a": 2, "b": 3}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)

    def one_hot_encode(ids, mask):
        assert ids.shape == mask.shape and ids.shape[1] <= 4
        return np.eye(4)[ids]

    vectors = WindowedModel(tokenizer, one_hot_encode, 4, window=4)(
        ["a " * 299 + "b", "b", " "]
    )
    assert np.allclose(
        vectors[:2], [[0, 100 / 400, 299 / 400, 1 / 400], [0, 0.5, 0, 0.5]]
    )
    assert np.isnan(vectors[2]).all()
