"""Word-level language identification for mixed-language text.

A linear-chain CRF labels each word from its affixes, character n-grams, lexicon membership and
neighboring labels (King and Abney, 2013). Corpora have only document-level labels, so language
switches are synthesized for training by concatenating chunks of words from different documents.

Spark draws the bounded training sample, builds the lexicons and tokenizes the texts. The model has
a bounded size and is broadcast, so inference needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

from starsift.functions.text import words
from starsift.llm import crf
from starsift.llm.columns import coalesce_to_empty
from starsift.llm.texts import (
    bounded_slices,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    window_hashes,
)
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import repartition_if_small
from starsift.sources.scratch import materialize

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang string, score double, share double, "
    "segments array<struct<lang:string,start:bigint,end:bigint>>"
)

# Words are padded with spaces, so the short n-grams already cover one- and two-letter affixes.
_NGRAM_WIDTHS = (1, 2, 3)
_AFFIX_WIDTHS = (4, 5)

# Feature hash width, reduced if the weights for all languages would exceed _MAX_WEIGHTS.
_HASH_BITS = 16
_MAX_WEIGHTS = 1 << 22

# A text's score is penalized when its trigram coverage is below this fraction of the expected one.
_MIN_FEATURE_COVERAGE = 0.5

_CHUNK_WORDS = 24
_CHUNKS_PER_SEQUENCE = 4
_WORDS_PER_UPDATE = 4_000
_LEARNING_RATE = 0.05
_TRANSITION_RATE = 1.0
_WEIGHT_DECAY = 2.0

# Batch size of one CRF call, measured as words times languages.
_BATCH_CELLS = 1 << 20

# Sparse features as parallel arrays of word indices and feature ids.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with a lexicon, a row of feature weights and a row of transitions per language.

    ``seen`` flags the character trigrams in each language's sample, and ``coverage`` is the
    Good-Turing estimate of the fraction of a new text's trigrams that they cover (Good, 1953).
    """

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray
    seen: np.ndarray
    coverage: np.ndarray

    @classmethod
    def train(
        cls,
        labeled_documents: DataFrame,
        max_documents: int = 2_000,
        max_runs: int = 4_000,
        lexicon_words: int = 1_000,
        tolerance: float = 0.02,
    ) -> "LanguageModel":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Samples up to ``max_documents`` distinct texts by hash and builds the lexicons from their
        most frequent words. The weights are trained on up to ``max_runs`` 24-word chunks from
        anywhere in the sample, until an epoch's relative loss improvement is below ``tolerance``.
        Both limits are split evenly across languages, with at least one chunk each. If there are
        more languages than ``max_documents``, those with the most texts are used. Without usable
        rows, the model has no languages.
        """
        sample, n_languages = _sample_per_language(labeled_documents, max_documents)
        occurrences = sample.select("lang", explode("words").alias("word"))
        by_count = [desc("count"), "word"]
        counts = occurrences.groupBy("lang", "word").count()
        top_words = top_k_per_group(counts, ["lang"], by_count, lexicon_words).toArrow()
        n_chunks = max(1, max_runs // n_languages)
        chunks = top_k_per_group(
            _split_into_chunks(sample), ["lang"], ["draw"], n_chunks
        ).toArrow()

        languages = sorted(pc.unique(chunks["lang"]).to_pylist())
        lexicons = [
            top_words.filter(pc.field("lang") == lang)["word"] for lang in languages
        ]
        n_hashes = 1 << min(_HASH_BITS, (_MAX_WEIGHTS // n_languages).bit_length() - 1)
        model = cls(
            languages,
            [lexicon.combine_chunks() for lexicon in lexicons],
            np.zeros((len(languages), n_hashes + len(languages))),
            np.zeros((len(languages), len(languages))),
            np.zeros((len(languages), n_hashes), bool),
            np.zeros(len(languages)),
        )
        for lang_id, lang in enumerate(languages):
            tokens = (
                chunks.filter(pc.field("lang") == lang)["words"]
                .combine_chunks()
                .flatten()
            )
            _, trigrams = model._ngrams(tokens)[3]
            model.seen[lang_id, trigrams] = True
            model.coverage[lang_id] = 1 - (np.bincount(trigrams) == 1).sum() / len(
                trigrams
            )
        if len(languages) > 1:
            permutation = np.random.default_rng(0).permutation(len(chunks))
            sorted_chunks = chunks.sort_by(
                [("lang", "ascending"), ("draw", "ascending")]
            )
            model._fit(sorted_chunks.take(permutation), tolerance)
        return model

    def label(self, texts: pa.ListArray) -> pa.StructArray:
        """Return the :func:`identify_languages` result for each list of words."""
        if not self.languages:
            unknown = {"lang": UNDETERMINED, "score": 0.0, "share": 0.0, "segments": []}
            return pa.array([unknown] * len(texts))
        cell_counts = pc.list_value_length(texts).to_numpy().astype(np.int64) * len(
            self.languages
        )
        batch_slices = bounded_slices(cell_counts, _BATCH_CELLS)
        return pa.concat_arrays(
            [self._label_batch(texts[batch]) for batch in batch_slices]
        )

    def _label_batch(self, texts: pa.ListArray) -> pa.StructArray:
        lengths = pc.list_value_length(texts).to_numpy()
        encoded = texts.flatten().dictionary_encode()
        ngrams = self._ngrams(encoded.dictionary)
        token_ids = encoded.indices.to_numpy()
        emissions = self._scores(*self._features(encoded.dictionary, ngrams))[token_ids]
        marginals = crf.forward_backward(emissions, lengths, self.transitions).marginals

        lang_names = pa.array([*self.languages, UNDETERMINED])
        row_ids = np.repeat(np.arange(len(texts)), lengths)
        expected_counts = np.array(
            [np.bincount(row_ids, column, len(texts)) for column in marginals.T]
        )
        primary_lang_ids = np.where(
            lengths > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        share = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1.0)

        labels = marginals.argmax(axis=1)
        positions = concat_ranges(0, lengths)
        segment_starts = np.flatnonzero(
            (positions == 0) | (labels != np.roll(labels, 1))
        )
        end_positions = positions[segment_starts] + np.diff(
            segment_starts, append=len(labels)
        )
        fields = [
            lang_names.take(labels[segment_starts]),
            positions[segment_starts],
            end_positions,
        ]
        segments = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
        segments = to_list_array(
            segments, np.searchsorted(segment_starts, sizes_to_offsets(lengths))
        )
        score = share * self._familiarity(*ngrams[3], token_ids, labels, lengths)
        fields = [lang_names.take(primary_lang_ids), score, share, segments]
        return pa.StructArray.from_arrays(
            fields, ["lang", "score", "share", "segments"]
        )

    def _familiarity(
        self,
        word_indices: np.ndarray,
        trigrams: np.ndarray,
        token_ids: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Score each text from 0 to 1 by its trigram coverage in its words' predicted languages."""
        seen_counts = np.array(
            [np.bincount(word_indices, row[trigrams]) for row in self.seen]
        )
        row_ids = np.repeat(np.arange(len(lengths)), lengths)
        observed = np.bincount(
            row_ids,
            (seen_counts / np.bincount(word_indices))[labels, token_ids],
            len(lengths),
        )
        threshold = _MIN_FEATURE_COVERAGE * np.bincount(
            row_ids, self.coverage[labels], len(lengths)
        )
        return np.divide(
            observed, threshold, out=np.ones(len(lengths)), where=observed < threshold
        )

    def _ngrams(self, tokens: pa.Array) -> dict[int, Features]:
        """Extract hashed character n-gram and affix features, keyed by width."""
        padded = f" {'  '.join(tokens.to_numpy(zero_copy_only=False))} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        sizes = pc.utf8_length(tokens).to_numpy() + 2
        starts = sizes_to_offsets(sizes)[:-1]
        n_bits = self.seen.shape[1].bit_length() - 1
        by_width = {}
        for width in (*_NGRAM_WIDTHS, *_AFFIX_WIDTHS):
            if width in _NGRAM_WIDTHS:
                word_indices = np.repeat(np.arange(len(sizes)), sizes - width + 1)
                positions = concat_ranges(starts, sizes - width + 1)
            else:
                long_words = np.flatnonzero(sizes >= width)
                word_indices = np.tile(long_words, 2)
                positions = np.append(
                    starts[long_words], starts[long_words] + sizes[long_words] - width
                )
            hashes = window_hashes(code_points, width)[positions] >> (64 - n_bits)
            by_width[width] = word_indices, hashes.view(np.int64)
        return by_width

    def _features(self, tokens: pa.Array, ngrams: dict[int, Features]) -> Features:
        """Combine each word's n-gram features with its lexicon membership features."""
        feature_groups = list(ngrams.values())
        for feature_id, lexicon in enumerate(self.lexicons, start=self.seen.shape[1]):
            matched_indices = np.flatnonzero(pc.is_in(tokens, lexicon))
            feature_groups.append(
                (matched_indices, np.full(len(matched_indices), feature_id))
            )
        word_indices, features = zip(*feature_groups)
        return np.concatenate(word_indices), np.concatenate(features)

    def _scores(self, word_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        sums = [np.bincount(word_indices, row[features]) for row in self.weights]
        return np.column_stack(sums).astype(np.float64, copy=False)

    def _fit(self, chunks: pa.Table, tolerance: float) -> None:
        """Minimize the CRF loss on concatenated chunks with AdaGrad (Duchi et al., 2011)."""
        sizes = pc.list_value_length(chunks["words"]).to_numpy()
        batches = [
            self._spliced(chunks[batch])
            for batch in bounded_slices(sizes, _WORDS_PER_UPDATE)
        ]
        rates = (_LEARNING_RATE, _TRANSITION_RATE)
        parameters = (self.weights, self.transitions)
        grad_sq_sums = [np.ones_like(param) for param in parameters]
        previous_loss = np.inf
        while True:
            epoch_loss = 0.0
            for word_indices, features, labels, lengths in batches:
                loss, emission_grads, transition_grads = crf.loss_and_gradients(
                    self._scores(word_indices, features),
                    labels,
                    lengths,
                    self.transitions,
                )
                n_features = self.weights.shape[1]
                grads = [
                    np.bincount(features, column[word_indices], n_features)
                    for column in emission_grads.T
                ]
                grads = (grads + _WEIGHT_DECAY * self.weights, transition_grads)
                for param, grad, grad_sq_sum, rate in zip(
                    parameters, grads, grad_sq_sums, rates
                ):
                    grad_sq_sum += grad**2
                    param -= rate * grad / np.sqrt(grad_sq_sum)
                epoch_loss += loss + _WEIGHT_DECAY / 2 * np.square(self.weights).sum()
            if not epoch_loss < (1 - tolerance) * previous_loss:
                return
            previous_loss = epoch_loss

    def _spliced(self, chunks: pa.Table) -> tuple[np.ndarray, ...]:
        """Concatenate chunks into sequences and return their features, word labels and lengths."""
        sizes = pc.list_value_length(chunks["words"]).to_numpy()
        labels = pc.index_in(chunks["lang"], pa.array(self.languages)).to_numpy()
        lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), _CHUNKS_PER_SEQUENCE))
        tokens = chunks["words"].combine_chunks().flatten()
        return (
            *self._features(tokens, self._ngrams(tokens)),
            np.repeat(labels, sizes),
            lengths,
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, primary ``lang``, ``score``, ``share`` and ``segments``.

    ``share`` is the expected fraction of words in the primary language; ties are broken by language
    name. ``score`` is the share scaled towards 0 for text that resembles no trained language, such
    as text in another script. Segments are runs of words with the same most probable label.
    Predictions depend only on the text. A text that is null or has no letters is ``und`` with
    score 0, as is every text if the model has no languages.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    return texts.withColumn("found", _predict_language(texts, model)).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows whose language score is above ``min_score``, unchanged.

    A model with no languages cannot score texts, so only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(_has_letter())
    return documents.filter(_predict_language(documents, model)["score"] > min_score)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf(_RESULT_SCHEMA)
    def label(texts: pa.Array) -> pa.Array:
        predictions = LanguageModel(**broadcast_model.value).label(texts)
        release_memory()
        return predictions

    return label(words(coalesce_to_empty("text")))


def _sample_per_language(
    labeled_documents: DataFrame, max_documents: int
) -> tuple[DataFrame, int]:
    """Materialize the ``lang`` and ``words`` of the texts with the lowest hashes in each language.

    A first pass estimates each language's hash cutoff, so that the shuffle is only about the size
    of the sample. Also returns the number of sampled languages, with a minimum of one.
    """
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    eligible = labeled_documents.filter(col("lang").isNotNull() & _has_letter())
    eligible = eligible.select("lang", "text", sample_key.alias("draw"))
    lang_stats = eligible.groupBy("lang").agg(
        F.min("draw").alias("lowest"), approx_count_distinct("draw").alias("n_texts")
    )
    lang_stats = (
        lang_stats.orderBy(desc("n_texts"), "lang").limit(max_documents).toArrow()
    )
    n_languages = max(len(lang_stats), 1)
    quota = max_documents // n_languages
    candidates = eligible.join(
        broadcast(labeled_documents.sparkSession.createDataFrame(lang_stats)), "lang"
    )
    candidates = candidates.filter(
        col("draw") <= col("lowest") + 1.5 * quota / col("n_texts")
    )
    sample = top_k_per_group(candidates.distinct(), ["lang"], ["draw"], quota)
    return materialize(sample.select("lang", words("text").alias("words"))), n_languages


def _split_into_chunks(sample: DataFrame) -> DataFrame:
    """Split texts into distinct chunks of ``words``, each with a sampling hash in ``draw``."""
    starts = sequence(lit(1), size("words"), lit(_CHUNK_WORDS))
    chunk = explode(
        transform(starts, lambda start: F.slice("words", start, _CHUNK_WORDS))
    )
    chunks = (
        sample.filter(size("words") > 0).select("lang", chunk.alias("words")).distinct()
    )
    return chunks.withColumn("draw", xxhash64("words"))
