"""Learn a toxicity lexicon, its exceptions and its score calibration from labelled documents.

Candidate terms are all words in a bounded sample, plus all stems of three to eight letters. A
neutral term occurs in proportion to document length, regardless of the label. A toxic term occurs
in toxic documents, even short ones, and rarely elsewhere. The likelihood ratio of these two Poisson
models needs only per-term sums, which Spark aggregates. A term's weight is the probability that it
is toxic, corrected for the number of candidates tested, times the cube of the fraction of its
occurrences that are in toxic documents.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    length,
    lit,
    log,
    make_valid_utf8,
    size,
    split,
    substring,
    when,
    xxhash64,
)

from starsift.llm.folding import normalize_text
from starsift.llm.toxicity import (
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
    match_lexicon_entries,
    length_norm,
)
from starsift.operators.ranking import first_per_group
from starsift.operators.skew import repartition_if_small
from starsift.sources.scratch import materialize

_STEM_LENGTHS = range(3, 9)
_SHINGLE_WORDS = 5
_MIN_WEIGHT = 0.01
_MIN_EXCEPTION_TEXTS = 3

_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 50


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_entries: int = 50_000,
) -> Lexicon:
    """Learn a lexicon from ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_documents`` are sampled per label, by a hash of the id. The lexicon keeps the top
    ``max_entries`` entries and at most as many exceptions. Other label values, null ids and texts
    without words are ignored. An id with both labels is treated as toxic, and an id with several
    texts counts once. Exact duplicates and most near-duplicates are deduplicated, since their rare
    words would otherwise look toxic. Unless both labels are present, the lexicon is empty and all
    texts get the same score.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels = materialize(valid_labels)
    sample = _sample_per_label(documents, valid_labels, max_documents)
    exposure = when(col("toxic"), length_norm(col("n_words"))).otherwise(col("n_words"))
    sample_stats = sample.groupBy("toxic").agg(
        F.count("*").alias("n"),
        F.sum("n_words").alias("n_words"),
        F.sum(exposure).alias("exposure"),
    )
    class_stats = sorted(
        sample_stats.join(valid_labels.groupBy("toxic").count(), "toxic").collect()
    )
    if len(class_stats) < 2:
        return Lexicon({}, [])

    clean_stats, toxic_stats = class_stats
    # Sampling weight of a clean document relative to a toxic one, to restore the class balance.
    clean_weight = (clean_stats["count"] / clean_stats.n) / (
        toxic_stats["count"] / toxic_stats.n
    )
    terms = _compute_term_weights(
        _count_terms(sample), clean_stats, toxic_stats, clean_weight
    )
    weights = dict(terms.orderBy(desc("weight"), "term").take(max_entries))
    lexicon = Lexicon(_prune_redundant_entries(weights), [])
    lexicon = replace(
        lexicon, exceptions=_learn_exceptions(sample, lexicon, max_entries)
    )
    return _calibrate_lexicon(sample, lexicon, clean_weight)


def _sample_per_label(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Materialize a stratified sample and deduplicate it by MinHash within each label.

    The ids are sampled first and broadcast, so only the sampled texts are shuffled.
    """

    @arrow_udf("folded string, min_hash bigint")
    def normalize_and_hash(texts: pa.Array) -> pa.Array:
        folded = [normalize_text(text.as_py()) for text in texts]
        fields = [
            pa.array(folded, pa.string()),
            pa.array(map(_min_hash, folded), pa.int64()),
        ]
        return pa.StructArray.from_arrays(fields, ["folded", "min_hash"])

    clean_ids, toxic_ids = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
        for label in (False, True)
    )
    sampled = documents.select("doc_id", "text").join(
        broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    texts = first_per_group(sampled, ["doc_id"], ["text"])
    prepared = materialize(
        texts.withColumn("prepared", normalize_and_hash(make_valid_utf8("text")))
        .select("doc_id", "toxic", "text", "prepared.*")
        .withColumn("n_words", size(split("folded", " ")))
    )
    hash_groups = prepared.dropna(subset="min_hash").groupBy("toxic", "min_hash")
    return prepared.join(
        broadcast(hash_groups.agg(F.min("doc_id").alias("doc_id"))), "doc_id", "semi"
    )


def _min_hash(folded: str) -> int | None:
    """Return the MinHash of a text's word shingles, or None if it has no words.

    Two texts collide with probability equal to the Jaccard similarity of their shingles.
    """
    words = folded.encode().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(_SHINGLE_WORDS, len(words)))))
    )
    return min(map(xxhash.xxh3_64_intdigest, shingles)) >> 1 if words else None


def _count_terms(sample: DataFrame) -> DataFrame:
    """Materialize statistics for each term seen in a toxic text. A word counts once per text."""
    is_toxic = col("toxic")
    n_words = col("n_words")
    word_stats = (
        repartition_if_small(sample)
        .withColumn("word", explode(array_distinct(split("folded", " "))))
        .groupBy("word")
        .agg(
            count_if(is_toxic).alias("n_toxic"),
            count_if(~is_toxic).alias("n_clean"),
            F.sum(when(is_toxic, log(length_norm(n_words) / n_words))).alias(
                "shortness"
            ),
            F.min(when(is_toxic, col("min_hash"))).alias("first_text"),
            F.max(when(is_toxic, col("min_hash"))).alias("last_text"),
        )
    )
    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    term_stats = (
        word_stats.withColumn("term", explode(array("word", *stems)))
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean", "shortness")),
            (F.min("first_text") < F.max("last_text")).alias("recurs"),
        )
    )
    return materialize(term_stats.filter(col("n_toxic") > 0))


def _compute_term_weights(
    terms: DataFrame, clean_stats: Row, toxic_stats: Row, clean_weight: float
) -> DataFrame:
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    pooled_rate = (n_toxic + n_clean) / (toxic_stats.n_words + clean_stats.n_words)

    def class_llr(count: Column, exposure: float) -> Column:
        return when(count > 0, count * log(count / exposure / pooled_rate)).otherwise(
            0.0
        )

    llr = (
        class_llr(n_toxic, toxic_stats.exposure)
        + col("shortness")
        + class_llr(n_clean, clean_stats.exposure)
    )
    posterior = 1 / (1 + exp(math.log(terms.count()) - llr))
    precision = n_toxic / (n_toxic + clean_weight * n_clean)
    weighted_terms = terms.filter(col("recurs") & (precision > 0.5)).select(
        "term", F.round(posterior * precision**3, 4).alias("weight")
    )
    return weighted_terms.filter(col("weight") >= _MIN_WEIGHT)


def _prune_redundant_entries(weights: dict[str, float]) -> dict[str, float]:
    """Drop entries that are covered by a stem of equal or greater weight."""

    def get_covering_stems(entry: str) -> set[str]:
        return {
            entry.removesuffix(STEM_WILDCARD)[:n] + STEM_WILDCARD for n in _STEM_LENGTHS
        } - {entry}

    return {
        entry: weight
        for entry, weight in weights.items()
        if all(weights.get(stem, 0) < weight for stem in get_covering_stems(entry))
    }


def _learn_exceptions(sample: DataFrame, lexicon: Lexicon, limit: int) -> list[str]:
    """Return matched words and their bigrams that occur in several clean texts and no toxic one."""
    broadcast_entries = lexicon.broadcast(sample.sparkSession)

    def get_ngrams_at(folded: str, start: int) -> tuple[str, ...]:
        prev_start = folded.rfind(" ", 0, max(start - 1, 0)) + 1
        end = folded.find(" ", start) % (len(folded) + 1)
        next_end = folded.find(" ", end + 1) % (len(folded) + 1)
        return folded[start:end], folded[prev_start:end], folded[start:next_end]

    @arrow_udf("array<string>")
    def extract_contexts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(broadcast_entries.value)
        for texts in batches:
            phrases = [
                sorted(
                    {
                        phrase
                        for start in matcher.hits(text)
                        for phrase in get_ngrams_at(text, start)
                    }
                )
                for text in texts.to_pylist()
            ]
            yield pa.array(phrases, pa.list_(pa.string()))

    clean_phrases = (
        sample.select(
            "toxic", explode_outer(extract_contexts("folded")).alias("phrase")
        )
        .groupBy("phrase")
        .agg(F.count("phrase").alias("n_texts"), bool_or("toxic").alias("toxic"))
        .filter(~col("toxic") & (col("n_texts") >= _MIN_EXCEPTION_TEXTS))
    )
    return sorted(
        row.phrase
        for row in clean_phrases.orderBy(desc("n_texts"), "phrase").take(limit)
    )


def _calibrate_lexicon(
    sample: DataFrame, lexicon: Lexicon, clean_weight: float
) -> Lexicon:
    """Fit a logistic regression on each text's length-normalized weight, using Newton's method."""
    matched = sample.select(
        "toxic", match_lexicon_entries(sample, lexicon).alias("found")
    )
    density = col("found.weight") / length_norm(col("found.n_words"))
    densities, labels = np.array(
        sorted(matched.select(density, "toxic").collect()), float
    ).T
    features = np.column_stack([np.ones(len(labels)), densities])
    sample_weights = np.where(labels, 1, clean_weight)
    coefs = np.zeros(2)
    sample_weights /= sample_weights.mean()
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        coefs -= np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(2), gradient)
    return replace(lexicon, intercept=float(coefs[0]), slope=float(coefs[1]))
