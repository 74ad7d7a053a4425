"""Score documents with a stupid-backoff language model (Brants et al., 2007).

The model is a hash-partitioned table of n-gram counts (see :mod:`starsift.llm.ngrams`). It is
never collected: Spark joins it to the documents' exploded n-grams and sums the word scores per
document.

A word scores ``count(context, word) / count(context)`` for the longest context with which it was
seen, times ``alpha`` for every context word that had to be dropped. The count of the empty context
is the total word count. An out-of-vocabulary word backs off once more and gets a count of one.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    log10,
    posexplode_outer,
    try_divide,
)

from starsift.llm.bundles import Bundles
from starsift.llm.ngrams import (
    PARTS,
    POSITION_BITS,
    NGramCounts,
    BundleNGrams,
    explode_ngrams,
    mark_shared_ngrams,
    make_global_ids,
)
from starsift.llm.texts import to_list_array, sizes_to_offsets
from starsift.sources.scratch import materialize_pass, scratch_path

_MATCHES_SCHEMA = (
    "row bigint, doc_id bigint, matched array<int>, frequency array<double>"
)


def score_documents(
    documents: DataFrame,
    training: DataFrame | NGramCounts | None = None,
    order: int = 3,
    alpha: float = 0.4,
) -> DataFrame:
    """Score each row against ``training`` (texts or saved counts), or leave-one-out if omitted.

    Returns ``doc_id``, the word counts ``n_words``, ``n_backed_off`` and ``n_unknown``, the summed
    ``log10_score``, and ``perplexity``, the inverse geometric mean of the word scores. A text that
    is null or has no words gets score 0 and null perplexity. Ids may be null or duplicated,
    duplicate rows count as separate documents, and extra columns are ignored. With an empty model,
    every word is unknown.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("the order must be positive, and alpha above 0 and at most 1")
    if isinstance(training, DataFrame):
        training = NGramCounts.build(
            training, scratch_path(documents.sparkSession), order
        )
    if training and training.order < order:
        raise ValueError(
            f"the model has n-grams of up to {training.order} words, not {order}"
        )
    bundles = Bundles.deal(documents).stored()

    if training:
        joined_dfs = (
            _join_model_counts(
                explode_ngrams(bundles, order, [part]), training.tables[part]
            )
            for part in PARTS
        )
    else:
        shared_ngrams = mark_shared_ngrams(bundles, order)
        # With unshared n-grams filtered out, two parts fit in the shuffle space of one.
        joined_dfs = (
            _join_other_bundle_counts(
                explode_ngrams(bundles, order, parts, shared_ngrams)
            )
            for parts in zip(PARTS[::2], PARTS[1::2])
        )
    packed_counts = reduce(
        DataFrame.union, (materialize_pass(_pack_by_bundle(df)) for df in joined_dfs)
    )
    matches = _find_longest_matches(bundles, packed_counts, order, training is None)
    return _aggregate_per_document(matches, order, alpha)


def _join_model_counts(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """Look up the model ``count`` of each known ``entry``. Sort-merge handles any model size."""
    return entries.join(counts.hint("merge"), "ngram").select("entry", "count")


def _join_other_bundle_counts(entries: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``entry`` across all other bundles, omitting zero counts.

    The aggregation and the join reuse one shuffle. A partition has about as many n-grams as a
    bundle, regardless of their frequencies, so its hash table fits in memory.
    """
    counts = (
        entries.groupBy("ngram")
        .agg(
            F.sum("uses").alias("total"),
            (F.min("entry") < F.max("entry")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    other_count = (col("total") - col("uses")).alias("count")
    return entries.join(counts.hint("shuffle_hash"), "ngram").select(
        "entry", other_count
    )


def _pack_by_bundle(joined_df: DataFrame) -> DataFrame:
    """Encode joined rows for the return shuffle: one binary ``parcel`` per ``bundle`` per batch."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entry_ids, counts = (column.to_numpy() for column in batch.columns)
            sort_order = np.argsort(entry_ids, kind="stable")
            bundle_ids, positions = np.divmod(entry_ids[sort_order], 1 << POSITION_BITS)
            starts = np.flatnonzero(np.diff(bundle_ids, prepend=-1))
            groups = (
                np.split(values, starts[1:])
                for values in (positions, counts[sort_order])
            )
            columns = [
                bundle_ids[starts].astype(np.int32),
                pa.array(map(_encode_counts, *groups), pa.binary()),
            ]
            yield pa.record_batch(columns, ["bundle", "parcel"])

    return joined_df.mapInArrow(pack_batches, "bundle int, parcel binary")


def _encode_counts(places: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize delta-encoded positions and their counts by byte plane, giving long zero runs."""
    pairs = np.column_stack([np.diff(places, prepend=0), counts]).astype("<i8")
    return pairs.view(np.uint8).T.tobytes()


def _decode_counts(payloads: list[bytes]) -> np.ndarray:
    """Decode payloads into a two-row array of positions and counts."""
    chunks = [np.zeros((2, 0), np.int64)]
    for payload in payloads:
        deltas, counts = (
            np.frombuffer(payload, np.uint8).reshape(16, -1).T.copy().view("<i8").T
        )
        chunks.append(np.stack([deltas.cumsum(), counts]))
    return np.hstack(chunks)


def _find_longest_matches(
    bundles: Bundles, packed_counts: DataFrame, order: int, leave_one_out: bool
) -> DataFrame:
    """Return the length and relative frequency of each word's longest known n-gram, by document."""

    def match_bundle(bundle: pa.RecordBatch, bundle_counts: pa.Table) -> pa.Table:
        ngrams = BundleNGrams(bundle, order)
        context_counts, *counts_by_order = ngrams.counts(
            *_decode_counts(bundle_counts["parcel"].to_pylist()), leave_one_out
        )
        match_lengths = np.zeros(len(context_counts), np.int32)
        frequency = 1 / np.maximum(context_counts, 1)
        for n, counts in enumerate(counts_by_order, start=1):
            seen = (counts > 0) & (context_counts > 0)
            np.divide(counts, context_counts, out=frequency, where=seen)
            match_lengths[seen] = n
            context_counts = np.roll(counts, 1)
        list_columns = (
            to_list_array(values, sizes_to_offsets(ngrams.lengths))
            for values in (match_lengths, frequency)
        )
        columns = [
            make_global_ids(bundle, np.arange(len(bundle))),
            bundle["doc_id"],
            *list_columns,
        ]
        return pa.table(columns, ["row", "doc_id", "matched", "frequency"])

    return bundles.map_with(match_bundle, _MATCHES_SCHEMA, packed_counts)


def _aggregate_per_document(matches: DataFrame, order: int, alpha: float) -> DataFrame:
    words = matches.select("*", posexplode_outer("matched").alias("place", "length"))
    backoff_steps = least(col("place") + 1, lit(order)) - col("length")
    score = log10(get("frequency", "place")) + backoff_steps * math.log10(alpha)
    return (
        words.groupBy("row", "doc_id")
        .agg(
            count("place").alias("n_words"),
            count_if(backoff_steps > 0).alias("n_backed_off"),
            count_if(col("length") == 0).alias("n_unknown"),
            coalesce(F.sum(score), lit(0.0)).alias("log10_score"),
        )
        .withColumn("perplexity", F.pow(10.0, -try_divide("log10_score", "n_words")))
        .drop("row")
    )
