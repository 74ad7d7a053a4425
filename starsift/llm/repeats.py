"""Shared distributed pipeline for the two substring deduplication operators.

Both remove all text covered by a window that also occurs in a document with a smaller id. A
:class:`DedupStrategy` selects short *seeds* such that two equal windows always share one. Then:

1. Seed hashes are counted across the corpus. Most occur only once and are filtered out.
2. The text around each remaining seed (its *excerpt*) is shuffled to the seed's shard, where the
   strategy finds equal windows. It compares the actual text, so a hash collision can cost time but
   never causes an incorrect removal.
3. Each bundle merges its documents' duplicate ranges into maximal spans and removes them.

Each window is compared with its earliest occurrence, so no candidate pairs are generated. To avoid
skew, a hot seed's excerpts are split into individual windows and sharded by window hash. Long texts
are split into overlapping sections across many bundles, and their results are merged at the end.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    flatten,
    octet_length,
    sort_array,
    struct,
    transform,
)

from starsift import settings
from starsift.llm.bundles import BundleResults, Bundles, sum_counts_by_key
from starsift.llm.columns import between, complement_spans, bind_once, span
from starsift.llm.sections import POSITION_COLUMNS, SECTION_BYTES, SectioningStrategy
from starsift.llm.texts import (
    Units,
    to_binary_array,
    group_minimum,
    hash_values,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)

_RESULT_SCHEMA = "doc_id bigint, length bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
_UNMATCHED, _MATCHED, _HOT = range(3)
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Seeds:
    """Seed positions in a bundle, each with a hash and the text range covered by its windows.

    A hash is only considered if it is ``indexed`` somewhere in the corpus.
    """

    positions: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    indexed: np.ndarray


class DedupStrategy(ABC):
    """Strategy for finding duplicate windows of ``window`` units (words or bytes)."""

    window: int

    @abstractmethod
    def units(self, texts: pa.Array) -> Units:
        """Split the texts into the units (words or bytes) that make up windows."""

    @abstractmethod
    def border(self, text: memoryview, offset: int) -> int:
        """Return the first byte offset at or after ``offset`` that is not inside a unit."""

    @abstractmethod
    def seeds(self, units: Units) -> Seeds:
        """Return the seeds of all texts that are at least one window long."""

    @abstractmethod
    def equal_windows(
        self, excerpts: Units, leads: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group equal windows across excerpts that have ``leads`` units before their seed.

        For each possible lookback (units from window start to seed), yields the lookback, the indices
        of the excerpts containing that window, and zero-based labels shared by equal windows.
        """

    def with_window(
        self, excerpts: Units, leads: np.ndarray, lookback: int
    ) -> np.ndarray:
        """Return the indices of excerpts with a full window starting ``lookback`` units before the seed."""
        return np.flatnonzero(
            (leads >= lookback) & (leads - lookback + self.window <= excerpts.lengths)
        )


def remove_repeated_spans(documents: DataFrame, method: DedupStrategy) -> DataFrame:
    """Remove duplicate spans, returning ``doc_id``, ``length`` in units, ``spans`` and ``kept`` bytes."""
    doc_bundles = Bundles.deal(documents)
    section_bytes = SECTION_BYTES.of(documents.sparkSession)
    dedup_whole = partial(_dedup_whole_texts, method)
    if doc_bundles.longest <= section_bytes:
        return doc_bundles.map(
            dedup_whole, _RESULT_SCHEMA, _find_repeats(doc_bundles, method)
        )

    is_long = octet_length("text") > section_bytes
    sectioning = SectioningStrategy(method.units, method.border, method.window - 1)
    section_bundles = Bundles.deal(
        sectioning.split(documents.filter(is_long), section_bytes), *POSITION_COLUMNS
    )
    # Put sections in separate bundles so that only their results need to be regrouped.
    section_rows = section_bundles.rows.withColumn(
        "bundle", col("bundle") + doc_bundles.n_shards
    )
    is_section = col("bundle") >= doc_bundles.n_shards
    short_rows = doc_bundles.rows.filter(~is_long)
    answers = _find_repeats(
        replace(
            doc_bundles,
            rows=short_rows.unionByName(section_rows.drop(*POSITION_COLUMNS)),
        ),
        method,
    )

    section_results = replace(section_bundles, rows=section_rows).map(
        partial(_dedup_sections, method, sectioning),
        f"{_RESULT_SCHEMA}, row bigint, first bigint",
        [df.filter(is_section) for df in answers],
    )
    short_answers = [df.filter(~is_section) for df in answers]
    return (
        replace(doc_bundles, rows=short_rows)
        .map(dedup_whole, _RESULT_SCHEMA, short_answers)
        .unionByName(_merge_sections(section_results))
    )


def _find_repeats(bundles: Bundles, method: DedupStrategy) -> list[DataFrame]:
    hot_count = settings.HOT_KEY_ROWS.of(bundles.rows.sparkSession)
    seed_states = bundles.exchange(
        partial(_count_seeds, method),
        {"seed": "int", "n_uses": "int", "n_indexed": "tinyint"},
        partial(_classify_seeds, hot_count),
        {"state": "tinyint"},
    )
    duplicate_spans = bundles.exchange(
        lambda bundle, answers: _SeedExcerpts(method, bundle, answers).entries(),
        {"excerpt": "binary", "lead": "int", "first_id": "bigint"},
        partial(_find_duplicate_spans, method),
        {"cut_start": "int", "cut_end": "int"},
        earlier=[seed_states],
    )
    return [seed_states, duplicate_spans]


def _merge_sections(section_results: DataFrame) -> DataFrame:
    """Merge section results into one row per long text. No group is larger than its source row."""
    section_start = col("first")
    shifted_spans = transform(
        "spans", lambda s: span(s["start"] + section_start, s["end"] + section_start)
    )
    # Casting between binary and string preserves every byte, even if a character has been split.
    fragment = struct(section_start, col("kept").cast("string").alias("kept"))
    texts = section_results.groupBy("row", "doc_id").agg(
        F.sum("length").alias("length"),
        flatten(collect_list(shifted_spans)).alias("spans"),
        array_join(sort_array(collect_list(fragment))["kept"], "")
        .cast("binary")
        .alias("kept"),
    )
    merged_spans = bind_once(complement_spans(col("spans"), col("length")), between)
    return texts.select("doc_id", "length", merged_spans.alias("spans"), "kept")


def _count_seeds(
    method: DedupStrategy, bundle: pa.RecordBatch, _: BundleResults
) -> tuple[np.ndarray, list]:
    seeds = method.seeds(method.units(bundle["text"]))
    hashes, inverse, n_uses = np.unique(
        seeds.hashes, return_inverse=True, return_counts=True
    )
    indexed = np.zeros(len(hashes), np.int8)
    indexed[inverse[seeds.indexed]] = 1
    # The high bits select the shard; within a shard, the low 32 bits are enough for a prefilter.
    return hashes, [hashes.astype(np.int32), n_uses.astype(np.int32), indexed]


def _classify_seeds(
    hot_count: int, seeds: pa.Array, *counts: pa.Array
) -> list[np.ndarray]:
    n_uses, n_indexed = sum_counts_by_key(seeds, *counts)
    states = np.where(n_uses > hot_count, _HOT, _MATCHED)
    return [
        np.where((n_uses > 1) & (n_indexed > 0), states, _UNMATCHED).astype(np.int8)
    ]


class _SeedExcerpts:
    """Excerpts around a bundle's matched seeds, deduplicated into distinct entries."""

    def __init__(
        self, method: DedupStrategy, bundle: pa.RecordBatch, answers: BundleResults
    ):
        self.units = method.units(bundle["text"])
        seeds = method.seeds(self.units)
        states = answers["state"][np.unique(seeds.hashes, return_inverse=True)[1]]

        n_windows = seeds.ends - seeds.starts - method.window + 1
        n_excerpts = np.where(states == _HOT, n_windows, states == _MATCHED)
        seed_idx = np.repeat(np.arange(len(states)), n_excerpts)
        is_hot = states[seed_idx] == _HOT
        self._starts = concat_ranges(seeds.starts, n_excerpts)
        self._ends = np.where(
            is_hot, self._starts + method.window, seeds.ends[seed_idx]
        )
        leads = seeds.positions[seed_idx] - self._starts

        texts = self.units.distinct_slices(self._starts, self._ends)
        unique_idx, inverse = _factorize_pairs(texts.indices.to_numpy(), leads)
        unique_texts = texts.take(unique_idx).dictionary_decode()
        hashes = seeds.hashes[seed_idx[unique_idx]]
        hashes[is_hot[unique_idx]] = hash_values(
            unique_texts.filter(is_hot[unique_idx])
        )
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._texts = unique_texts.take(order)
        self._leads = leads[unique_idx[order]].astype(np.int32)
        self._entry = np.argsort(order)[inverse]

        doc_ids = bundle["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self._doc_ids = doc_ids[self.units.text_at(self._starts)]
        self._first_ids = group_minimum(self._entry, self._doc_ids)

    def entries(self) -> tuple[np.ndarray, list]:
        """Return each distinct excerpt with the smallest ``doc_id`` that contains it in this bundle."""
        return self._hashes, [
            self._texts.cast(pa.binary()),
            self._leads,
            self._first_ids,
        ]

    def cuts(self, answers: BundleResults) -> tuple[np.ndarray, np.ndarray]:
        """Return spans to remove: the matched part in an entry's first document, all of it in others."""
        is_first = self._doc_ids == self._first_ids[self._entry]
        starts = self._starts + is_first * answers["cut_start"][self._entry]
        ends = np.where(
            is_first, self._starts + answers["cut_end"][self._entry], self._ends
        )
        return starts[starts < ends], ends[starts < ends]


def _find_duplicate_spans(
    method: DedupStrategy, texts: pa.Array, leads: pa.Array, doc_ids: pa.Array
) -> list[np.ndarray]:
    """Return each entry's span covered by windows of earlier documents, which all overlap at the seed."""
    leads = leads.to_numpy()
    doc_ids = doc_ids.to_numpy()
    unique_idx, inverse = _factorize_pairs(
        texts.dictionary_encode().indices.to_numpy(), leads
    )
    excerpts = method.units(texts.take(unique_idx))
    leads = leads[unique_idx]
    first_ids = group_minimum(inverse, doc_ids)

    starts = excerpts.lengths
    ends = np.zeros(len(unique_idx), np.int64)
    for lookback, candidates, labels in method.equal_windows(excerpts, leads):
        duplicates = candidates[
            first_ids[candidates] > group_minimum(labels, first_ids[candidates])[labels]
        ]
        starts[duplicates] = np.minimum(
            starts[duplicates], leads[duplicates] - lookback
        )
        ends[duplicates] = np.maximum(
            ends[duplicates], leads[duplicates] - lookback + method.window
        )

    is_first = doc_ids == first_ids[inverse]
    ends = np.where(is_first, ends[inverse], excerpts.lengths[inverse])
    return [(is_first * starts[inverse]).astype(np.int32), ends.astype(np.int32)]


def _dedup_whole_texts(
    method: DedupStrategy, bundle: pa.RecordBatch, answers: BundleResults
) -> pa.Table:
    excerpts = _SeedExcerpts(method, bundle, answers)
    return _remove_spans(bundle["doc_id"], excerpts.units, *excerpts.cuts(answers))


def _dedup_sections(
    method: DedupStrategy,
    sectioning: SectioningStrategy,
    bundle: pa.RecordBatch,
    answers: BundleResults,
) -> pa.Table:
    excerpts = _SeedExcerpts(method, bundle, answers)
    trimmed = sectioning.without_margins(
        bundle, excerpts.units, *excerpts.cuts(answers)
    )
    section_results = _remove_spans(bundle["doc_id"], *trimmed)
    return section_results.append_column("row", bundle["row"]).append_column(
        "first", bundle["first"]
    )


def _remove_spans(
    doc_ids: pa.Array, units: Units, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    starts, ends = np.sort(starts), np.sort(ends)
    rows = units.text_at(starts)
    is_new_span = (starts > np.roll(ends, 1)) | (np.diff(rows, prepend=-1) > 0)
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    rows = rows[is_new_span]

    span_offsets = np.searchsorted(starts, units.firsts)
    relative_bounds = [starts - units.firsts[rows], ends - units.firsts[rows]]
    spans = to_list_array(
        pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), span_offsets
    )

    byte_bounds = units.byte_offsets(np.column_stack([starts, ends]).ravel())
    run_lengths = np.diff(byte_bounds, prepend=0, append=len(units.data))
    data = units.data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    offsets = (
        units.byte_offsets(units.firsts)
        - sizes_to_offsets(run_lengths[1::2])[span_offsets]
    )
    deduped_texts = to_binary_array(data, offsets).cast(pa.binary())
    return pa.table(
        {
            "doc_id": doc_ids,
            "length": units.lengths,
            "spans": spans,
            "kept": deduped_texts,
        }
    )


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct pair of 32-bit integers, and the inverse indices."""
    pairs = first.astype(np.int64) << 32 | second
    return np.unique(pairs, return_index=True, return_inverse=True)[1:]
