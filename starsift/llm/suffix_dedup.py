"""Byte-level substring deduplication using a distributed sparse suffix array.

Suffixes are sampled at *minimizers* (Schleimer et al., 2003): the half-window substring with the
lowest hash in each window. The minimizer depends only on the window's content, so equal windows are
sampled at the same offset. Suffixes are partitioned by minimizer, and each partition is sorted by
:mod:`starsift.llm.suffix_sort`, once forwards and once backwards. Two windows are equal if their
suffixes have a long enough common prefix in both arrays.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.repeats import DedupStrategy, Seeds, remove_repeated_spans
from starsift.llm.suffix_sort import sort_suffixes
from starsift.llm.texts import Units, window_hashes

# Number of windows per scan. Small enough to stay in the CPU cache, and for an index to fit in the
# low 32 bits of an integer whose high 32 bits hold a hash.
_SCAN_WINDOWS = 1 << 15
_LOW_HALF = np.uint64(2**32 - 1)


def remove_repeated_bytes(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` or more bytes also found in a document with a smaller ID.

    Returns each row's ``doc_id``, UTF-8 length ``n_bytes``, the maximal removed ``spans``, and the
    remaining bytes in ``kept``, which is binary because a span may split a multi-byte character.
    Duplicates are detected against the original input and never cross document boundaries. Matches
    within one text or between rows with the same ID are ignored, and null IDs sort last. Very long
    texts are processed in sections, with identical results.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    return remove_repeated_spans(
        documents, _SuffixArrayStrategy(window)
    ).withColumnRenamed("length", "n_bytes")


@dataclass(frozen=True)
class _SuffixArrayStrategy(DedupStrategy):
    window: int

    @property
    def opening(self) -> int:
        """The minimizer length in bytes."""
        return (self.window + 1) // 2

    def units(self, texts: pa.Array) -> Units:
        return Units.of_bytes(texts)

    def border(self, text: memoryview, offset: int) -> int:
        return offset

    def seeds(self, units: Units) -> Seeds:
        offsets = range(0, len(units) + 1, _SCAN_WINDOWS)
        scans = [self._minimizers(units.data, offset) for offset in offsets]
        first_windows, positions, hashes = map(np.concatenate, zip(*scans))
        is_new = np.diff(positions, prepend=-1) > 0
        first_windows = first_windows[is_new]
        positions = positions[is_new]
        hashes = hashes[is_new]

        rows = units.text_at(positions)
        starts = np.maximum(first_windows, units.firsts[rows])
        ends = np.append(first_windows + self.window - 1, len(units))[1:]
        ends = np.minimum(ends, units.firsts[rows + 1])
        fits_window = ends - starts >= self.window
        return Seeds(
            positions[fits_window],
            hashes[fits_window],
            starts[fits_window],
            ends[fits_window],
            fits_window[fits_window],
        )

    def equal_windows(
        self, excerpts: Units, seed_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        data = excerpts.data
        starts = excerpts.firsts[:-1]
        ends = excerpts.firsts[1:]
        seed_positions = starts + seed_offsets
        buckets = excerpts.distinct_slices(
            seed_positions, seed_positions + self.opening
        ).indices.to_numpy()
        forward_array = sort_suffixes(data, seed_positions, ends, buckets)
        backward_array = sort_suffixes(
            data[::-1].copy(), len(data) - seed_positions, len(data) - starts, buckets
        )
        for left_extension in range(self.window - self.opening + 1):
            candidates = self.with_window(excerpts, seed_offsets, left_extension)
            labels = forward_array.classes(
                self.window - left_extension
            ) << 32 | backward_array.classes(left_extension)
            yield left_extension, candidates, np.unique(
                labels[candidates], return_inverse=True
            )[1]

    def _minimizers(self, data: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        """Return the first window, position and hash of each minimizer in one scan.

        Ties are broken by the leftmost position.
        """
        chunk = data[offset : offset + _SCAN_WINDOWS + self.window - 1]
        hashes = window_hashes(chunk, self.opening)
        window_minima = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        n_candidates = self.window - self.opening + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            window_minima = np.minimum(window_minima[:-step], window_minima[step:])
            covered += step
        first_windows = np.flatnonzero(
            np.diff(window_minima, prepend=~window_minima[:1]) != 0
        )
        positions = (window_minima[first_windows] & _LOW_HALF).astype(np.int64)
        # Minimizer hashes are biased towards low values, so rehash them to avoid skewed shards.
        return (
            offset + first_windows,
            offset + positions,
            window_hashes(hashes[positions], 1),
        )
