"""Word-level substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half the window size, so every window contains
a complete block. These blocks form the index, which is probed with every block-sized sliding window
of every document. Each hit is then extended in both directions by comparing the words around it
with those around the indexed block. A long duplicate produces a hit every few words, and their
extensions merge into the maximal span.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from starsift.llm.repeats import DedupStrategy, Seeds, remove_repeated_spans
from starsift.llm.texts import Units, concat_ranges, window_hashes

_WORD_END = re.compile(rb"\s|\Z")


def remove_repeated_words(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` or more words also found in a document with a smaller ID.

    Returns each row's ``doc_id``, ``n_words``, the maximal removed word ``spans``, and ``text``
    with the remaining words joined by single spaces. Words are split on ASCII whitespace and
    compared without normalization. Duplicates are detected against the original input. Matches
    within one text or between rows with the same ID are ignored, and null IDs sort last. Very long
    texts are processed in sections, with identical results.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    return remove_repeated_spans(documents, _BlockAnchorStrategy(window)).select(
        "doc_id",
        col("length").alias("n_words"),
        "spans",
        rtrim(col("kept").cast("string")).alias("text"),
    )


@dataclass(frozen=True)
class _BlockAnchorStrategy(DedupStrategy):
    window: int

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a complete block."""
        return (self.window + 1) // 2

    def units(self, texts: pa.Array) -> Units:
        return Units.of_words(texts)

    def border(self, text: memoryview, offset: int) -> int:
        return _WORD_END.search(text, offset).start()

    def seeds(self, units: Units) -> Seeds:
        n_probes = np.where(
            units.lengths >= self.window, units.lengths - self.block + 1, 0
        )
        positions = concat_ranges(units.firsts[:-1], n_probes)
        text_starts = np.repeat(units.firsts[:-1], n_probes)
        return Seeds(
            positions,
            hashes=window_hashes(units.word_hashes(), self.block)[positions],
            starts=np.maximum(positions + self.block - self.window, text_starts),
            ends=np.minimum(
                positions + self.window, np.repeat(units.firsts[1:], n_probes)
            ),
            indexed=(positions - text_starts) % self.block == 0,
        )

    def equal_windows(
        self, excerpts: Units, seed_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        seed_positions = excerpts.firsts[:-1] + seed_offsets
        for left_extension in range(self.window - self.block + 1):
            candidates = self.with_window(excerpts, seed_offsets, left_extension)
            starts = seed_positions[candidates] - left_extension
            encoded_windows = excerpts.distinct_slices(starts, starts + self.window)
            yield left_extension, candidates, encoded_windows.indices.to_numpy()
