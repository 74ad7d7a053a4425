"""Split long texts into overlapping sections, so no task processes more than one bundle of text.

Each unit of a text is *owned* by exactly one section. A section also includes a margin of units
from the adjacent sections on each side, wide enough to contain every window that overlaps an owned
unit. Results for the owned units are therefore identical to those from processing the whole text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from starsift.llm.texts import Units, to_binary_array, gather_ranges, sizes_to_offsets
from starsift.settings import IntSetting
from starsift.sources.scratch import materialize_pass

# Texts larger than this many bytes are split into sections of approximately this size.
SECTION_BYTES = IntSetting("spark.starsift.sectionBytes", 1 << 20)

# A section's input row ID, the offset of its first owned unit, and its margin sizes in units.
POSITION_COLUMNS = ("row", "first", "n_before", "n_after")

_SECTION_SCHEMA = "doc_id bigint, row bigint, text binary, first bigint, n_before bigint, n_after bigint"


@dataclass(frozen=True)
class SectioningStrategy:
    """Defines how texts are split into sections.

    ``units`` parses texts into units, and ``border`` returns the first unit boundary at or after a
    byte offset.
    """

    units: Callable[[pa.Array], Units]
    border: Callable[[memoryview, int], int]
    margin: int

    def split(self, documents: DataFrame, section_bytes: int) -> DataFrame:
        """Materialize each text's sections with ``doc_id`` and ``POSITION_COLUMNS``.

        Texts must not be null.
        """

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, text in enumerate(batch["text"]):
                    id_columns = {
                        name: batch[name].slice(index, 1) for name in ("doc_id", "row")
                    }
                    for section in self.sections(
                        memoryview(text.as_buffer()), section_bytes
                    ):
                        yield pa.record_batch(
                            id_columns | {k: [v] for k, v in section.items()}
                        )

        # Duplicate rows need a surrogate ID to tell them apart. Materializing keeps that ID stable.
        rows = documents.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            monotonically_increasing_id().alias("row"),
            col("text").cast("binary").alias("text"),
        )
        return materialize_pass(rows.mapInArrow(split_batches, _SECTION_SCHEMA))

    def sections(self, text: memoryview, section_bytes: int) -> Iterator[dict]:
        """Yield the sections of one text, reading about ``section_bytes`` bytes at a time.

        A unit is never split, regardless of its length.
        """
        carryover = b""
        first_unit = 0
        n_before = 0
        bytes_read = 0
        while bytes_read < len(text):
            start = bytes_read
            bytes_read = self.border(text, bytes_read + section_bytes)
            units = self.units(pa.array([carryover + text[start:bytes_read]]))
            n_after = (
                min(self.margin, len(units) - n_before) if bytes_read < len(text) else 0
            )
            data = units.data.tobytes()
            owned_end = len(units) - n_after
            if owned_end > n_before or bytes_read >= len(text):
                yield {
                    "text": data,
                    "first": first_unit,
                    "n_before": n_before,
                    "n_after": n_after,
                }
            first_unit += owned_end - n_before
            n_before = min(self.margin, owned_end)
            carryover = data[units.byte_offsets(owned_end - n_before) :]

    def without_margins(
        self, bundle: pa.RecordBatch, units: Units, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[Units, np.ndarray, np.ndarray]:
        """Return the units owned by a bundle's sections, and the given spans clipped to them."""
        owned_starts = units.firsts[:-1] + bundle["n_before"].to_numpy()
        owned_ends = units.firsts[1:] - bundle["n_after"].to_numpy()
        offsets = units.byte_offsets(owned_starts)
        sizes = units.byte_offsets(owned_ends) - offsets
        owned_units = self.units(
            to_binary_array(
                gather_ranges(units.data, offsets, sizes), sizes_to_offsets(sizes)
            )
        )

        rows = units.text_at(starts)
        clipped = np.clip([starts, ends], owned_starts[rows], owned_ends[rows])
        starts, ends = clipped - owned_starts[rows] + owned_units.firsts[rows]
        return owned_units, starts[starts < ends], ends[starts < ends]
