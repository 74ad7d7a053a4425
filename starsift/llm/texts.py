"""Batches of texts as flat numpy arrays, for use inside tasks."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15

# Slices may overlap many times, so they are copied out and collapsed this many bytes at a time.
_COPY_BYTES = 1 << 18


def _build_translation_table(separators: str, *, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Two readings of "word", as tables that map each separating byte to a space.
WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace, lower=False)
LOWERCASE_ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()), lower=True
)


@dataclass(frozen=True)
class Units:
    """Texts laid end to end as one sequence of units, which are either bytes or words.

    Text ``i`` has the units from ``firsts[i]`` to ``firsts[i + 1]``. Words are stored with one
    space after each, so equal runs of words are equal runs of ``data``.
    """

    data: np.ndarray
    firsts: np.ndarray
    word_offsets: np.ndarray | None = None

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Units":
        """The UTF-8 bytes of each text; none for null."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_words(
        cls, texts: pa.Array, table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Units":
        """The words of each text, after its bytes have been mapped through ``table``."""
        raw = cls.of_bytes(texts)
        mapped = np.frombuffer(raw.data.tobytes().translate(table), np.uint8)
        padded = np.insert(mapped, raw.firsts[1:], _SPACE)
        keep = padded != _SPACE
        spaces = np.flatnonzero(keep[:-1] & ~keep[1:]) + 1
        keep[spaces] = True
        data = padded[keep]
        firsts = np.searchsorted(spaces, raw.firsts + np.arange(len(raw.firsts)))
        return cls(data, firsts, np.append(0, np.flatnonzero(data == _SPACE) + 1))

    def __len__(self) -> int:
        return int(self.firsts[-1])

    @property
    def lengths(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.firsts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each position."""
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Where in ``data`` each unit starts."""
        return positions if self.word_offsets is None else self.word_offsets[positions]

    def distinct_slices(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> pa.DictionaryArray:
        """The bytes of some runs of units, with equal runs stored once and numbered alike."""
        starts = self.byte_offsets(starts)
        sizes = self.byte_offsets(ends) - starts
        # Arrow cannot combine zero chunks of a dictionary, so no runs make one empty chunk.
        parts = list(bounded_slices(sizes, _COPY_BYTES)) or [slice(0)]
        copies = (
            to_binary_array(
                self.data[concat_ranges(starts[part], sizes[part])],
                sizes_to_offsets(sizes[part]),
            )
            for part in parts
        )
        encoded = pa.chunked_array([copy.dictionary_encode() for copy in copies])
        return encoded.unify_dictionaries().combine_chunks()

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        words = to_binary_array(self.data, self.word_offsets).dictionary_encode()
        return hash_values(words.dictionary)[words.indices.to_numpy()]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The boundaries, from 0, of consecutive runs of these sizes."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, concatenated."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """``values[ranges(starts, sizes)]``, without holding all of those positions at once."""
    parts = bounded_slices(sizes, _COPY_BYTES // values.itemsize)
    return np.concatenate(
        [values[:0], *(values[concat_ranges(starts[p], sizes[p])] for p in parts)]
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` cut at ``offsets``, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    contents = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(values))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, built by doubling the width."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        covered += step
    return _mix_hashes(hashes)


def group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The smallest value of each group; groups are numbered from 0."""
    smallest = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, groups, values)
    return smallest


def bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into runs of about equal size, which exceed ``budget`` by less than one row."""
    offsets = sizes_to_offsets(sizes)
    marks = np.linspace(0, offsets[-1], offsets[-1] // budget + 1, endpoint=False)
    cuts = np.unique(np.append(np.searchsorted(offsets, marks), len(sizes))).tolist()
    return map(slice, cuts, cuts[1:])


def release_memory() -> None:
    """Hand freed memory back to the system. A worker would keep it even while it stands idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * np.uint64(_HASH_BASE)
    mixed ^= mixed >> np.uint64(29)
    return mixed
