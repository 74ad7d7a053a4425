"""A semi-join filter that marks the keys of each bundle that may also occur in another bundle.

Most long n-grams occur only once in a corpus, and sending a row for each through a self-join costs
far more than this filter, which sends four bytes per key and returns one bit. There are no false
negatives. A hash collision can let a unique key through, but that key then has no match in the
join itself.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.bundles import BundleResults, Bundles
from starsift.llm.texts import Units, to_binary_array
from starsift.sources.scratch import materialize_pass

_LOCATION_SCHEMA = "bundle int, shard int, part int, n_keys int"


def mark_shared_keys(
    bundles: Bundles, get_keys: Callable[[pa.RecordBatch], np.ndarray], n_parts: int
) -> DataFrame:
    """Materialize bitmaps marking which of the keys returned by ``get_keys`` may be shared.

    Keys must be distinct 64-bit hashes in ascending order. The hash space is split into ``n_parts``
    equal ranges, and each output row holds a bitmap for keys of one ``bundle`` and one ``part``.
    """
    shards_per_part = math.ceil(bundles.n_shards / n_parts)

    def shard_keys(bundle: pa.RecordBatch, _: BundleResults) -> pa.Table:
        keys = get_keys(bundle)
        shards = ((keys >> 32) * (n_parts * shards_per_part) >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        offsets = np.append(starts, len(keys))
        # The high bits select the shard. Within a shard, the low 32 bits are enough for filtering.
        low_bits = to_binary_array(keys.astype("<u4").view(np.uint8), 4 * offsets)
        return pa.table(
            {
                "bundle": pa.repeat(bundle["bundle"][0], len(starts)),
                "shard": shards[starts],
                "part": shards[starts] // shards_per_part,
                "n_keys": np.diff(offsets).astype(np.int32),
                "halves": low_bits.cast(pa.binary()),
            }
        )

    sharded_keys = bundles.map(shard_keys, f"{_LOCATION_SCHEMA}, halves binary")
    marks = bundles.grouped(sharded_keys, "shard").applyInArrow(
        _mark_duplicate_keys, f"{_LOCATION_SCHEMA}, marks binary"
    )
    return materialize_pass(marks)


def get_marked_positions(marks: pa.Table, part: int) -> np.ndarray:
    """Return the indices, within ``part``, of the keys that passed the filter.

    ``marks`` holds one bundle's rows from :func:`mark_shared_keys`.
    """
    part_marks = marks.filter(marks["part"].to_numpy() == part).sort_by("shard")
    masks = map(
        _unpack_bitmap,
        part_marks["marks"].to_pylist(),
        part_marks["n_keys"].to_pylist(),
    )
    return np.flatnonzero(np.concatenate([np.zeros(0, bool), *masks]))


def _mark_duplicate_keys(shard: pa.Table) -> pa.Table:
    low_bits = Units.of_bytes(shard["halves"].combine_chunks()).data.view("<u4")
    sorted_keys = np.sort(
        low_bits.astype(np.uint64) << 32 | np.arange(len(low_bits), dtype=np.uint64)
    )
    equals_next = (sorted_keys[:-1] ^ sorted_keys[1:]) >> 32 == 0
    is_duplicate = np.zeros(len(low_bits), bool)
    is_duplicate[sorted_keys.astype(np.uint32)] = np.append(
        equals_next, False
    ) | np.append(False, equals_next)
    masks = np.split(is_duplicate, shard["n_keys"].to_numpy().cumsum()[:-1])
    marks = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    return shard.drop_columns("halves").append_column("marks", marks)


def _unpack_bitmap(marks: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(marks, np.uint8), count=count).view(bool)
