"""N-gram count tables that can be saved, updated incrementally and joined to texts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; a null text
has none. N-grams never cross text boundaries and are identified by their 64-bit hash. The empty
n-gram has hash 0 and occurs once per word.

The leading bits of the hash assign each n-gram to one of a few hash partitions (*parts*). These are
processed sequentially, so executors need shuffle space for only one at a time. Counts are
pre-aggregated within each bundle of documents (see :mod:`starsift.llm.bundles`), so even the most
frequent n-gram contributes only one row per bundle to a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starsift.llm.bundles import Bundles
from starsift.llm.shared_keys import mark_shared_keys, get_marked_positions
from starsift.llm.texts import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    Units,
    concat_ranges,
    window_hashes,
)
from starsift.operators.skew import get_shuffle_partitions
from starsift.sources.scratch import as_source, materialize_pass

# An entry id is the bundle id followed by this many bits for the entry's position in the bundle.
POSITION_BITS = 32

_PART_BITS = 2
PARTS = range(1 << _PART_BITS)

# A position is the part followed by this many bits for the entry's index within that part.
_INDEX_BITS = POSITION_BITS - _PART_BITS

_BUNDLES_PER_PARTITION = 3
_ENTRIES_SCHEMA = "ngram bigint, entry bigint, uses bigint"
_COUNTS_SCHEMA = "ngram bigint, count bigint"
_SUMMARY_SCHEMA = "order int"


class BundleNGrams:
    """One bundle's n-grams of up to ``order`` words, indexed by the position of their last word."""

    def __init__(self, bundle: pa.RecordBatch, order: int):
        words = Units.of_words(bundle["text"], LOWERCASE_ALPHANUMERIC_TABLE)
        self.lengths = words.lengths
        hashes = words.word_hashes()
        positions = concat_ranges(0, self.lengths)
        self._keys = np.zeros((order + 1, len(positions)), np.uint64)
        for n in range(1, min(order, len(positions)) + 1):
            # Salt by length to avoid hash collisions between windows like "a b c" and "a b b c".
            self._keys[n, n - 1 :] = window_hashes(hashes + n, n)
        # Windows that extend into the previous text are excluded from all parts.
        self._parts = (self._keys >> 64 - _PART_BITS).astype(np.int8)
        self._parts[positions < np.arange(-1, order)[:, None]] = -1

    def distinct(self) -> np.ndarray:
        """Return the distinct n-grams of all parts' :meth:`entries`, in ascending order."""
        keys = self._keys[self._parts >= 0]
        keys.sort()
        return np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])

    def entries(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a part's distinct n-grams in ascending order, and their counts in this bundle."""
        return np.unique(self._exploded(part)[0], return_counts=True)

    def counts(
        self, positions: np.ndarray, totals: np.ndarray, add_other_rows: bool
    ) -> np.ndarray:
        """Return the count of the n-gram ending at each word, for each length from 0 to the order.

        ``totals`` holds the looked-up counts of the entries at ``positions``; others default to 0.
        If ``add_other_rows`` is set, occurrences in the bundle's other texts are added.
        """
        row_ids = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        row_ids = np.tile(row_ids, len(self._keys))
        counts = np.zeros(self._keys.size, np.int64)
        parts = (positions >> _INDEX_BITS).astype(np.int8)
        for part in PARTS:
            keys, flat_indices = self._exploded(part)
            sort_order = _stable_argsort(keys)
            keys = keys[sort_order]
            flat_indices = flat_indices[sort_order]
            is_entry_start = np.diff(keys, prepend=~keys[:1]) != 0
            bundle_counts = _run_lengths(is_entry_start)
            entry_counts = bundle_counts * add_other_rows
            in_part = parts == part
            entry_counts[positions[in_part] - (part << _INDEX_BITS)] += totals[in_part]
            part_counts = np.repeat(entry_counts, bundle_counts)
            if add_other_rows:
                same_row_counts = _run_lengths(
                    is_entry_start | (np.diff(row_ids[flat_indices], prepend=-1) != 0)
                )
                part_counts -= np.repeat(same_row_counts, same_row_counts)
            counts[flat_indices] = part_counts
        return counts.reshape(self._keys.shape)

    def _exploded(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a part's n-gram occurrences and their flat indices in the (length, word) array."""
        flat_indices = np.flatnonzero(self._parts == part)
        return self._keys.take(flat_indices), flat_indices


def make_global_ids(bundle: pa.RecordBatch, positions: np.ndarray) -> np.ndarray:
    """Convert positions within a bundle to ids that are unique across bundles."""
    return (bundle["bundle"][0].as_py() << POSITION_BITS) + positions


def mark_shared_ngrams(bundles: Bundles, order: int) -> DataFrame:
    """Eagerly mark the entries whose n-gram may also occur in another bundle."""
    return mark_shared_keys(
        bundles, lambda bundle: BundleNGrams(bundle, order).distinct(), len(PARTS)
    )


def explode_ngrams(
    bundles: Bundles, order: int, parts: Sequence[int], shared: DataFrame | None = None
) -> DataFrame:
    """Emit a row per bundle and ``ngram`` in ``parts``, with its ``entry`` id and ``uses`` count.

    The result is hash-partitioned by n-gram. If ``shared`` (from :func:`mark_shared_ngrams`) is
    given, n-grams known to occur in only one bundle are omitted.
    """

    def explode(bundle: pa.RecordBatch, marks: pa.Table | None) -> pa.Table:
        ngrams, tables = BundleNGrams(bundle, order), []
        for part in parts:
            keys, counts = ngrams.entries(part)
            indices = (
                np.arange(len(keys))
                if marks is None
                else get_marked_positions(marks, part)
            )
            entry_ids = make_global_ids(bundle, (part << _INDEX_BITS) + indices)
            columns = [keys[indices].view(np.int64), entry_ids, counts[indices]]
            tables.append(pa.table(columns, ["ngram", "entry", "uses"]))
        return pa.concat_tables(tables)

    if shared is None:
        exploded = bundles.map(lambda bundle, _: explode(bundle, None), _ENTRIES_SCHEMA)
    else:
        marks = shared.filter(col("part").isin(*parts))
        exploded = as_source(bundles.map_with(explode, _ENTRIES_SCHEMA, marks))
    n_partitions = math.ceil(bundles.n_shards / _BUNDLES_PER_PARTITION)
    return exploded.repartition(
        max(n_partitions, get_shuffle_partitions(exploded)), "ngram"
    )


@dataclass(frozen=True)
class NGramCounts:
    """A saved model with one unpruned table of ``ngram`` and ``count`` per part.

    The tables are stored under ``counts/part=<number>``. The ``summary`` is written last and acts
    as a commit marker, so a partially written model cannot be loaded.
    """

    order: int
    tables: list[DataFrame]

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        order: int = 3,
        base: "NGramCounts | None" = None,
    ) -> "NGramCounts":
        """Count the n-grams of every ``text``, including duplicate rows, into a new directory.

        Counts from a ``base`` model are merged in, so its texts do not need to be read again.
        """
        if order < 1:
            raise ValueError("the order must be positive")
        if base and base.order != order:
            raise ValueError(
                f"a model of order {base.order} cannot be extended at order {order}"
            )
        bundles = Bundles.deal(documents.select(lit(None).alias("doc_id"), "text"))
        tables = []
        for part in PARTS:
            partial_counts = explode_ngrams(bundles, order, [part]).select(
                "ngram", "uses"
            )
            if base:
                partial_counts = partial_counts.union(base.tables[part])
            counts = partial_counts.groupBy("ngram").agg(F.sum("uses").alias("count"))
            tables.append(materialize_pass(counts, _counts_partition_path(path, part)))
        summary = documents.sparkSession.createDataFrame([(order,)], _SUMMARY_SCHEMA)
        summary.coalesce(1).write.json(f"{path}/summary")
        return cls(order, tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NGramCounts":
        """Load a model written by :meth:`build`."""
        (order,) = spark.read.schema(_SUMMARY_SCHEMA).json(f"{path}/summary").first()
        reader = spark.read.schema(_COUNTS_SCHEMA)
        return cls(
            order,
            [reader.parquet(_counts_partition_path(path, part)) for part in PARTS],
        )


def _counts_partition_path(path: str, part: int) -> str:
    return f"{path}/counts/part={part}"


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, sped up by presorting hashes with their index in the low bits."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64))
    approx_order = (packed & index_mask).view(np.int64)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]
