"""Join every position in a corpus against corpus-wide data.

One row per word or byte would take many times the size of the text in shuffle space. Documents are
therefore hash-partitioned into *bundles* of a few megabytes, and a join takes three steps:

1. Each bundle explodes its texts and deduplicates the resulting entries, so it emits a key once no
   matter how often the key or its document is repeated.
2. Spark hash-partitions the entries into *shards*. The entries from one bundle to one shard are
   shuffled as a single row of arrays. Each shard computes a result for each of its entries.
3. Spark cogroups the results with their source bundle. Results keep the order in which the entries
   were sent, so no document id or position has to be shuffled with them.

The number of bundles and shards grows with the corpus, and a task holds one at a time. Unless the
bundles are materialized, the documents are read and shuffled once per step. They must not change
between steps.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from starsift.llm.columns import coalesce_to_empty
from starsift.llm.texts import to_list_array
from starsift.operators.skew import broadcast_if_small, get_shuffle_partitions
from starsift.settings import IntSetting
from starsift.sources.scratch import (
    materialize,
    materialize_partitions,
    materialize_pass,
)

# Average bytes of text per bundle. A task needs about 40 times as much memory.
BUNDLE_BYTES = IntSetting("spark.starsift.bundleBytes", 4 << 20)

_GROUPS_PER_TASK = 4
_ID_BYTES = 8

# A row is a hot key if its duplicates, excluding the first copy, exceed this fraction of a bundle.
_HOT_KEY_FRACTION = 0.25
_HOT_KEY_BYTES = 32

BundleResults = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Bundles:
    """Documents with their ``bundle`` id and a ``text`` of at most ``longest`` bytes."""

    rows: DataFrame
    n_shards: int
    longest: int
    is_stored: bool = False

    @classmethod
    def deal(cls, documents: DataFrame, *extra_cols: str) -> "Bundles":
        """Eagerly compute size statistics and assign documents to bundles by hash of id and text.

        A row with enough duplicates to skew its bundle is salted across all bundles.
        """
        spark = documents.sparkSession
        target_bytes = BUNDLE_BYTES.of(spark)
        text = coalesce_to_empty("text").cast("binary").alias("text")
        df = documents.select(
            col("doc_id").cast("bigint").alias("doc_id"), text, *extra_cols
        )
        df = df.withColumn("draw", xxhash64("doc_id", "text"))
        key_counts = df.groupBy(
            "draw", (octet_length("text") + _ID_BYTES).alias("size")
        ).count()
        key_bytes = col("count") * col("size")
        is_hot_key = key_bytes - col("size") > _HOT_KEY_FRACTION * target_bytes
        agg_exprs = F.sum(key_bytes), count_if(is_hot_key), F.max("size") - _ID_BYTES
        total_bytes, n_hot_keys, max_text_bytes = key_counts.agg(*agg_exprs).first()
        if n_hot_keys:
            df = _salt_hot_keys(df, key_counts.filter(is_hot_key).select("draw"))
        n_bundles = max(
            math.ceil((total_bytes or 0) / target_bytes),
            spark.sparkContext.defaultParallelism,
        )
        bundled_df = df.withColumn("bundle", pmod("draw", n_bundles).cast("int")).drop(
            "draw"
        )
        return cls(bundled_df, n_bundles, max_text_bytes or 0)

    def stored(self) -> "Bundles":
        """Eagerly repartition by bundle and materialize, so later steps skip that shuffle."""
        partitioned_df = self._placed(self.rows, "bundle").sortWithinPartitions(
            "bundle"
        )
        return replace(
            self, rows=materialize_partitions(partitioned_df), is_stored=True
        )

    def map(
        self,
        func: Callable[[pa.RecordBatch, BundleResults], pa.Table],
        schema: str,
        results: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply ``func`` to each bundle and its result columns from :meth:`exchange`."""

        def apply_without_results(rows: pa.Table) -> pa.Table:
            return func(_sort_bundle_rows(rows), {})

        def apply_with_results(
            bundle: pa.RecordBatch, bundle_results: pa.Table
        ) -> pa.Table:
            columns = _flatten_list_columns(bundle_results.sort_by("shard"))
            arrays = {
                name: array.to_numpy(zero_copy_only=False)
                for name, array in columns.items()
            }
            return func(bundle, arrays)

        if not results:
            return self._texts().applyInArrow(apply_without_results, schema)
        results_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), results
        )
        return self.map_with(apply_with_results, schema, results_df)

    def map_with(
        self,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
        other: DataFrame,
    ) -> DataFrame:
        """Cogroup the documents with ``other`` by ``bundle`` and apply ``func`` to each pair."""

        def apply_cogroup(rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(_sort_bundle_rows(rows), other_rows)

        return (
            self._texts()
            .cogroup(self.grouped(other, "bundle"))
            .applyInArrow(apply_cogroup, schema)
        )

    def exchange(
        self,
        map_func: Callable[
            [pa.RecordBatch, BundleResults], tuple[np.ndarray, Sequence]
        ],
        entry_types: Mapping[str, str],
        shard_func: Callable[..., Sequence[np.ndarray]],
        result_types: Mapping[str, str],
        earlier: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Eagerly shuffle each bundle's entries to their shards and materialize the results.

        ``map_func`` returns the entries' 64-bit hashes in ascending order, which determine the
        shards, and the entries' columns. ``shard_func`` takes one shard's columns and returns
        columns of the same length.
        """
        n_shards = self.n_shards

        def partition_entries(
            bundle: pa.RecordBatch, prior_results: BundleResults
        ) -> pa.Table:
            hashes, columns = map_func(bundle, prior_results)
            shard_ids = ((hashes >> 32) * n_shards >> 32).astype(np.int32)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            list_columns = [
                to_list_array(column, np.append(starts, len(shard_ids)))
                for column in columns
            ]
            key_columns = [
                pa.repeat(bundle["bundle"][0], len(starts)),
                shard_ids[starts],
            ]
            return pa.table(
                [*key_columns, *list_columns], ["bundle", "shard", *entry_types]
            )

        def process_shard(shard: pa.Table) -> pa.Table:
            shard = shard.combine_chunks()
            offsets = shard.columns[-1].chunk(0).offsets.to_numpy()
            list_columns = [
                to_list_array(column, offsets)
                for column in shard_func(*_flatten_list_columns(shard).values())
            ]
            return pa.table(
                [*shard.columns[:2], *list_columns], ["bundle", "shard", *result_types]
            )

        entries_df = self.map(
            partition_entries, _build_list_schema(entry_types), earlier
        )
        results_df = self.grouped(entries_df, "shard").applyInArrow(
            process_shard, _build_list_schema(result_types)
        )
        return materialize_pass(results_df)

    def grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group by bundle or shard id, assigned round-robin. Hashing so few keys would skew."""
        return self._placed(df, id_col).groupBy(id_col)

    def _placed(self, df: DataFrame, id_col: str) -> DataFrame:
        n_tasks = max(
            get_shuffle_partitions(df), math.ceil(self.n_shards / _GROUPS_PER_TASK)
        )
        return df.repartitionById(min(n_tasks, self.n_shards), id_col)

    def _texts(self) -> GroupedData:
        return (
            self.rows.groupBy("bundle")
            if self.is_stored
            else self.grouped(self.rows, "bundle")
        )


def sum_counts_by_key(keys: pa.Array, *counts: pa.Array) -> list[np.ndarray]:
    """Sum each column of counts by key, and join the sums back to the entries."""
    group_ids = keys.dictionary_encode().indices.to_numpy().astype(np.intp)
    return [
        np.bincount(group_ids, column.to_numpy()).astype(np.int64)[group_ids]
        for column in counts
    ]


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash of hot-key rows, materialized so every step sees the same values."""
    hot_keys = broadcast_if_small(materialize(hot_keys), _HOT_KEY_BYTES)
    salt = xxhash64(monotonically_increasing_id())
    salted_df = materialize_pass(
        df.join(hot_keys, "draw", "left_semi").withColumn("draw", salt)
    )
    return df.join(hot_keys, "draw", "left_anti").unionByName(salted_df)


def _sort_bundle_rows(rows: pa.Table) -> pa.RecordBatch:
    """Sort by all columns. Shuffle order is nondeterministic, but steps need the same row order."""
    sorted_rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
    return sorted_rows.combine_chunks().to_batches()[0]


def _flatten_list_columns(table: pa.Table) -> dict[str, pa.Array]:
    names = [name for name in table.column_names if name not in ("bundle", "shard")]
    return {name: table[name].combine_chunks().flatten() for name in names}


def _build_list_schema(types: Mapping[str, str]) -> str:
    array_fields = (
        f"{name} array<{element_type}>" for name, element_type in types.items()
    )
    return ", ".join(["bundle int", "shard int", *array_fields])
