"""Apply numpy kernels to a DataFrame's vectors, one Arrow batch at a time.

A review is about 150 bytes and its vector about 4,000, so these functions shuffle the source column
and defer encoding to the task that runs the kernel.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starsift.operators.arrays import (
    extend,
    run_lengths,
    to_list_column,
    to_matrix,
    normalize_rows,
)
from starsift.operators.encoding import StoredVectors, Vectors
from starsift.operators.skew import (
    SHARD,
    HotGroups,
    get_shuffle_partitions,
    repartition_if_small,
)
from starsift.sources.scratch import materialize

_PREPARED_COL = "_prepared"
_WEIGHT_COL = "_weight"
_IS_ITEM_COL = "_is_item"

# Rows encoded per batch. At 512 dimensions their vectors take 4 MB.
_BATCH_ROWS = 1_024


@dataclass(frozen=True)
class VectorBatch:
    """A batch of rows with finite, non-zero vectors, along with their unit vectors and weights."""

    rows: pa.RecordBatch
    units: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.units)

    def __getitem__(self, index: slice) -> "VectorBatch":
        return VectorBatch(self.rows[index], self.units[index], self.weights[index])

    def column(self, name: str) -> np.ndarray:
        """Return a passthrough column as a numpy array."""
        return self.rows[name].to_numpy(zero_copy_only=False)

    def groups(self, keys: Sequence[str]) -> Iterator["VectorBatch"]:
        """Yield each run of consecutive rows with equal keys."""
        start = 0
        for size in run_lengths(self.rows, keys):
            yield self[start : start + size]
            start += size


Kernel = Callable[[Iterator[VectorBatch]], Iterable[pa.RecordBatch]]


def map_vectors(
    df: DataFrame,
    vectors: Vectors,
    keep_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
    given: str | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each partition's unit vectors, passing through ``keep_cols``.

    Rows with a missing, zero or non-finite vector are dropped. A non-null array in the column
    named by ``given`` overrides that row's unit vector and is not normalized.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return kernel(_encode(_slice_batches(batches), vectors, keep_cols, given))

    return _prepare_vector_input(
        df, vectors, [*keep_cols, given] if given else keep_cols
    ).mapInArrow(map_partition, schema)


def map_whole_groups(
    clustered_df: DataFrame,
    keys: Sequence[str],
    vectors: Vectors,
    keep_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Like :func:`map_vectors`, but also keep ``keys`` and never split a group across batches.

    The input must be clustered by ``keys``, and every group must fit in memory.
    """
    columns = [*keys, *keep_cols]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return kernel(
            _encode(
                _align_batches_to_groups(_slice_batches(batches), keys),
                vectors,
                columns,
            )
        )

    return _prepare_vector_input(clustered_df, vectors, columns).mapInArrow(
        map_partition, schema
    )


def map_with_anchors(
    df: DataFrame,
    anchors_df: DataFrame,
    hot_groups: HotGroups,
    vectors: Vectors,
    keep_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Like :func:`map_vectors` after a left join with ``anchors_df``, which has one row per group.

    ``keep_cols`` may come from either DataFrame. An actual join would serialize a group's centroid
    to Python once per row. Instead, it is sorted before the group's rows and sent once per shard.
    """
    keys = hot_groups.keys
    value_cols = [name for name in keep_cols if name not in keys]
    anchor_cols = [name for name in value_cols if name in anchors_df.columns]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return kernel(
            _encode(
                _forward_fill_anchor_columns(
                    _slice_batches(batches), keys, anchor_cols
                ),
                vectors,
                keep_cols,
            )
        )

    items_df = df.select(
        vectors.along_with(
            [*keys, *(name for name in value_cols if name not in anchor_cols)]
        )
    )
    clustered_df = cluster_in_shards(
        items_df, hot_groups, anchors_df.select(*keys, *anchor_cols)
    )
    return _prepare_vector_input(
        clustered_df, vectors, [*keys, *value_cols, _IS_ITEM_COL]
    ).mapInArrow(map_partition, schema)


def unit_vectors(
    df: DataFrame, vectors: Vectors, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and the ``unit`` vector of each row with a finite, non-zero vector."""

    def kernel(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        return (
            extend(batch.rows, unit=to_list_column(batch.units)) for batch in batches
        )

    return map_vectors(
        df,
        vectors,
        keep_cols,
        kernel,
        build_schema(df, keep_cols, "unit array<double>"),
    )


def materialize_for_reuse(
    df: DataFrame, vectors: Vectors, keep_cols: Sequence[str]
) -> tuple[DataFrame, Vectors]:
    """Materialize rows for reuse, storing vectors if encoding is costly, else the source column."""
    if not vectors.encoder.is_costly:
        return materialize(df.select(vectors.along_with(keep_cols))), vectors
    columns = list(
        dict.fromkeys([*keep_cols, vectors.weight] if vectors.weight else keep_cols)
    )
    encoded_df = materialize(unit_vectors(repartition_if_small(df), vectors, columns))
    return encoded_df, Vectors(
        "unit", StoredVectors(vectors.dimensions), vectors.weight
    )


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Repartition and sort by ``keys`` so each group's rows are contiguous in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def cluster_in_shards(
    df: DataFrame, hot_groups: HotGroups, anchors_df: DataFrame | None = None
) -> DataFrame:
    """Like :func:`cluster_by_keys`, but split hot groups into shards.

    A group's row in ``anchors_df`` is replicated to each of its shards and sorted first.
    """
    sharded_df = hot_groups.shard(df, row_by_row=True).withColumn(
        _IS_ITEM_COL, lit(True)
    )
    if anchors_df is not None:
        anchors_df = hot_groups.replicate(anchors_df).withColumn(
            _IS_ITEM_COL, lit(False)
        )
        sharded_df = sharded_df.unionByName(anchors_df, allowMissingColumns=True)
    # Fix the partition count, or AQE would coalesce shards of highly compressible duplicate rows.
    partitioned_df = sharded_df.repartition(
        get_shuffle_partitions(sharded_df), *hot_groups.keys, SHARD
    )
    return partitioned_df.sortWithinPartitions(*hot_groups.keys, _IS_ITEM_COL)


def iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each run of rows with equal keys within a task. Every run must fit in memory."""
    for batch in _align_batches_to_groups(_slice_batches(batches), keys):
        sizes = run_lengths(batch, keys)
        yield from map(batch.slice, np.cumsum(sizes) - sizes, sizes)


def build_schema(df: DataFrame, columns: Sequence[str], *extra_fields: str) -> str:
    """Build a DDL schema string from ``columns`` of ``df``, followed by ``extra_fields``."""
    types = dict(df.dtypes)
    return ", ".join([*(f"`{name}` {types[name]}" for name in columns), *extra_fields])


def _prepare_vector_input(
    df: DataFrame, vectors: Vectors, keep_cols: Sequence[str]
) -> DataFrame:
    weight = col(vectors.weight) if vectors.weight else lit(1)
    prepared = vectors.encoder.prepare(col(vectors.column))
    return df.select(
        *keep_cols,
        weight.cast("bigint").alias(_WEIGHT_COL),
        prepared.alias(_PREPARED_COL),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def _encode(
    batches: Iterator[pa.RecordBatch],
    vectors: Vectors,
    keep_cols: Sequence[str],
    given: str | None = None,
) -> Iterator[VectorBatch]:
    for batch in batches:
        units = normalize_rows(vectors.encoder.encode(batch[_PREPARED_COL]))
        if given:
            has_override = batch[given].is_valid().to_numpy(zero_copy_only=False)
            units[has_override] = to_matrix(
                batch[given].drop_null(), vectors.dimensions
            )
        is_valid = ~np.isnan(units[:, 0])
        rows = batch.select([*keep_cols, _WEIGHT_COL])
        if not is_valid.all():
            rows = rows.filter(is_valid)
            units = units[is_valid]
        if is_valid.any():
            yield VectorBatch(
                rows.drop_columns(_WEIGHT_COL), units, rows[_WEIGHT_COL].to_numpy()
            )


def _forward_fill_anchor_columns(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield item rows with ``columns`` filled from their group's first row (its anchor, if any)."""
    anchor = None
    for batch in batches:
        if anchor is not None:
            batch = pa.concat_batches([anchor, batch])
        is_item = batch[_IS_ITEM_COL].to_numpy(zero_copy_only=False)
        sizes = run_lengths(batch, keys)
        group_starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        if is_item.any():
            anchor_values = {
                name: batch[name].take(group_starts[is_item]) for name in columns
            }
            yield extend(batch.drop_columns(columns).filter(is_item), **anchor_values)
        anchor = None if is_item[group_starts[-1]] else batch.slice(group_starts[-1], 1)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Align batches to group boundaries by buffering the last group, which may span batches."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        last_group_start = batch.num_rows - run_lengths(batch, keys)[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending
