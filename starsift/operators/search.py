"""Exact nearest-neighbour search over stored unit vectors.

The stored vectors are never shuffled. Queries are broadcast in blocks of bounded size, and each
task multiplies a block with its own rows and emits only the top-k candidates of each group.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from starsift import settings
from starsift.functions.vectors import SCORE_DECIMALS, rounded
from starsift.operators.arrays import extend, normalize_rows
from starsift.operators.batches import VectorBatch, map_vectors, build_schema
from starsift.operators.encoding import Encoder, Vectors
from starsift.operators.ranking import top_k_per_group

# Scores within this margin of each other may tie after rounding.
_TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS
_MAX_BLOCK_QUERIES = 8_192

# This many bytes per value give more precision than a double has for the vector's largest component.
_MAX_BYTES_PER_VALUE = 7
_PACK_BATCH_ROWS = 1_024


class PackedVectors(Encoder):
    """Decodes the column written by :func:`pack_unit_vectors`, treating invalid lengths as missing.

    Values with eight bytes per component, as in older stores, are read as little-endian doubles.
    """

    def __init__(self, dimensions: int):
        self.dimensions = dimensions

    def encode(self, prepared: pa.Array) -> np.ndarray:
        lengths = pc.binary_length(prepared).to_numpy(zero_copy_only=False)
        matrix = np.full((len(lengths), self.dimensions), np.nan)
        for n_bytes in range(1, 9):
            row_indices = np.flatnonzero(lengths == n_bytes * self.dimensions)
            data = np.frombuffer(
                b"".join(prepared.take(row_indices).to_pylist()), np.uint8
            )
            if n_bytes > _MAX_BYTES_PER_VALUE:
                matrix[row_indices] = data.view("<f8").reshape(-1, self.dimensions)
            else:
                planes = data.reshape(-1, n_bytes, self.dimensions)
                quantized = planes[:, 0].view(np.int8).astype(np.int64)
                for plane in range(1, n_bytes):
                    quantized = quantized << 8 | planes[:, plane]
                matrix[row_indices] = quantized
        return normalize_rows(matrix)


def pack_unit_vectors(
    df: DataFrame, vectors: Vectors, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` and a packed binary ``unit`` column for each row with a valid vector.

    Normalizing a vector would fill its components with digits that add no information. Instead it
    is scaled to integers by a power of two and normalized on read. The bytes are stored as byte
    planes, most significant first, with trailing all-zero planes dropped. Parquet and Arrow copy a
    binary value in bulk, whereas they would process an array element by element.
    """
    df, vectors = vectors.localize(df)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PACK_BATCH_ROWS):
                chunk = batch.slice(start, _PACK_BATCH_ROWS)
                directions = vectors.encoder.directions(chunk["_prepared"])
                is_valid = ~np.isnan(normalize_rows(directions)[:, 0])
                yield extend(
                    chunk.select(keep_columns).filter(is_valid),
                    unit=_pack_vectors(directions[is_valid]),
                )

    prepared = vectors.encoder.prepare(col(vectors.column)).alias("_prepared")
    return df.select(*keep_columns, prepared).mapInArrow(
        pack_batches, build_schema(df, keep_columns, "unit binary")
    )


def _pack_vectors(directions: np.ndarray) -> pa.Array:
    _, exponents = np.frexp(np.abs(directions).max(axis=1, keepdims=True))
    quantized = np.rint(
        np.ldexp(directions, 8 * _MAX_BYTES_PER_VALUE - 1 - exponents)
    ).astype(">i8", order="C")
    planes = (
        quantized[:, :, None]
        .view(np.uint8)[:, :, -_MAX_BYTES_PER_VALUE:]
        .transpose(0, 2, 1)
        .copy()
    )
    n_bytes = _MAX_BYTES_PER_VALUE - planes.any(axis=2)[:, ::-1].argmax(axis=1)
    return pa.array([row[:n].tobytes() for row, n in zip(planes, n_bytes)], pa.binary())


def nearest_per_group(
    packed_df: DataFrame,
    queries: np.ndarray,
    group_column: str,
    tie_breakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Find the ``k`` nearest rows per group for each unit vector in ``queries``. Assumes few groups.

    Returns the group, the ``tie_breakers`` columns, the ``query`` index, the rounded cosine
    ``similarity`` and the ``rank``. Ties are ordered by ``tie_breakers``, nulls last.
    """
    max_broadcast_queries = settings.BROADCAST_BYTES.of(packed_df.sparkSession) // (
        8 * queries.shape[1]
    )
    block_size = max(1, min(_MAX_BLOCK_QUERIES, max_broadcast_queries))
    candidate_dfs = (
        _select_top_k_candidates(
            packed_df,
            queries[start : start + block_size],
            start,
            [group_column, *tie_breakers],
            k,
        )
        for start in range(0, max(len(queries), 1), block_size)
    )
    scored_df = reduce(DataFrame.union, candidate_dfs).withColumn(
        "similarity", rounded("similarity")
    )
    order_by = [desc("similarity"), *map(asc_nulls_last, tie_breakers)]
    return top_k_per_group(scored_df, ["query", group_column], order_by, k)


def _select_top_k_candidates(
    packed_df: DataFrame,
    query_block: np.ndarray,
    query_offset: int,
    keep_columns: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the rows that reach or may tie their task's running top ``k`` for a query and group."""
    broadcast_queries = packed_df.sparkSession.sparkContext.broadcast(query_block)

    def score_batches(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = {}
        initial_scores = np.full((k, len(broadcast_queries.value)), -np.inf)
        for batch in batches:
            groups = pc.dictionary_encode(batch.rows[0], null_encoding="encode")
            for code, group_key in enumerate(groups.dictionary.to_pylist()):
                group_rows = np.flatnonzero(groups.indices.to_numpy() == code)
                scores = batch.units[group_rows] @ broadcast_queries.value.T
                combined_scores = np.vstack(
                    [top_scores.get(group_key, initial_scores), scores]
                )
                top_scores[group_key] = np.partition(combined_scores, -k, axis=0)[
                    -k:
                ].copy()
                row_indices, query_indices = np.nonzero(
                    scores >= top_scores[group_key][0] - _TIE_MARGIN
                )
                for start in range(0, len(row_indices), len(batch)):
                    rows = row_indices[start : start + len(batch)]
                    queries = query_indices[start : start + len(batch)]
                    candidates = batch.rows.take(group_rows[rows])
                    yield extend(
                        candidates,
                        query=queries + query_offset,
                        similarity=scores[rows, queries],
                    )

    schema = build_schema(packed_df, keep_columns, "query bigint, similarity double")
    return map_vectors(
        packed_df,
        Vectors("unit", PackedVectors(query_block.shape[1])),
        keep_columns,
        score_batches,
        schema,
    )
