"""Store centred vectors as row blocks of a tall matrix and multiply them with MLlib's ``BlockMatrix``.

MLlib assigns each task a rectangle of output blocks and shuffles every input block it needs to that
task. The scatter matrix of a tall matrix is a single block, so one task would receive all rows. To
avoid this, blocks are distributed over a square grid where each contributes to only one output
cell. The work is then spread across all tasks, each holding about one input partition of data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    struct,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType, StructType

from starsift.operators.arrays import to_list_column, to_matrix
from starsift.settings import IntSetting
from starsift.sources.scratch import scratch_path

# Maximum block size in bytes. MLlib lists all blocks on the driver, so avoid very small values.
BLOCK_BYTES = IntSetting("spark.starsift.matrixBlockBytes", 8 << 20)

_BLOCKS_PER_CELL = 4

# Store blocks at their in-memory size so partitions stay bounded even if all rows are duplicates.
_PLAIN_PARQUET = {"compression": "none", "parquet.enable.dictionary": "false"}
_ROW_GROUP_PER_BLOCK = {
    "parquet.block.size": "1",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class RowBlocks:
    """A materialized table of ``block`` id, ``matrix`` and the rows' passthrough columns (``kept``).

    The last block of each input partition is zero-padded, which does not affect any product.
    """

    table: DataFrame
    n_blocks: int
    height: int
    width: int

    @classmethod
    def index(
        cls,
        rows: DataFrame,
        vector_col: str,
        keep: Sequence[str],
        mean: np.ndarray,
        max_height: int,
    ) -> "RowBlocks":
        """Subtract the mean from each vector and eagerly write the blocks, without a shuffle."""
        spark, width = rows.sparkSession, len(mean)
        height = max(1, min(max_height, BLOCK_BYTES.of(spark) // (8 * width)))
        # Parquet cannot store a struct without fields.
        packed = rows.select(struct(*keep or [lit(0)]).alias("kept"), vector_col)
        passthrough_schema = StructType().add(
            "kept", ArrayType(packed.schema["kept"].dataType)
        )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch(height, batches):
                centred = np.zeros((height, width))
                centred[: len(batch)] = to_matrix(batch[1], width) - mean
                passthrough = pa.ListArray.from_arrays([0, len(batch)], batch[0])
                yield pa.record_batch(
                    [passthrough, _to_dense_matrix_struct(centred)], ["kept", "matrix"]
                )

        path = scratch_path(spark)
        blocks = packed.mapInArrow(
            build_blocks,
            StructType([*passthrough_schema]).add("matrix", MatrixUDT.sqlType()),
        )
        writer = blocks.withColumn("serial", monotonically_increasing_id()).write
        writer.options(**_PLAIN_PARQUET, **_ROW_GROUP_PER_BLOCK).parquet(path)
        reader = spark.read.schema(
            passthrough_schema.add("matrix", MatrixUDT()).add("serial", "long")
        )
        return cls(*_assign_contiguous_ids(reader.parquet(path)), height, width)

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X`` by summing partial products of a few blocks each."""
        grid_size = math.ceil(math.sqrt(self.n_blocks / _BLOCKS_PER_CELL))
        block_id = col("block")
        left = self._matrix(block_id, block_id % grid_size, self.n_blocks, grid_size)
        right = self._matrix(
            block_id, floor(block_id / grid_size) % grid_size, self.n_blocks, grid_size
        )
        product = left.transpose().multiply(right)
        entries = _blocks_of(product).select(
            posexplode("values").alias("place", "value")
        )
        summed = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        _to_java_matrix(product).blocks().cleanShuffleDependencies(False)
        return (
            summed.sort_by("place")["value"].to_numpy().reshape(self.width, self.width)
        )

    def times(self, factor: np.ndarray, name: str) -> DataFrame:
        """Multiply each centred vector by a local matrix, returning ``kept`` and the product as ``name``."""
        grid_size = math.ceil(math.sqrt(self.n_blocks))
        block_id = col("block")
        local_matrix = DenseMatrix(*factor.shape, factor.ravel("F"))
        cells = self.table.sparkSession.createDataFrame(
            [(local_matrix,)], ["matrix"]
        ).withColumn("cell", explode(sequence(lit(0), lit(grid_size - 1))))
        block_diagonal = _create_block_matrix(
            cells, col("cell"), col("cell"), factor.shape, (grid_size, grid_size)
        )
        grid = self._matrix(
            floor(block_id / grid_size), block_id % grid_size, grid_size, grid_size
        )
        products = _blocks_of(grid.multiply(block_diagonal))
        products = products.select(
            (col("row") * grid_size + col("column")).alias("block"), "values"
        )
        height = self.height

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for passthrough, values in zip(batch["kept"], batch["values"]):
                    row_vectors = (
                        values.values.to_numpy()
                        .reshape(-1, height)
                        .T[: len(passthrough)]
                    )
                    yield pa.record_batch(
                        [passthrough.values, to_list_column(row_vectors)],
                        ["kept", name],
                    )

        passthrough_type = self.table.schema["kept"].dataType.elementType
        schema = (
            StructType()
            .add("kept", passthrough_type)
            .add(name, products.schema["values"].dataType)
        )
        joined = self.table.select("block", "kept").join(
            products.hint("merge"), "block"
        )
        return joined.mapInArrow(unpack_blocks, schema)

    def _matrix(
        self, row_index: Column, col_index: Column, *grid_shape: int
    ) -> BlockMatrix:
        return _create_block_matrix(
            self.table, row_index, col_index, (self.height, self.width), grid_shape
        )


def _create_block_matrix(
    blocks: DataFrame,
    row_index: Column,
    col_index: Column,
    block_shape: Sequence[int],
    grid_shape: Sequence[int],
) -> BlockMatrix:
    """Build a ``BlockMatrix`` like PySpark's constructor, without serializing the data through Python."""
    indexed_blocks = blocks.select(
        struct(row_index.cast("bigint"), col_index.cast("bigint")), "matrix"
    )
    matrix_shape = (size * n_blocks for size, n_blocks in zip(block_shape, grid_shape))
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *block_shape, *matrix_shape),
        *block_shape
    )


def _blocks_of(product: BlockMatrix) -> DataFrame:
    """Return each block's grid ``row`` and ``column``, and its ``values`` in column-major order."""
    blocks = callMLlibFunc("getMatrixBlocks", _to_java_matrix(product))
    return blocks.select("_1.*", unwrap_udt("_2")["values"]).toDF(
        "row", "column", "values"
    )


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model


def _to_dense_matrix_struct(values: np.ndarray) -> pa.StructArray:
    """Encode a dense matrix in row-major order as a single struct with the ``MatrixUDT`` schema."""
    null_indices = pa.nulls(1, pa.list_(pa.int32()))
    shape = (pa.array([size], pa.int32()) for size in values.shape)
    fields = [pa.array([1], pa.int8()), *shape, null_indices, null_indices]
    fields += [to_list_column(values.reshape(1, -1)), pa.array([True])]
    return pa.StructArray.from_arrays(fields, MatrixUDT.sqlType().names)


def _rebatch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None and len(buffer):
        yield buffer


def _assign_contiguous_ids(stored: DataFrame) -> tuple[DataFrame, int]:
    """Derive contiguous block ids from ``serial``, whose upper bits hold the writer's partition id."""
    partition_id = shiftright("serial", 33).cast("int")
    partition_counts = stored.groupBy(partition_id.alias("partition")).count().toArrow()
    counts = np.bincount(
        partition_counts["partition"].to_numpy(), partition_counts["count"].to_numpy()
    ).astype(np.int64)
    block_id = lit(np.cumsum(counts) - counts)[partition_id] + col("serial") % 2**33
    return stored.select(block_id.alias("block"), "kept", "matrix"), int(counts.sum())
