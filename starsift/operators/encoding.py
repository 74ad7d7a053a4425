"""Encoder interface for converting text or array columns to vectors."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from starsift.operators.arrays import (
    rowwise_dot,
    to_list_column,
    to_matrix,
    normalize_rows,
)


class Encoder(ABC):
    """Encodes column values as fixed-length vectors."""

    dimensions: int

    # Whether storing a vector is cheaper than recomputing it.
    is_costly = False

    def prepare(self, source: Column) -> Column:
        """Apply preprocessing that runs natively in Spark, such as tokenization."""
        return source

    @abstractmethod
    def encode(self, prepared: pa.Array) -> np.ndarray:
        """Return one row of doubles per prepared value, with NaN rows for missing vectors."""

    def directions(self, prepared: pa.Array) -> np.ndarray:
        """Return positive multiples of the vectors, using as few digits as possible without loss.

        Rows for missing vectors are NaN or zero.
        """
        return self.encode(prepared)

    def with_embedding(self, df: DataFrame, column: str) -> DataFrame:
        """Append an ``embedding`` column, after any columns that report model coverage counts."""
        return df.withColumn("embedding", self.embedding(col(column)))

    def localize(self, df: DataFrame, column: str) -> tuple[DataFrame, str, "Encoder"]:
        """Return a DataFrame, column and encoder that compute the same vectors within a task.

        This is a no-op unless the model is too large to fit in a single task.
        """
        return df, column, self

    def embedding(self, source: Column) -> Column:
        """The vectors as an ``array<float>`` column; null where there is none."""

        @arrow_udf("array<float>")
        def embed(prepared: pa.Array) -> pa.Array:
            return to_embeddings(self.encode(prepared))

        return embed(self.prepare(source))

    def similarity(self, left: Column, right: Column) -> Column:
        """Return the cosine similarity of two columns, or null if a vector is missing or zero."""

        @arrow_udf("double")
        def cosine(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
            scores = rowwise_dot(
                normalize_rows(self.encode(left_values)),
                normalize_rows(self.encode(right_values)),
            )
            return pa.array(scores, mask=np.isnan(scores))

        return cosine(self.prepare(left), self.prepare(right))


def to_embeddings(matrix: np.ndarray) -> pa.Array:
    """Convert :meth:`Encoder.encode` output to float lists, with null for missing vectors."""
    return to_list_column(matrix.astype(np.float32), null=np.isnan(matrix[:, 0]))


class StoredVectors(Encoder):
    """Reads vectors from an array column. Arrays of the wrong length are treated as missing."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions

    def encode(self, prepared: pa.Array) -> np.ndarray:
        return to_matrix(prepared, self.dimensions)


@dataclass(frozen=True)
class Vectors:
    """A table's vector source: a column, its encoder and an optional weight (count) column."""

    column: str
    encoder: Encoder
    weight: str | None = None

    @property
    def dimensions(self) -> int:
        """The length of each vector."""
        return self.encoder.dimensions

    def localize(self, df: DataFrame) -> tuple[DataFrame, "Vectors"]:
        """See :meth:`Encoder.localize`. Operators call this before partitioning and sorting."""
        df, column, encoder = self.encoder.localize(df, self.column)
        return df, Vectors(column, encoder, self.weight)

    def along_with(self, columns: Sequence[str]) -> list[str]:
        """Return ``columns`` plus the source and weight columns, deduplicated."""
        return list(dict.fromkeys(filter(None, [*columns, self.column, self.weight])))
