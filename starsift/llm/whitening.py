"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Mean-centred rows are indexed into an MLlib ``BlockMatrix``. Multiplying its transpose by itself
gives the scatter matrix, which is eigendecomposed locally, and a second block multiplication
projects the rows. The driver only collects one value per pair of dimensions.

A row is excluded from both the fit and the output if its vector is null or empty, contains a null,
NaN or infinity, or does not have the most common length (ties go to the shortest). Duplicate rows
are counted, and ids may be null or duplicated. Zero-variance directions cannot be scaled and are
dropped, so a single vector, or a set of identical ones, yields no components.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from starsift.llm.row_blocks import RowBlocks
from starsift.operators.arrays import to_list_column

# A variance below these fractions of the largest variance or the squared mean may be rounding error.
_MIN_RATIO_TO_LARGEST = 1e-11
_MIN_RATIO_TO_MEAN = 1e-24


@dataclass(frozen=True)
class VectorSums:
    """The count ``n``, element-wise ``sums`` and partition count of a column's valid vectors.

    Integer sums are exact up to 2 ** 53.
    """

    column: str
    n: int
    sums: np.ndarray
    n_partitions: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, dimensions: int | None = None
    ) -> "VectorSums":
        """Eagerly sum the finite vectors of length ``dimensions`` (default: the most common)."""
        finite_df = df.filter(_is_finite(column))
        if dimensions is not None:
            finite_df = finite_df.filter(array_size(column) == dimensions)
        stats = (
            finite_df.select(
                spark_partition_id(), array_size(column), posexplode(column)
            )
            .toDF("partition", "length", "place", "value")
            .groupBy("length", "place")
            .agg(count("*"), F.sum(col("value").cast("double")), F.max("partition") + 1)
            .toDF("length", "place", "n", "sum", "n_partitions")
            .groupBy("length", "n", "n_partitions")
            .agg(sort_array(collect_list(struct("place", "sum")))["sum"].alias("sums"))
            .orderBy(desc("n"), "length")
            .first()
        )
        if stats is None:
            return cls(column, 0, np.zeros(0), 1)
        return cls(column, stats.n, np.array(stats.sums), stats.n_partitions)

    def centred(
        self, df: DataFrame, keep: Sequence[str], mean: np.ndarray
    ) -> RowBlocks:
        """Subtract ``mean`` from the valid vectors and materialize them as row blocks."""
        valid_df = df.filter(
            _is_finite(self.column) & (array_size(self.column) == len(mean))
        )
        rows_per_block = math.ceil(1.1 * self.n / self.n_partitions)
        return RowBlocks.index(valid_df, self.column, keep, mean, rows_per_block)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the ``mean``, and ``components`` rows by descending ``variances``.

    Each component has unit norm, and its largest-magnitude entry is positive. Variances are
    population variances (divisor n).
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, n_components: int | None
    ) -> "Whitening":
        """Build a model from the top ``n_components`` of a covariance matrix, or all if None."""
        variances, eigenvectors = np.linalg.eigh(covariance)
        noise_floor = max(
            _MIN_RATIO_TO_LARGEST * variances.max(initial=0),
            _MIN_RATIO_TO_MEAN * mean @ mean,
        )
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:n_components]
        components = eigenvectors.T[top_indices]
        for component in components:
            component *= np.sign(component[np.abs(component).argmax()])
        return cls(
            mean, components, variances[top_indices], float(np.trace(covariance))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`."""
        table = spark.read.parquet(path).toArrow().sort_by("component")
        vectors = np.array(table["vector"].to_pylist(), float)
        variances = table["variance"].to_numpy()
        return cls(vectors[0], vectors[1:], variances[1:], float(variances[0]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per ``component``, numbered from 1. Row 0 holds the mean and total variance."""
        columns = {
            "component": np.arange(len(self.variances) + 1),
            "vector": to_list_column(np.vstack([self.mean, self.components])),
            "variance": np.append(self.total_variance, self.variances),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
        """Transform new data, returning the ``keep`` columns and the ``whitened`` vector."""
        sums = VectorSums.of(df, column, len(self.mean))
        if not sums.n:
            return _empty_result(df, keep)
        return self._project(sums.centred(df, keep, self.mean), keep)

    def _project(self, blocks: RowBlocks, keep: Sequence[str]) -> DataFrame:
        if len(self.variances):
            projected = blocks.times(
                self.components.T / np.sqrt(self.variances), "whitened"
            )
        else:
            projected = blocks.table.select(
                explode("kept").alias("kept"), _empty_whitened_column()
            )
        return projected.select(
            *(col("kept")[name].alias(name) for name in keep), "whitened"
        )


def whiten(
    df: DataFrame,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
    n_components: int | None = None,
    sums: VectorSums | None = None,
) -> tuple[DataFrame, Whitening]:
    """Fit on all valid rows; return their ``keep`` columns and ``whitened`` vector, and the model.

    Pass the column's precomputed ``sums`` to save a scan.
    """
    sums = sums or VectorSums.of(df, column)
    if not sums.n:
        return _empty_result(df, keep), Whitening(
            np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    mean = sums.sums / sums.n
    blocks = sums.centred(df, keep, mean)
    model = Whitening.of(mean, blocks.scatter() / sums.n, n_components)
    return model._project(blocks, keep), model


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Eagerly compute the max absolute deviation of the ``whitened`` covariance from the identity."""
    values = [col("whitened")[index] for index in range(n_components)]
    errors = (
        F.abs(covar_pop(values[row], values[column]) - float(row == column))
        for row in range(n_components)
        for column in range(row + 1)
    )
    return max(whitened.agg(lit(0.0), *errors).fillna(0.0).first())


def _is_finite(column: str) -> Column:
    """Check that every element of a vector is finite.

    Spark orders NaN above infinity, so the bounds check already rejects it. ``array_contains``
    rejects null elements, because it returns null when it finds a null and no NaN.
    """
    vector = col(column).cast("array<double>")
    is_bounded = (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)
    return is_bounded & ~array_contains(vector, math.nan)


def _empty_whitened_column() -> Column:
    return array().cast("array<double>").alias("whitened")


def _empty_result(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return df.limit(0).select(*keep, _empty_whitened_column())
