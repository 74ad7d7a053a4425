"""Precomputed sentence vectors, stored as a table and looked up by exact text match.

The table has one ``vector`` per ``polarity`` and ``sentence``. It can be produced by this package
or any other tool, and can be of any size: it never has to fit in task or driver memory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    xxhash64,
)

from starsift.functions.names import named
from starsift.operators.encoding import StoredVectors, Vectors
from starsift.operators.skew import lookup_join
from starsift.sources.scratch import materialize, store

KEYS = ("polarity", "sentence")

_ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class SentenceVectors:
    """A validated ``table`` with one vector of length ``dimensions`` per key."""

    table: DataFrame
    dimensions: int
    n_bytes: int

    @classmethod
    def save(cls, sentences_df: DataFrame, path: str) -> "SentenceVectors":
        """Write the key and ``vector`` columns to a new Parquet table and load it."""
        return cls.of(store(sentences_df.select(*KEYS, "vector"), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentenceVectors":
        """Load a saved table."""
        return cls.of(spark.read.parquet(path))

    @classmethod
    def of(cls, df: DataFrame) -> "SentenceVectors":
        """Eagerly validate a table and estimate its size. Raise if vector lengths differ.

        Rows with a null key or a null or empty vector are dropped. Duplicate keys, such as those
        from a union of tables, are deduplicated by keeping the vector that sorts first.
        """
        vector = col("vector").cast("array<float>")
        dim = array_size("vector")
        valid_df = (
            df.select(*KEYS, vector.alias("vector")).dropna(subset=KEYS).filter(dim > 0)
        )
        n_rows, n_keys, n_text_bytes, min_dim, max_dim = valid_df.agg(
            count("*"),
            count_distinct(xxhash64(*KEYS)),
            F.sum(octet_length("sentence")),
            F.min(dim),
            F.max(dim),
        ).first()
        if not n_rows:
            return cls(valid_df, 1, 0)
        if min_dim != max_dim:
            raise ValueError(
                f"saved vectors need one length, not {min_dim} to {max_dim}"
            )
        if n_keys < n_rows:
            valid_df = materialize(
                valid_df.groupBy(*KEYS).agg(F.min("vector").alias("vector"))
            )
        return cls(
            valid_df,
            max_dim,
            n_text_bytes + n_rows * (_ROW_OVERHEAD_BYTES + 4 * max_dim),
        )

    @property
    def weighted(self) -> Vectors:
        """The vector spec for computing centrality on lookup results with a ``weight`` column."""
        return Vectors("vector", StoredVectors(self.dimensions), "weight")

    def lookup(self, sentences_df: DataFrame) -> DataFrame:
        """Return each input row exactly once, with a ``found`` flag and its ``vector``.

        Matching is case- and whitespace-sensitive. Unmatched or null sentences get a null vector,
        and existing ``found`` and ``vector`` columns are replaced. A small table is broadcast.
        Otherwise hot keys, matched or not, are spread across tasks to avoid skew.
        """
        input_df = sentences_df.drop("found", "vector")
        lookup_df = self.table.withColumn("found", lit(1))
        joined_df = lookup_join(input_df, lookup_df, KEYS, self.n_bytes)
        found = col("found").isNotNull().alias("found")
        return joined_df.select(*map(named, input_df.columns), found, "vector")
