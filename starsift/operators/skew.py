"""Data skew handling: detect groups that are too large for one task and shard them across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starsift import settings
from starsift.functions.names import named
from starsift.sources import files
from starsift.sources.scratch import materialize

SHARD = "_shard"
_KEY_HASH = "_key_hash"
_N_SHARDS = "_n_shards"

# Shards are hash-partitioned across tasks, so many small shards are needed to balance the load.
_SHARDS_AT_LIMIT = 32
_SHARDS_PER_PARTITION = 4
_FEW_SHARDS = 256

# The smallest split size that Spark uses when reading files.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class HotGroups:
    """The groups of a table that exceed a row limit, with a shard count for each.

    Groups are identified by a hash of their keys, so entries have a fixed width regardless of the
    key values. A hash collision only marks a small group as hot, which does not affect results. An
    instance is falsy if no group is hot, which lets callers skip their skew handling.
    """

    keys: Sequence[str]
    shard_counts: DataFrame | None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        limit: settings.IntSetting = settings.HOT_KEY_ROWS,
        *,
        bound_shard_size: bool = False,
        sizes: DataFrame | None = None,
    ) -> "HotGroups":
        """Eagerly count rows per key and return the groups that exceed ``limit``.

        A group's shard count grows with its row count, up to a few per shuffle partition. With
        ``bound_shard_size`` there is one shard per ``limit`` rows, for callers that hold a shard in
        memory. Pass ``sizes`` from :func:`count_by_key_hash` to avoid scanning ``df``.
        """
        spark = df.sparkSession
        max_rows = limit.of(spark)
        n_shards = ceil(col("count") / max_rows)
        if not bound_shard_size:
            max_shards = max(
                _FEW_SHARDS, _SHARDS_PER_PARTITION * get_shuffle_partitions(df)
            )
            n_shards = least(n_shards * _SHARDS_AT_LIMIT, lit(max_shards))
        sizes = count_by_key_hash(df, keys) if sizes is None else sizes
        oversized_df = sizes.filter(col("count") > max_rows)
        hot_keys_df = oversized_df.select(
            _KEY_HASH, n_shards.cast("int").alias(_N_SHARDS)
        )
        max_keys = settings.BROADCAST_KEYS.of(spark)
        collected = hot_keys_df.limit(max_keys + 1).toArrow()
        if collected.num_rows > max_keys:
            return cls(keys, materialize(hot_keys_df))
        return cls(
            keys,
            broadcast(spark.createDataFrame(collected)) if collected.num_rows else None,
        )

    def __bool__(self) -> bool:
        return self.shard_counts is not None

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return self._match(df, "left_semi") if self else df.limit(0)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return self._match(df, "left_anti") if self else df

    def shard(
        self, df: DataFrame, shard_column: str = SHARD, *, row_by_row: bool = False
    ) -> DataFrame:
        """Add a shard id: 0 for regular groups, and a salt below the shard count for hot groups.

        By default the salt is the input partition id, which adds no cost. ``row_by_row`` sorts each
        partition by a hash of all columns and assigns its rows round-robin, even identical ones.
        Unlike a random salt, both produce the same shards when a task is retried.
        """
        if not self:
            return df.withColumn(shard_column, lit(0))
        joined_df = self._match(df, "left")
        salt = spark_partition_id()
        if row_by_row:
            joined_df = joined_df.sortWithinPartitions(xxhash64(*df.columns))
            salt = salt + monotonically_increasing_id()
        shard_id = coalesce(pmod(salt, _N_SHARDS).cast("int"), lit(0))
        return joined_df.withColumn(shard_column, shard_id).drop(_N_SHARDS)

    def replicate(self, df: DataFrame, shard_column: str = SHARD) -> DataFrame:
        """Replicate each row once for every shard of its group."""
        if not self:
            return df.withColumn(shard_column, lit(0))
        shard_ids = sequence(lit(0), coalesce(_N_SHARDS, lit(1)) - 1)
        return (
            self._match(df, "left")
            .withColumn(shard_column, explode(shard_ids))
            .drop(_N_SHARDS)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        *,
        also_on: Sequence[str] = (),
        hint: str | None = None,
    ) -> DataFrame:
        """Perform a salted join of ``df`` with ``lookup_df`` on the keys and any ``also_on`` columns.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The keys must have the same
        types on both sides. Spark chooses the join strategy by table size unless ``hint`` is set.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        left_columns = df.columns
        join_keys = [*self.keys, *also_on]
        if self:
            df = self.shard(df)
            lookup_df = self.replicate(lookup_df)
            join_keys = [*join_keys, SHARD]
        joined_df = df.join(lookup_df.hint(hint) if hint else lookup_df, join_keys, how)
        return joined_df.select(
            *map(named, [*left_columns, *joined_df.columns[len(df.columns) :]])
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        hashed_df = df.withColumn(_KEY_HASH, xxhash64(*self.keys))
        return hashed_df.join(self.shard_counts, _KEY_HASH, how).drop(_KEY_HASH)


def count_by_key_hash(
    df: DataFrame, keys: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Return a ``count`` per key hash: the number of rows, or the sum of ``weight_column`` if given."""
    grouped = df.groupBy(xxhash64(*keys).alias(_KEY_HASH))
    return (
        grouped.agg(F.sum(weight_column).alias("count"))
        if weight_column
        else grouped.count()
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a per-key ``lookup_df`` without sending a hot key to a single task.

    Spark's adaptive skew join does not cover the usual case here, in which the lookup is itself
    an aggregate over the join key.
    """
    return HotGroups.find(df, keys).join(df, lookup_df, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], n_bytes: int
) -> DataFrame:
    """Left join with a lookup of ``n_bytes``: a broadcast join if within the limit, otherwise salted."""
    if n_bytes > settings.BROADCAST_BYTES.of(df.sparkSession):
        return salted_join(df, lookup_df.hint("merge"), keys, "left")
    joined_df = df.join(broadcast(lookup_df), list(keys), "left")
    return joined_df.select(*map(named, [*df.columns, *lookup_df.drop(*keys).columns]))


def fits_broadcast(lookup_df: DataFrame, row_bytes: Column | int) -> bool:
    """Eagerly check whether a table fits within the broadcast limit, given the size of a row."""
    total_bytes = lookup_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return total_bytes <= settings.BROADCAST_BYTES.of(lookup_df.sparkSession)


def broadcast_if_small(lookup_df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast` is true, and a sort-merge join hint otherwise."""
    return (
        broadcast(lookup_df)
        if fits_broadcast(lookup_df, row_bytes)
        else lookup_df.hint("merge")
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a single small input file to one partition, so that Spark sorts it without a shuffle."""
    input_files = files.first_input_files(df, 2)
    is_small = (
        len(input_files) == 1
        and files.total_size(df.sparkSession, input_files) < _MIN_SPLIT_BYTES
    )
    return df.coalesce(1) if is_small else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a few small input files across all cores before expensive per-row work.

    Spark cannot split a Parquet row group, so it may read such input in a single task. Input that
    is large or has at least one file per core is returned unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    input_files = [] if df.isStreaming else files.first_input_files(df, n_cores)
    if (
        0 < len(input_files) < n_cores
        and files.total_size(spark, input_files) < n_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(n_cores)
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
