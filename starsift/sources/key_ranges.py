"""Per-file min/max key statistics, used to prune files during lookups.

Parquet's own statistics only help when the lookup keys are clustered: given a list of keys, the
reader compares only the minimum and maximum against each row group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col


def compute_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Compute the ``low`` and ``high`` key and a ``has_null`` flag for each ``file`` in a scan."""
    return df.groupBy(col("_metadata.file_name").alias("file")).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        bool_or(col(key).isNull()).alias("has_null"),
    )


def prune_files(ranges_df: DataFrame, keys_df: DataFrame) -> list[str]:
    """Return the files that have a null key or whose range contains a value in ``keys_df``.

    ``keys_df`` has a single column, whose values stay on the executors. Only one row per file is
    collected to the driver, as in Spark's own file listing.
    """
    file_stats = ranges_df.toArrow()
    bounds = file_stats.filter(pc.invert(file_stats["has_null"]))

    def find_matching_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_keys = bounds["low"].to_numpy()
        max_keys = bounds["high"].to_numpy()
        match_mask = np.zeros(len(bounds), bool)
        for batch in batches:
            keys = np.unique(batch[0].to_numpy(zero_copy_only=False))
            match_mask |= np.searchsorted(keys, min_keys) < np.searchsorted(
                keys, max_keys, side="right"
            )
        yield from bounds.select(["file"]).filter(match_mask).to_batches()

    matched_files = (
        keys_df.dropna()
        .mapInArrow(find_matching_files, "file string")
        .distinct()
        .toArrow()
    )
    return [
        *file_stats.filter(file_stats["has_null"])["file"].to_pylist(),
        *matched_files["file"].to_pylist(),
    ]
