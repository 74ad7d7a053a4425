"""Settings read from the Spark session, mostly size thresholds that select execution strategies."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: keys with more rows are split across tasks in joins, windows and sorts.
HOT_KEY_ROWS = IntSetting("spark.starsift.hotKeyRows", 50_000)

# Maximum group size a task may hold in memory. Larger groups use a distributed algorithm.
IN_MEMORY_ROWS = IntSetting("spark.starsift.inMemoryRows", 10_000)

# Rows per side of a tile in a blocked distance computation.
TILE_ROWS = IntSetting("spark.starsift.tileRows", 1_000)

# Maximum size of a group stored as raw texts, which take less space than a centroid would.
MAX_LISTED_ROWS = IntSetting("spark.starsift.listedRows", 32)

# Input bytes per word-indexing task. A task needs about 50 times this much memory.
INDEX_BYTES = IntSetting("spark.starsift.indexBytes", 2 << 20)

# Maximum reviews of one product per word-indexing task. Larger products are counted in shards.
INDEX_ROWS = IntSetting("spark.starsift.indexRows", 1_000)

# Maximum number of hot keys to broadcast, at 12 bytes each. Longer lists use a shuffle join.
BROADCAST_KEYS = IntSetting("spark.starsift.broadcastKeys", 1_000_000)

# Maximum bytes of a word model loaded into every task's memory. Larger models are joined instead.
MODEL_BYTES = IntSetting("spark.starsift.modelBytes", 256 << 20)

# Tokens per model block during training. A task holds two blocks at a time.
BLOCK_TOKENS = IntSetting("spark.starsift.blockTokens", 50_000)

# Maximum bytes of a lookup table to broadcast at once.
BROADCAST_BYTES = IntSetting("spark.starsift.broadcastBytes", 32 << 20)

# An upsert table is compacted immediately when new commits exceed both this and its last snapshot.
BACKFILL_BYTES = IntSetting("spark.starsift.backfillBytes", 256 << 20)

# Maximum number of files whose first lines are read on the driver. Above it, each gets a task.
MAX_PEEKED_FILES = IntSetting("spark.starsift.peekedFiles", 32)

# Quote character for dump fields. An empty string disables quoting.
DUMP_QUOTE = "spark.starsift.dumpQuote"


def get_dump_quote(spark: SparkSession) -> str:
    """Return the dump quote character configured for the session."""
    return spark.conf.get(DUMP_QUOTE, '"')


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and its configuration, applying ``overrides`` only to the new session."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
