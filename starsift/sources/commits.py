"""Append-only Parquet tables with labelled commits, for idempotent jobs.

A commit is one partition directory, ``commit=<sequence>_<label>``, published atomically. A label is
committed at most once, so replaying a batch or micro-batch is a no-op. Nothing is rewritten in
place, and write cost is proportional to the size of the change. A table has a single writer.

Files are sorted by key. Snapshots are range-partitioned by key and record each file's key range, so
a lookup opens only the snapshot files whose range contains a lookup key, however scattered the keys
are. The keys are also pushed down to the Parquet reader, which skips further pages.

Upsert tables use size-tiered compaction: the newest commits are merged and range-partitioned like a
snapshot. An older commit is included only once the newer ones add up to its size, so a row is
rewritten only as often as the table doubles, and small changes never rewrite a large snapshot.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length, row_number, struct, to_json

from starsift import settings
from starsift.operators.skew import broadcast_if_small
from starsift.sources import files
from starsift.sources.key_ranges import prune_files, compute_key_ranges
from starsift.sources.scratch import cached

_COMMIT_DIR_PATTERN = re.compile(r"commit=([0-9]+_[\w-]+)")
_SNAPSHOT_PREFIX = "snapshot-"

# Followed by a sequence number. A merged commit supersedes all earlier commits from that number on.
_MERGED_PREFIX = "merged-"

# Maximum number of keys pushed down as an IN list. Larger lookups use a min/max range filter.
_MAX_IN_LIST_KEYS = 1_000


class AppendTable:
    """An append-only table: the union of the latest snapshot and all commits after it."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def labels(self) -> list[str]:
        """Return the labels committed so far, oldest first."""
        return [
            _commit_label(commit)
            for commit in self._commits()
            if not _is_snapshot_or_merged(commit)
        ]

    def commit(self, df: DataFrame, label: str) -> bool:
        """Append ``df`` unless ``label`` is already committed. Return whether it was appended."""
        if not re.fullmatch(r"[\w-]+", label) or label.startswith(
            (_SNAPSHOT_PREFIX, _MERGED_PREFIX)
        ):
            raise ValueError(f"not a usable commit label: {label!r}")
        if label in self.labels():
            return False
        self._publish(df, label)
        return True

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._scan(_active_commits(self._commits())).drop("commit")

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows whose keys appear in ``keys_df``, using null-safe equality."""
        return self._look_up(_active_commits(self._commits()), keys_df).drop("commit")

    def n_live_commits(self) -> int:
        """Return the number of active commits that a read must scan."""
        return len(_active_commits(self._commits()))

    def compact(self, retained_df: DataFrame | None = None) -> None:
        """Commit a snapshot of the table, or of ``retained_df``, superseding all earlier commits.

        Superseded commits may then be expired, but doing so allows their labels to be reused.
        """
        snapshot_df = self.read() if retained_df is None else retained_df
        self._publish_ranges(snapshot_df, f"{_SNAPSHOT_PREFIX}{self._next_sequence()}")

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._scan(
            [c for c in self._commits() if _commit_label(c) == label]
        ).drop("commit")

    def _commits(self) -> list[str]:
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [match[1] for match in matches if match]

    def _publish(self, df: DataFrame, label: str) -> None:
        sorted_df = df.sortWithinPartitions(*self.keys) if self.keys else df
        files.publish(
            sorted_df, f"{self.path}/commit={self._next_sequence():09d}_{label}"
        )

    def _publish_ranges(self, df: DataFrame, label: str) -> None:
        self._publish(df.repartitionByRange(*self.keys) if self.keys else df, label)
        commit = self._commits()[-1]
        commit_df = self._scan([commit])
        if self.keys and len(files.first_input_files(commit_df, 2)) > 1:
            files.publish(
                compute_key_ranges(commit_df, self.keys[0]), self._ranges_path(commit)
            )

    def _next_sequence(self) -> int:
        return max(map(_commit_sequence, self._commits()), default=-1) + 1

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        commit_paths = [f"{self.path}/commit={commit}" for commit in commits]
        return self.spark.read.option("basePath", self.path).parquet(*commit_paths)

    def _ranges_path(self, commit: str) -> str:
        return f"{self.path}/_key_ranges/{commit}"

    def _look_up(self, commits: Sequence[str], keys_df: DataFrame) -> DataFrame:
        """Look up keys with file pruning. Commits without recorded key ranges are not pruned."""
        table_df = self._scan(commits)
        for commit in filter(_is_snapshot_or_merged, commits):
            if files.exists(self.spark, self._ranges_path(commit)):
                ranges_df = self.spark.read.parquet(self._ranges_path(commit))
                file_names = prune_files(ranges_df, keys_df.select(self.keys[0]))
                is_other_commit = ~col("_metadata.file_path").contains(
                    f"/commit={commit}/"
                )
                table_df = table_df.filter(
                    is_other_commit | col("_metadata.file_name").isin(file_names)
                )
        return _filter_by_keys(table_df, keys_df, self.keys)


class UpsertTable(AppendTable):
    """A table with one row per key, taken from the latest commit that contains the key."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_commits: int = 32
    ):
        super().__init__(spark, path, keys)
        self.max_commits = max_commits

    def commit(self, df: DataFrame, label: str) -> bool:
        """Upsert one row per key, and compact once more than ``max_commits`` commits are active.

        A backfill is compacted immediately; otherwise every lookup would open all of its files
        until the next compaction.
        """
        committed = super().commit(df, label)
        active = _active_commits(self._commits())
        sizes = [
            files.folder_size(self.spark, f"{self.path}/commit={commit}")
            for commit in active
        ]
        snapshot_size = sizes[0] if _is_snapshot(active[0]) else 0
        is_backfill = sum(sizes) - snapshot_size > max(
            snapshot_size, settings.BACKFILL_BYTES.of(self.spark)
        )
        start = (
            _find_compaction_start(sizes) if len(active) > self.max_commits else None
        )
        if is_backfill or start == 0:
            self.compact()
        elif start is not None:
            self._publish_ranges(
                self._latest(active[start:]),
                f"{_MERGED_PREFIX}{_commit_sequence(active[start])}",
            )
        return committed

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._latest(self._commits())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        return self._latest(self._commits(), keys_df)

    def read_before(
        self, label: str, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as of just before commit ``label``, or None if no commit precedes it.

        If ``label`` is not committed yet, the current state is read. ``matching`` restricts the
        result to its keys before row versions are deduplicated.
        """
        commits = self._commits()
        labels = [_commit_label(commit) for commit in commits]
        prior_commits = commits[: labels.index(label)] if label in labels else commits
        return self._latest(prior_commits, matching) if prior_commits else None

    def merge(
        self,
        updates_df: DataFrame,
        label: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Merge ``updates_df``, one row per key, with the matching stored rows and commit them.

        ``combine`` receives the union of both sets of rows and must return one row per key.
        """
        if not self._commits() or label in self.labels():
            return self.commit(updates_df, label)
        with cached(updates_df):
            existing_df = self.read_before(label, matching=updates_df)
            return self.commit(combine(existing_df.unionByName(updates_df)), label)

    def _latest(
        self, commits: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        commits = _active_commits(commits)
        versions_df = (
            self._scan(commits)
            if matching is None
            else self._look_up(commits, matching)
        )
        columns = versions_df.drop("commit").columns
        if len(commits) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("commit"))
            )
            versions_df = versions_df.withColumn("_age", version_rank).filter(
                col("_age") == 1
            )
        return versions_df.select(*columns)


def _filter_by_keys(
    table_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a table sorted by ``keys`` with ``keys_df``, using null-safe equality."""
    leading_key = col(keys[0])
    values = [
        row[0]
        for row in keys_df.select(leading_key)
        .dropna()
        .distinct()
        .take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(values) <= _MAX_IN_LIST_KEYS:
        pushdown_filter = leading_key.isin(values)
    else:
        pushdown_filter = leading_key.between(
            *keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
        )
    join_key = struct(*keys).alias("_key")
    lookup_df = broadcast_if_small(
        keys_df.select(join_key), 64 + octet_length(to_json("_key"))
    )
    candidates_df = table_df.filter(pushdown_filter | leading_key.isNull()).select(
        "*", join_key
    )
    return candidates_df.join(lookup_df, "_key", "left_semi").drop("_key")


def _commit_label(commit: str) -> str:
    return commit.split("_", 1)[1]


def _is_snapshot(commit: str) -> bool:
    return _commit_label(commit).startswith(_SNAPSHOT_PREFIX)


def _is_snapshot_or_merged(commit: str) -> bool:
    return _commit_label(commit).startswith((_SNAPSHOT_PREFIX, _MERGED_PREFIX))


def _commit_sequence(commit: str) -> int:
    return int(commit.split("_", 1)[0])


def _active_commits(commits: Sequence[str]) -> list[str]:
    """Return the commits not superseded by a later snapshot or merged commit."""
    active = []
    for commit in commits:
        if _is_snapshot_or_merged(commit):
            start_sequence = (
                0
                if _is_snapshot(commit)
                else int(_commit_label(commit).removeprefix(_MERGED_PREFIX))
            )
            active = [
                prior for prior in active if _commit_sequence(prior) < start_sequence
            ]
        active.append(commit)
    return active


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest commit no larger than all later commits combined.

    Falls back to the second-newest commit, so that at least two are merged.
    """
    candidates = (
        index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
    )
    return next(candidates, max(len(sizes) - 2, 0))
