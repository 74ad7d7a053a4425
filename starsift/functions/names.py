"""Helpers for column names that come from the data and may contain arbitrary characters."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it is unique. Case-insensitive, like Spark."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def normalize_header_names(names: Sequence[str]) -> list[str]:
    """Convert header fields to unique, non-empty column names, as Spark's CSV reader does.

    An empty name becomes ``_c`` plus its zero-based position. Duplicate names are suffixed with
    their position.
    """
    counts = Counter(name.lower() for name in names)
    normalized = []
    for position, name in enumerate(names):
        if not name or counts[name.lower()] > 1:
            name = make_unique_name(f"{name or '_c'}{position}", [*names, *normalized])
        normalized.append(name)
    return normalized
