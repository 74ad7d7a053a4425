"""Column expressions shared by the corpus operators. A *span* is a ``(start, end)`` struct.

Positions are zero-based and the end is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)


def coalesce_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("text_hash"))


def select_evaluated_once(**columns: Column) -> Column:
    """Select the named columns such that each is evaluated exactly once per row.

    Catalyst inlines a plain projection into downstream filters and into the loop of a downstream
    ``explode``, which makes work on a whole text quadratic. A generator prevents that inlining.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return transform(array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end positions."""
    return struct(start.alias("start"), end.alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps around and between possibly overlapping spans. Outer gaps may be empty."""
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(sort_array(spans["start"]), length)
    return F.filter(
        zip_with(starts, ends, span),
        lambda gap, index: (gap["start"] < gap["end"])
        | (index == 0)
        | (index == size(spans)),
    )


def between(ordered_gaps: Column) -> Column:
    """Return the maximal spans between the gaps; the inverse of :func:`complement_spans`."""
    n_spans = size(ordered_gaps) - 1
    starts = F.slice(ordered_gaps["end"], 1, n_spans)
    return zip_with(starts, F.slice(ordered_gaps["start"], 2, n_spans), span)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )
