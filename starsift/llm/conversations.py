"""Repair conversations so that user and assistant turns alternate after at most one system turn.

The input has one row per turn: ``conv_id``, the ``turn`` number, ``role`` and ``text``. Turns are
ordered by number, nulls first, then by role and text. A role is identified by its first letter. A
null role or text is treated as empty, a null ``conv_id`` is a valid id, and extra columns are
ignored. A turn's ``fault`` is the first of these that applies:

* ``blank``: it contains only ASCII whitespace;
* ``duplicate``: an earlier turn of the conversation has the same role and text;
* ``truncated``: it does not end in ``.``, ``!`` or ``?``, ignoring whitespace.

Blank and duplicate turns are deleted, and :mod:`starsift.llm.alignment` chooses the other edits.

Normal-sized conversations are shuffled once. Long ones get distributed row numbers and are split
into parts. Only a small summary of each part is then grouped by conversation, to choose the part's
entry and end states.
"""

import hashlib
import io
import math
import string
from collections import Counter, namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm import alignment
from starsift.llm.alignment import (
    EDIT_COSTS,
    DELETE,
    END,
    INSERT,
    KEEP,
    START,
    STATES,
    Aligner,
)
from starsift.llm.columns import coalesce_to_empty
from starsift.operators.batches import cluster_by_keys, build_schema
from starsift.operators.ranking import number_rows
from starsift.operators.skew import HotGroups, get_shuffle_partitions
from starsift.settings import IntSetting
from starsift.sources.scratch import materialize

# Maximum number of turns a task holds at a time. Longer conversations are split into parts.
PART_TURNS = IntSetting("spark.starsift.partTurns", 2_000)

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_BATCH_ROWS = 500

_EDITS_SCHEMA = (
    "step bigint, edit string, cost int, fault string, source_turn bigint, source_role string, "
    "turn bigint, role string, text string"
)
_CANDIDATES_SCHEMA = "part bigint, entry string, end string, cost bigint, rank int, n_steps int, n_turns int"
_SELECTED_PATHS_SCHEMA = (
    "part bigint, entry string, end string, first_step bigint, first_turn bigint"
)
_REPORT_SCHEMA = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


@dataclass(frozen=True)
class RepairPlan:
    """Edits for ``ordinary`` conversations (already sorted) and for ``long`` ones, if any."""

    ordinary: DataFrame
    long: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit ``step``: the ``edit``, its ``cost`` and the turn's ``fault``.

        ``source_turn`` and ``source_role`` are null for an insertion. The new zero-based ``turn``
        and ``role`` are null for a deletion. The ``text`` of an inserted turn is empty.
        """
        return self.ordinary if self.long is None else self.ordinary.union(self.long)

    def turns(self) -> DataFrame:
        """Return the repaired conversations: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return (
            self.edits()
            .where(col("edit") != DELETE)
            .select("conv_id", "turn", "role", "text")
        )

    def report(self) -> DataFrame:
        """Return each conversation's issue counts, repair ``cost`` and edit script (``audit``).

        Counts ``gaps`` (missing turn numbers), each fault, and ``illegal`` pairs of adjacent roles.
        ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. It must be computed
        sequentially, so each conversation's edits are streamed through a single task.
        """
        edits = self.ordinary
        if self.long is not None:
            edits = edits.union(cluster_by_keys(self.long, ["conv_id"], ["step"]))
        return _map_partition_rows(edits, _summarize_edits, _REPORT_SCHEMA)


def repair_conversations(turns: DataFrame) -> RepairPlan:
    """Eagerly count the turns of each conversation and plan its minimum-cost repair."""
    string_cols = (
        make_valid_utf8(coalesce_to_empty(name)).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id", col("turn").cast("bigint").alias("turn"), *string_cols
    )
    hot_groups = HotGroups.find(rows, ["conv_id"], PART_TURNS)
    ordinary_edits = _map_partition_rows(
        _as_single_part(hot_groups.outside(rows)), _generate_edits, _EDITS_SCHEMA
    )
    return RepairPlan(
        ordinary_edits,
        (
            _map_partition_rows(
                _parts(hot_groups.inside(rows)), _generate_edits, _EDITS_SCHEMA
            )
            if hot_groups
            else None
        ),
    )


def _fault(is_duplicate: Column) -> Column:
    trimmed = btrim("text", lit(string.whitespace))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    return (
        when(trimmed == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~is_complete, TRUNCATED)
    )


def _repartition_and_sort(
    rows: DataFrame, keys: list[str], *sort_cols: str
) -> DataFrame:
    """Like ``cluster_by_keys``, but with a fixed partition count, as AQE only considers bytes."""
    return rows.repartition(get_shuffle_partitions(rows), *keys).sortWithinPartitions(
        *keys, *sort_cols
    )


def _as_single_part(rows: DataFrame) -> DataFrame:
    """Treat each conversation as a single part, sorting its turns and adding their ``fault``."""
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    part_defaults = {
        "part": 0,
        "entry": START,
        "end": END,
        "first_step": 0,
        "first_turn": 0,
    }
    return (
        rows.repartition(get_shuffle_partitions(rows), "conv_id")
        .withColumn("copy", occurrence)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .withColumn("fault", _fault(col("copy") > 1))
        .withColumns({name: lit(value) for name, value in part_defaults.items()})
    )


def _parts(rows: DataFrame) -> DataFrame:
    """Like :func:`_as_single_part`, but split into bounded parts with entry and end states."""
    part_size = PART_TURNS.of(rows.sparkSession)
    numbered_df = number_rows(rows, ["conv_id"], ["turn", "role", "text"]).withColumns(
        {
            "part": expr(f"position div {part_size}"),
            "last": expr(f"(group_size - 1) div {part_size}"),
        }
    )
    by_content = numbered_df.groupBy("conv_id", "role", sha2("text", 256))
    first_occurrences = by_content.agg(
        F.min("position").alias("position"), lit(True).alias("is_first")
    )
    flagged_df = _left_join_lookup(
        numbered_df,
        first_occurrences.select("conv_id", "position", "is_first"),
        "position",
    )
    flagged_df = materialize(
        flagged_df.withColumn("fault", _fault(col("is_first").isNull()))
    )

    keys = ["conv_id", "part"]
    candidate_paths = _map_partition_rows(
        _repartition_and_sort(flagged_df.drop("text"), keys, "position"),
        _generate_candidate_paths,
        _CANDIDATES_SCHEMA,
    )
    selected_paths = _map_partition_rows(
        cluster_by_keys(candidate_paths, ["conv_id"], [desc("part")]),
        _select_best_paths,
        _SELECTED_PATHS_SCHEMA,
    )
    return _repartition_and_sort(
        _left_join_lookup(flagged_df, materialize(selected_paths), "part"),
        keys,
        "position",
    )


def _left_join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    join_condition = rows["conv_id"].eqNullSafe(col("their_id")) & (
        rows[key] == col("their_key")
    )
    renamed = lookup.withColumnsRenamed({"conv_id": "their_id", key: "their_key"})
    return rows.join(renamed, join_condition, "left").drop("their_id", "their_key")


def _map_partition_rows(
    rows: DataFrame, func: Callable[[Iterator], Iterator], fields: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields ``conv_id`` and ``fields``."""
    schema = StructType.fromDDL(build_schema(rows, ["conv_id"], fields))
    input_cols = rows.columns
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", input_cols)
        results = func(
            chain.from_iterable(map(row_type, *b.to_pydict().values()) for b in batches)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _is_retainable(row) -> bool:
    return row.fault not in (BLANK, DUPLICATE)


def _role_sequence(rows: Iterable) -> str:
    def encode_role(row) -> str:
        initial = row.role[0] if row.role.startswith(("s", "u", "a")) else "x"
        return initial.upper() if row.fault == TRUNCATED else initial

    return "".join(map(encode_role, filter(_is_retainable, rows)))


def _group_by_part(rows: Iterator) -> Iterator[list]:
    return (list(part) for _, part in groupby(rows, attrgetter("conv_id", "part")))


def _generate_candidate_paths(rows: Iterator) -> Iterator[tuple]:
    """Yield each part's best path per state pair, replacing the edit script with its ``rank``."""
    aligner = Aligner()
    for part in _group_by_part(rows):
        first_row, roles = part[0], _role_sequence(part)
        paths = aligner.paths(
            roles, STATES, [END] if first_row.part == first_row.last else STATES
        )
        sorted_scripts = sorted(path.audit for path in paths.values())
        for states, (cost, edit_script) in paths.items():
            sizes = len(edit_script) + len(part) - len(roles), len(
                edit_script
            ) - edit_script.count(DELETE)
            yield first_row.conv_id, first_row.part, *states, cost, sorted_scripts.index(
                edit_script
            ), *sizes


def _select_best_paths(options: Iterator) -> Iterator[tuple]:
    """Yield the candidates on each conversation's best path. Expects parts in descending order."""
    for conv_id, conv_candidates in groupby(options, attrgetter("conv_id")):
        remaining_cost, best_by_part = {END: 0}, []
        for part in _group_by_part(conv_candidates):
            scored = [
                (c.cost + remaining_cost.get(c.end, math.inf), c.rank, c) for c in part
            ]
            best_by_entry = {
                candidate.entry: (cost, candidate)
                for cost, _, candidate in sorted(scored)[::-1]
            }
            remaining_cost = {entry: cost for entry, (cost, _) in best_by_entry.items()}
            best_by_part.append(best_by_entry)
        state, step, turn = START, 0, 0
        for best_by_entry in reversed(best_by_part):
            _, candidate = best_by_entry[state]
            yield conv_id, candidate.part, state, candidate.end, step, turn
            state = candidate.end
            step = step + candidate.n_steps
            turn = turn + candidate.n_turns


def _generate_edits(rows: Iterator) -> Iterator[tuple]:
    aligner = Aligner()
    for part in _group_by_part(rows):
        first_row = part[0]
        (path,) = aligner.paths(
            _role_sequence(part), [first_row.entry], [first_row.end]
        ).values()
        state = first_row.entry
        turn = first_row.first_turn
        for step, (edit, row) in enumerate(
            _pair_edits_with_rows(path.audit, part), first_row.first_step
        ):
            source_fields, text = (
                ((row.fault, row.turn, row.role), row.text) if row else ([None] * 3, "")
            )
            if edit == DELETE:
                yield first_row.conv_id, step, edit, EDIT_COSTS[
                    edit
                ], *source_fields, None, None, text
                continue
            role = row.role if edit == KEEP else "assistant" if state == "u" else "user"
            cost = EDIT_COSTS[edit] + alignment.TRUNCATION_COST * (
                source_fields[0] == TRUNCATED
            )
            yield first_row.conv_id, step, edit, cost, *source_fields, turn, role, text
            state, turn = role[0], turn + 1


def _pair_edits_with_rows(edit_script: str, rows: list) -> Iterator[tuple]:
    """Yield each edit with its row, if any. Forced deletions precede insertions, since D < I."""
    edits = iter(edit_script)
    for row in rows:
        while (edit := next(edits) if _is_retainable(row) else DELETE) == INSERT:
            yield edit, None
        yield edit, row
    yield from ((edit, None) for edit in edits)


def _summarize_edits(edits: Iterator) -> Iterator[tuple]:
    for conv_id, conv_edits in groupby(edits, attrgetter("conv_id")):
        totals, edit_script, digest, prev_row = (
            Counter(),
            io.StringIO(),
            hashlib.sha256(),
            None,
        )
        for row in conv_edits:
            edit_script.write(row.edit)
            totals["cost"] += row.cost
            totals[row.fault] += 1
            if row.edit != DELETE:
                digest.update(
                    b"\n" * (row.turn > 0) + f"{row.role}:{row.text}".encode()
                )
            if row.edit == INSERT:
                continue
            if prev_row:
                role_pair = prev_row.source_role[:1] + row.source_role[:1]
                totals["illegal"] += role_pair not in _VALID_ROLE_PAIRS
            if prev_row and prev_row.source_turn is not None:
                totals["gaps"] += max(row.source_turn - prev_row.source_turn - 1, 0)
            prev_row = row
        counts = (
            min(totals[name], 2**63 - 1)
            for name in ("gaps", *FAULTS, "illegal", "cost")
        )
        yield conv_id, *counts, edit_script.getvalue(), digest.hexdigest()
