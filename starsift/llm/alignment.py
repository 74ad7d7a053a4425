"""Minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``. Runs on executors.

``shape`` is a role sequence with one letter per turn: ``s``, ``u`` or ``a`` for its role, ``x`` for
any other, in upper case if the turn is truncated. The grammar has at most one string of each
length. The sequence is aligned to each with the Wagner-Fischer algorithm (1974), nearest length
first. The best cost so far prunes the other lengths and all cells outside a band (Ukkonen, 1985).
Ties go to the lexicographically smallest ``audit``, the edit script with one letter per edit.

This takes cubic time, so a long sequence is split into blocks. A block depends on the others only
through a *state*: the role of the preceding repaired turn, if any. Blocks are aligned for every
pair of states and then chained, which produces the same edit script.
"""

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}

# Additional cost of a truncated turn, unless it is deleted.
TRUNCATION_COST = 3

START, END = "", "$"
STATES = (START, "s", "u", "a")

# The role prefixes allowed after each state, before turns alternate between u and a.
_PREFIXES_BY_STATE = {START: ("", "s"), "s": ("",), "u": ("a",), "a": ("",)}

_BLOCK_TURNS = 24
_BLOCK_CACHE_SIZE = 1 << 16


class Path(NamedTuple):
    """An edit script and its cost. Paths sort from best to worst."""

    cost: int
    audit: str


class Aligner:
    """Aligns role sequences with an LRU cache, since most conversations share a few patterns."""

    def __init__(self, block_turns: int = _BLOCK_TURNS):
        self._block_turns = block_turns
        self._align = lru_cache(_BLOCK_CACHE_SIZE)(align)

    def paths(
        self,
        shape: str,
        entry_states: Sequence[str] = (START,),
        end_states: Sequence[str] = (END,),
    ) -> dict[tuple[str, str], Path]:
        """Return the best path from each entry state to each reachable end state."""
        block_size = self._block_turns
        blocks = [
            shape[i : i + block_size] for i in range(0, len(shape), block_size)
        ] or [""]
        paths = {(entry, entry): Path(0, "") for entry in entry_states}
        for block_number, block in enumerate(blocks, start=1):
            prefix_paths, paths = paths, {}
            for (entry, boundary_state), prefix in prefix_paths.items():
                for end in end_states if block_number == len(blocks) else STATES:
                    if suffix := self._align(block, boundary_state, end):
                        path = Path(
                            prefix.cost + suffix.cost, prefix.audit + suffix.audit
                        )
                        paths[entry, end] = min(path, paths.get((entry, end), path))
        return paths


def align(shape: str, entry: str = START, end: str = END) -> Path | None:
    """Return the best path between two states, if any. Only ``END`` allows trailing insertions."""
    # Costs are relative to a baseline in which every truncated turn is retained.
    penalties = [TRUNCATION_COST * letter.isupper() for letter in shape]
    delete_costs = [EDIT_COSTS[DELETE] - penalty for penalty in penalties]
    min_delete_costs = [0, *accumulate(sorted(delete_costs))]

    def lower_bound(length_diff: int, n_deleted: int = 0) -> int:
        n_deleted = max(n_deleted, -length_diff)
        return min_delete_costs[n_deleted] + EDIT_COSTS[INSERT] * (
            n_deleted + length_diff
        )

    best = Path(math.inf, "")
    for length_diff in sorted(range(-len(shape), len(shape) + 3), key=lower_bound):
        if lower_bound(length_diff) > best.cost:
            break
        for target in _target_role_sequences(entry, end, len(shape) + length_diff):
            max_deletes = max(
                n
                for n in range(len(shape) + 1)
                if lower_bound(length_diff, n) <= best.cost
            )
            band = range(-max_deletes, max_deletes + length_diff + 1)
            best = min(
                best,
                _align_banded(shape.lower(), delete_costs, target, band, end == END),
            )
    return (
        Path(best.cost + sum(penalties), best.audit) if best.cost < math.inf else None
    )


def _target_role_sequences(entry: str, end: str, length: int) -> list[str]:
    """Return the valid role sequences of ``length`` turns between two states (at most one)."""
    candidates = {
        (prefix + "ua" * length)[:length] for prefix in _PREFIXES_BY_STATE[entry]
    }
    last_roles = (START, "a") if end == END else (end,)
    return [
        candidate for candidate in candidates if (entry + candidate)[-1:] in last_roles
    ]


def _align_banded(
    roles: str, delete_costs: list[int], target: str, band: range, allow_append: bool
) -> Path:
    """Return the best alignment whose offset (target index minus role index) stays in ``band``.

    The DP table is filled backward, so the traceback runs from the start and can break each tie
    by taking the alphabetically first edit.
    """
    final_cell = (len(roles), len(target))
    unreachable = (math.inf,)
    table = {final_cell: (0, "", final_cell)}
    for i in range(len(roles), -1, -1):
        for j in range(min(i + band[-1], len(target)), max(i + band[0], 0) - 1, -1):
            moves = []
            if i < len(roles):
                moves.append((delete_costs[i], DELETE, (i + 1, j)))
            if j < len(target):
                if target[j] != "s" and (allow_append or i < len(roles)):
                    moves.append((EDIT_COSTS[INSERT], INSERT, (i, j + 1)))
                if roles[i : i + 1] == target[j]:
                    moves.append((EDIT_COSTS[KEEP], KEEP, (i + 1, j + 1)))
                elif i < len(roles) and target[j] != "s":
                    moves.append((EDIT_COSTS[REROLE], REROLE, (i + 1, j + 1)))
            if moves:
                table[i, j] = min(
                    (cost + table.get(cell, unreachable)[0], edit, cell)
                    for cost, edit, cell in moves
                )
    cost, edits, cell = table.get((0, 0), unreachable)[0], [], (0, 0)
    while cost < math.inf and cell != final_cell:
        _, edit, cell = table[cell]
        edits.append(edit)
    return Path(cost, "".join(edits))
