"""Reference implementation of conversation repair. A turn is a (number, role, text) tuple."""

import heapq
import re
from hashlib import sha256

_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def in_order(turns: list[tuple]) -> list[tuple]:
    """Sort the turns and append each turn's fault type, or ``None`` if it is valid."""
    labeled_turns, seen = [], set()
    for turn_number, role, text in sorted(
        turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])
    ):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults = {"blank": not non_whitespace, "duplicate": (role, text) in seen}
        faults |= {"truncated": non_whitespace[-1:] not in ".!?", None: True}
        labeled_turns.append(
            (turn_number, role, text, next(fault for fault in faults if faults[fault]))
        )
        seen.add((role, text))
    return labeled_turns


def find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, edit script and turns of the cheapest repair, using uniform-cost search."""
    turns = in_order(turns)
    heap = [(0, "", (), 0)]
    visited = set()
    while True:
        cost, edit_script, repaired_turns, index = heapq.heappop(heap)
        last_role = repaired_turns[-1][0][0] if repaired_turns else ""
        if index == len(turns) and last_role in ("", "a"):
            return cost, edit_script, repaired_turns
        if (index, last_role) in visited:
            continue
        visited.add((index, last_role))
        candidates = [(3, "I", role, "", index) for role in ("user", "assistant")]
        for _, original_role, text, fault in turns[index : index + 1]:
            heapq.heappush(
                heap, (cost + 4, f"{edit_script}D", repaired_turns, index + 1)
            )
            if fault not in ("blank", "duplicate"):
                penalty = 3 * (fault == "truncated")
                candidates += [(penalty, "K", original_role, text, index + 1)]
                candidates += [
                    (3 + penalty, "R", role, text, index + 1)
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, role, text, next_index in candidates:
            if role and role[0] in _ALLOWED_NEXT_ROLES[last_role]:
                heapq.heappush(
                    heap,
                    (
                        cost + edit_cost,
                        edit_script + edit,
                        (*repaired_turns, (role, text)),
                        next_index,
                    ),
                )


def report(turns: list[tuple]) -> tuple:
    """Return the counts of gaps, each fault and invalid role pairs, then cost, edit script and digest."""
    labeled_turns, (cost, edit_script, repaired_turns) = in_order(
        turns
    ), find_min_cost_repair(turns)
    turn_numbers = {turn[0] for turn in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        [turn[3] for turn in labeled_turns].count, ("blank", "duplicate", "truncated")
    )
    role_pairs = [
        first[1][:1] + second[1][:1]
        for first, second in zip(labeled_turns, labeled_turns[1:])
    ]
    digest = sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest()
    return (
        n_gaps,
        *fault_counts,
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        edit_script,
        digest,
    )
