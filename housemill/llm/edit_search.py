"""Finds minimum-cost edits for a bounded conversation segment by depth-first branch and bound.

A *step* is a single row or a segment that has already been searched. Each step has a set of
*moves*: transitions between dialogue states, each with a cost and the edit codes that it appends
to the audit string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

# States track the latest turn of the repaired conversation. CLOSED follows its last row.
OPENING, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)

# Maps each state to the initial of the next expected role and the state after that turn.
_NEXT_TURN = {
    OPENING: ("u", ASKED),
    INSTRUCTED: ("u", ASKED),
    ASKED: ("a", ANSWERED),
    ANSWERED: ("u", ASKED),
}

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a ``truncated`` row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "An insertion must cost something, and no cost may be negative."
            )


class Move(NamedTuple):
    """A state transition. A step's audits are prefix-free, so extending them preserves order."""

    before: int
    after: int
    cost: int
    audit: str


def _insertion_moves(costs: EditCosts) -> Iterator[Move]:
    """Yield insertions of up to two empty turns from each state. A third would form a cycle."""
    for before in _NEXT_TURN:
        state = before
        for count in range(3):
            yield Move(before, state, count * costs.insert, "I" * count)
            state = _NEXT_TURN[state][1]


def _prune_moves(moves: Iterator[Move]) -> list[Move]:
    """Keep the lowest-cost move for each pair of states, breaking ties by audit string."""
    return list({move[:2]: move for move in sorted(moves, reverse=True)}.values())


def row_moves(role_initial: str, fault: str | None, costs: EditCosts) -> list[Move]:
    """Return the best moves that delete, keep or relabel a row after up to two insertions."""
    penalty = costs.truncated if fault == TRUNCATED else 0

    def generate_moves() -> Iterator[Move]:
        for before, state, cost, audit in _insertion_moves(costs):
            yield Move(before, state, cost + costs.delete, audit + "D")
            if fault in (BLANK, DUPLICATE):
                continue
            expected_initial, after = _NEXT_TURN[state]
            yield Move(before, after, cost + penalty + costs.rerole, audit + "R")
            if role_initial == expected_initial:
                yield Move(before, after, cost + penalty, audit + "K")
            if role_initial == "s" and state == OPENING:
                yield Move(before, INSTRUCTED, cost + penalty, audit + "K")

    return _prune_moves(generate_moves())


def closing_moves(costs: EditCosts) -> list[Move]:
    """Return the insertions after the last row that leave a conversation empty or answered."""
    valid_moves = (
        move for move in _insertion_moves(costs) if move.after in (OPENING, ANSWERED)
    )
    return _prune_moves(move._replace(after=CLOSED) for move in valid_moves)


def _suffix_bounds(steps: Sequence[Sequence[Move]], goal: int) -> list[list[float]]:
    """Return lower bounds on the remaining cost, indexed by step and whether an answer is pending.

    Each bound is the cost under a relaxed grammar that ignores the rest of the state.
    """
    bounds = [[math.inf, 0] if goal == ASKED else [0, math.inf]]
    for moves in reversed(steps):
        remaining, best = bounds[-1], [math.inf, math.inf]
        for before, after, cost, _ in moves:
            best[before == ASKED] = min(
                best[before == ASKED], cost + remaining[after == ASKED]
            )
        bounds.append(best)
    return bounds[::-1]


def _branch_and_bound(
    steps: Sequence[Sequence[Move]], bounds: list[list[float]], start: int, goal: int
) -> Move | None:
    """Return the lowest-cost path from ``start`` to ``goal``, if any, breaking ties by audit.

    A partial path is pruned if its bound cannot beat the incumbent, or if a path at least as good
    has already reached the same node. The incumbent is optimal once the stack is empty.
    """
    unreached = incumbent = (math.inf, ())
    best_seen: dict[tuple[int, int], tuple[int, tuple[str, ...]]] = {}
    stack = [(bounds[0][start == ASKED], (), 0, start)]
    while stack:
        bound, audit, cost, state = stack.pop()
        depth = len(audit)
        if (bound, audit) >= incumbent or (cost, audit) >= best_seen.get(
            (depth, state), unreached
        ):
            continue
        best_seen[depth, state] = cost, audit
        if depth < len(steps):
            remaining = bounds[depth + 1]
            branches = (
                (
                    cost + move_cost + remaining[after == ASKED],
                    (*audit, edits),
                    cost + move_cost,
                    after,
                )
                for before, after, move_cost, edits in steps[depth]
                if before == state
            )
            stack += sorted(branches, reverse=True)
        elif state == goal:
            incumbent = cost, audit
    cost, audit = incumbent
    return Move(start, goal, cost, "".join(audit)) if cost < math.inf else None


def best_moves(steps: Sequence[Sequence[Move]], opens: bool) -> list[Move]:
    """Combine consecutive steps into one, keeping the best path between each pair of states.

    If ``opens`` is true, the steps begin the conversation, so ``OPENING`` is the only start state.
    """
    starts = [OPENING] if opens else sorted({move.before for move in steps[0]})
    bounds = {
        goal: _suffix_bounds(steps, goal) for goal in {move.after for move in steps[-1]}
    }
    state_pairs = product(starts, sorted(bounds))
    results = (
        _branch_and_bound(steps, bounds[goal], start, goal)
        for start, goal in state_pairs
    )
    return [move for move in results if move]
