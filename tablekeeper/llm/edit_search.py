"""Find the minimum-cost edits that make a short role sequence valid, using iterative-deepening A* (Korf, 1985).

A conversation is valid if it is empty, or consists of an optional system turn followed by user/assistant pairs. The
grammar's states are ``START``, ``SYSTEM``, ``USER`` and ``ASSISTANT``, named after the most recent turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import accumulate
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, END = range(5)
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

_STATE_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, plus the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("no cost may be negative, and inserting may not be free")


class Edit(NamedTuple):
    """An edit (Delete, Insert, Keep or Rerole) identified by its ``initial``, with its cost and resulting ``state``."""

    initial: str
    cost: int
    state: int


class EditSearch:
    """Search for edits that make a sequence of turns follow the grammar and end in the ``goal`` state.

    Each turn is encoded as its role's initial and a fault code. The goal ``END`` matches any accepting state. It is the
    only goal that allows insertions after the last turn; otherwise those belong to the next segment.
    """

    def __init__(self, initials: str, faults: str, goal: int, costs: EditCosts):
        self._initials = initials
        self._faults = faults
        self._goal = goal
        self._costs = costs
        min_costs = {
            SOUND: 0,
            BLANK: costs.delete,
            DUPLICATE: costs.delete,
            TRUNCATED: min(costs.delete, costs.truncated),
        }
        self._unavoidable = list(
            accumulate((min_costs[fault] for fault in reversed(faults)), initial=0)
        )[::-1]
        # Transposition table: maps each node whose search failed to the minimum budget that could still succeed.
        self._failed: dict[tuple[int, int, int], float] = {}
        self.expanded = 0

    def cheapest(self, state: int = START) -> list[Edit] | None:
        """Return the minimum-cost edits from ``state``, breaking ties by initials, or None if there is no solution."""
        node = (0, state, 0)
        while (bound := self._estimate(node)) < math.inf:
            if (reversed_edits := self._descend(node, bound)) is not None:
                return reversed_edits[::-1]
        return None

    def _estimate(self, node: tuple[int, int, int]) -> float:
        """Return a lower bound on the cost from ``node`` to the goal (an admissible heuristic)."""
        position, state, _ = node
        if node in self._failed:
            return self._failed[node]
        if self._goal >= USER:
            return self._unavoidable[position]
        # Before the first user turn, everything except a single system turn must be deleted.
        deletions = len(self._faults) - position - (state < self._goal)
        return (
            self._costs.delete * deletions
            if state <= self._goal and deletions >= 0
            else math.inf
        )

    def _descend(self, node: tuple[int, int, int], budget: float) -> list[Edit] | None:
        position, state, insertions = node
        if position == len(self._faults) and state in (
            (START, ASSISTANT) if self._goal == END else (self._goal,)
        ):
            return []
        self.expanded += 1
        next_bound = math.inf
        for edit in self._edits(position, state, insertions):
            child = (
                (position, edit.state, insertions + 1)
                if edit.initial == "I"
                else (position + 1, edit.state, 0)
            )
            if edit.cost + self._estimate(child) <= budget:
                if (
                    reversed_edits := self._descend(child, budget - edit.cost)
                ) is not None:
                    reversed_edits.append(edit)
                    return reversed_edits
            next_bound = min(next_bound, edit.cost + self._estimate(child))
        self._failed[node] = next_bound
        return None

    def _edits(self, position: int, state: int, insertions: int) -> Iterator[Edit]:
        """Yield candidate edits ordered by initial. A third consecutive insertion is skipped, as it forms a cycle."""
        costs = self._costs
        fault = self._faults[position : position + 1]
        expected_state = ASSISTANT if state == USER else USER
        if fault:
            yield Edit("D", costs.delete, state)
        if insertions < 2 and (fault or self._goal == END):
            yield Edit("I", costs.insert, expected_state)
        if fault in (SOUND, TRUNCATED):
            penalty = costs.truncated * (fault == TRUNCATED)
            if (
                next_state := _STATE_TRANSITIONS.get((state, self._initials[position]))
            ) is not None:
                yield Edit("K", penalty, next_state)
            yield Edit("R", costs.rerole + penalty, expected_state)
