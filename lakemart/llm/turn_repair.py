"""Minimum-cost repair of chat role sequences, using dynamic programming over a finite automaton.

A valid conversation has an optional system message, then alternates user and assistant, ending with the assistant.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# A state is the role of the last message.
ROLES = (None, "system", "user", "assistant")
TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
ACCEPTING_STATE = ASSISTANT

# Minimum-cost matrix for a sequence of turns, indexed by start state and end state.
Costs = list[list[float]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type. ``assign`` is a cheaper relabel for turns with no known role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 2.5
    assign: float = 0.5


class Edit(NamedTuple):
    """The edit applied to a single turn."""

    cost: float
    # Roles of the empty messages inserted before the turn.
    inserted: tuple[int, ...] = ()
    merged: bool = False
    relabelled: bool = False


def find_filler_roles(state: int, role: int) -> tuple[int, ...] | None:
    """Return the shortest role sequence to insert between ``state`` and ``role``, or None if it is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_state)
            for next_state in TRANSITIONS[path[-1]]
            if next_state not in path
        ]
    return None


def find_closing_roles(state: int) -> tuple[int, ...]:
    """Return the roles of the empty messages needed to reach the accepting state."""
    return (
        ()
        if state == ACCEPTING_STATE
        else (*find_filler_roles(state, ACCEPTING_STATE), ACCEPTING_STATE)
    )


class Automaton:
    """Weighted automaton holding the minimum-cost edit for each input role, source state and destination state."""

    def __init__(self, edit_costs: EditCosts):
        self._prices = edit_costs
        self._edits = {
            role: [[self._edit(role, src, dst) for dst in STATES] for src in STATES]
            for role in ROLES
        }
        self._costs = {
            role: [[edit.cost for edit in row] for row in edits]
            for role, edits in self._edits.items()
        }

    def repair(
        self, roles: Sequence[str | None], start_state: int, end_state: int | None
    ) -> list[tuple[int, Edit]]:
        """Return each turn's final role and edit on the optimal path. ``end_state=None`` means a valid ending."""
        states = self.states(
            [self._costs[role] for role in roles], start_state, end_state
        )
        return [
            (dst, self._edits[role][src][dst])
            for role, src, dst in zip(roles, states, states[1:])
        ]

    def costs(self, roles: Sequence[str | None]) -> Costs:
        """Return the cost matrix of these turns, which suffices to combine them with the rest of the conversation."""
        return chained([self._costs[role] for role in roles])

    def states(
        self, steps: Sequence[Costs], start_state: int, end_state: int | None
    ) -> list[int]:
        """Return the minimum-cost state path (Viterbi), including both endpoints. Ties go to the earlier role."""
        totals, backpointers = [
            0.0 if state == start_state else math.inf for state in STATES
        ], []
        for step in steps:
            best_transitions = (
                min((totals[src] + step[src][dst], src) for src in STATES)
                for dst in STATES
            )
            totals, predecessors = zip(*best_transitions)
            backpointers.append(predecessors)
        if end_state is None:
            end_state = min(
                STATES,
                key=lambda state: totals[state]
                + self._prices.insert * len(find_closing_roles(state)),
            )
        path = [end_state]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return path[::-1]

    def _edit(self, role: str | None, src: int, dst: int) -> Edit:
        relabelled = role != ROLES[dst]
        edit_costs = self._prices
        relabel_cost = relabelled * (edit_costs.relabel if role else edit_costs.assign)
        candidates = [Edit(math.inf)]
        if src == dst != START:
            candidates.append(
                Edit(
                    relabel_cost + edit_costs.merge, merged=True, relabelled=relabelled
                )
            )
        if (inserted := find_filler_roles(src, dst)) is not None:
            candidates.append(
                Edit(
                    relabel_cost + edit_costs.insert * len(inserted),
                    inserted,
                    relabelled=relabelled,
                )
            )
        return min(candidates)


def chained(steps: Sequence[Costs]) -> Costs:
    """Compose consecutive cost matrices using min-plus matrix multiplication."""
    total = steps[0]
    for step in steps[1:]:
        total = [
            [min(row[via] + step[via][dst] for via in STATES) for dst in STATES]
            for row in total
        ]
    return total
