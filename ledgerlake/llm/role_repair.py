"""Minimum-cost repair of conversation roles: an optional system turn, then alternating user and assistant turns.

Each automaton state is the role of the previous turn. A turn can be relabelled, merged into the previous turn, or
preceded by inserted empty turns. The Viterbi algorithm finds the minimum-cost path that ends with the assistant.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = (None, "system", "user", "assistant")
# Map role names from other chat formats to the three canonical roles.
ROLE_ALIASES = {
    **dict.fromkeys(["system", "developer"], SYSTEM),
    **dict.fromkeys(["user", "human", "prompter"], USER),
    **dict.fromkeys(["assistant", "bot", "gpt", "model"], ASSISTANT),
}
_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit operation. ``label`` applies when assigning a role to a turn with a missing or unknown one."""

    merge: float = 4
    insert: float = 6
    relabel: float = 9
    label: float = 1


class RepairStep(NamedTuple):
    """Repair for one turn: empty turns ``inserted`` before it, its ``role``, and whether it joins the previous turn."""

    cost: float
    inserted: tuple[int, ...]
    role: int
    is_merged: bool


def find_min_cost_steps(
    claimed: Sequence[int | None],
    costs: RepairCosts,
    start_state: int,
    end_state: int | None,
) -> list[RepairStep]:
    """Return one step per turn from ``start_state`` to ``end_state``, or to the lowest-cost final state if None."""
    path_costs, backpointers = _forward_over_turns(claimed, costs, start_state)
    state = _best_final_state(path_costs, costs) if end_state is None else end_state
    steps = []
    for role, predecessors in zip(reversed(claimed), reversed(backpointers)):
        steps.append(_best_step(predecessors[state], role, state, costs))
        state = predecessors[state]
    return steps[::-1]


def compute_transition_costs(
    claimed: Sequence[int | None], costs: RepairCosts
) -> list[list[float]]:
    """Return the minimum cost of repairing these turns for every pair of start and end states."""
    return [
        _forward_over_turns(claimed, costs, start_state)[0] for start_state in STATES
    ]


def find_boundary_states(
    chunk_costs: Sequence[Sequence[Sequence[float]]], costs: RepairCosts
) -> list[int]:
    """Return the optimal states before, between and after chunks, given their ``compute_transition_costs`` matrices."""
    path_costs, backpointers = _viterbi_forward(chunk_costs, START)
    states = [_best_final_state(path_costs, costs)]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]


def get_closing_turns(state: int) -> tuple[int, ...]:
    """Return the roles of the empty turns needed to complete a conversation from ``state``."""
    return (
        ()
        if state == ASSISTANT
        else (*_find_turns_to_insert(state, ASSISTANT), ASSISTANT)
    )


def _forward_over_turns(
    claimed: Sequence[int | None], costs: RepairCosts, start_state: int
) -> tuple[list[float], list[tuple]]:
    return _viterbi_forward(
        [_step_cost_matrix(role, costs) for role in claimed], start_state
    )


def _viterbi_forward(
    matrices: Sequence[Sequence[Sequence[float]]], start_state: int
) -> tuple[list[float], list[tuple]]:
    """Return the minimum cost of reaching each state, and the backpointers for each transition matrix."""
    path_costs, backpointers = [
        0.0 if state == start_state else math.inf for state in STATES
    ], []
    for matrix in matrices:
        path_costs, predecessors = zip(
            *(
                min((path_costs[src] + matrix[src][dst], src) for src in STATES)
                for dst in STATES
            )
        )
        backpointers.append(predecessors)
    return list(path_costs), backpointers


def _best_final_state(path_costs: Sequence[float], costs: RepairCosts) -> int:
    return min(
        STATES,
        key=lambda state: path_costs[state]
        + costs.insert * len(get_closing_turns(state)),
    )


@cache
def _step_cost_matrix(claimed: int | None, costs: RepairCosts) -> list[list[float]]:
    return [
        [_best_step(state, claimed, role, costs).cost for role in STATES]
        for state in STATES
    ]


@cache
def _best_step(
    state: int, claimed: int | None, role: int, costs: RepairCosts
) -> RepairStep:
    label_cost = (
        0 if role == claimed else costs.label if claimed is None else costs.relabel
    )
    candidates = [RepairStep(math.inf, (), role, False)]
    if role == state != START:
        candidates.append(RepairStep(label_cost + costs.merge, (), role, True))
    if (inserted := _find_turns_to_insert(state, role)) is not None:
        candidates.append(
            RepairStep(label_cost + costs.insert * len(inserted), inserted, role, False)
        )
    return min(candidates)


def _find_turns_to_insert(state: int, role: int) -> tuple[int, ...] | None:
    """Return the fewest turns to insert so that ``role`` can follow ``state``, or None if it is unreachable."""
    if role in _ALLOWED_TRANSITIONS[state]:
        return ()
    return next(
        (
            (via_role,)
            for via_role in _ALLOWED_TRANSITIONS[state]
            if role in _ALLOWED_TRANSITIONS[via_role]
        ),
        None,
    )
