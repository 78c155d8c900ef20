"""Minimum-cost conversation repair as a lightest derivation problem (Knuth, 1977).

An item states that the steps from ``start`` to ``end`` can be edited to move the conversation from
one state to another. Single-step transitions are the axioms, and the hypergraph is defined by one
inference rule with two antecedents::

    [0, i, p, q]: (c, x)    [i, i + 1, q, r]: (d, y)
    ------------------------------------------------
            [0, i + 1, p, r]: (c + d, xy)

Weights are ordered by cost, then by descending start position, then by audit string. The weight of
the conclusion is therefore at least that of either antecedent. It is also monotone in both, because
no audit string is a prefix of another over the same steps. This makes the rule a superior function,
so an item's weight is final the first time it is popped from the agenda.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Conversation states, named after the last message's role. END is the accepting state.
START, SYSTEM, USER, ASSISTANT, END = range(5)
# Maps each state to (expected role, next state). A system message is only valid in first position.
EXPECTED_NEXT_ROLE = {
    START: ("user", USER),
    SYSTEM: ("user", USER),
    USER: ("assistant", ASSISTANT),
    ASSISTANT: ("user", USER),
}
DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a row is free, but retaining a ``truncated`` row adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """A sequence of edits that moves from state ``entry`` to state ``exit``."""

    entry: int
    exit: int
    cost: int
    audit: str


def get_row_transitions(
    role_initial: str, defect: str, costs: EditCosts
) -> Iterator[Transition]:
    """Yield the candidate edits for a row, with and without a message inserted before it.

    Two consecutive insertions are never considered, as they leave the expected role unchanged.
    """
    penalty = costs.truncated if defect == TRUNCATED else 0
    for entry_state, (_, state_after_insert) in EXPECTED_NEXT_ROLE.items():
        for state, cost, audit in (
            (entry_state, 0, ""),
            (state_after_insert, costs.insert, INSERT),
        ):
            yield Transition(entry_state, state, cost + costs.delete, audit + DELETE)
            if defect in (BLANK, DUPLICATE):
                continue
            role, next_state = EXPECTED_NEXT_ROLE[state]
            if role_initial == role[0]:
                yield Transition(entry_state, next_state, cost + penalty, audit + KEEP)
            else:
                yield Transition(
                    entry_state,
                    next_state,
                    cost + penalty + costs.rerole,
                    audit + REROLE,
                )
            if state == START and role_initial == "s":
                yield Transition(entry_state, SYSTEM, penalty, KEEP)


def get_end_transitions(costs: EditCosts) -> list[Transition]:
    """Return the transitions to END, which insert any messages missing from the last exchange."""
    missing_counts = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    return [
        Transition(state, END, n * costs.insert, n * INSERT)
        for state, n in missing_counts.items()
    ]


def iter_derivations(
    steps: Sequence[Sequence[Transition]], entry_state: int | None = None
) -> Iterator[list[Transition]]:
    """Yield the minimum-cost derivation for each pair of states, as one transition per step.

    Derivations are yielded in ascending weight order, and the agenda is processed lazily. If
    ``entry_state`` is given, only derivations that start in that state are yielded.
    """
    agenda = [
        (
            transition.cost,
            -start,
            transition.audit,
            start + 1,
            transition.entry,
            transition.exit,
            (None, transition),
        )
        for start, transitions in enumerate(steps)
        for transition in transitions
        if start or entry_state in (None, transition.entry)
    ]
    heapq.heapify(agenda)
    finalized = set()
    # Finalized left and right antecedents, indexed by the (position, state) where they join.
    left_antecedents = defaultdict(list)
    right_antecedents = defaultdict(list)

    while agenda:
        cost, negated_start, audit, end, from_state, to_state, backpointer = (
            heapq.heappop(agenda)
        )
        if (item := (-negated_start, end, from_state, to_state)) in finalized:
            continue
        finalized.add(item)
        if start := -negated_start:
            right_antecedents[start, from_state].append(backpointer[1])
            edges = [
                (prefix, backpointer[1], end)
                for prefix in left_antecedents[start, from_state]
            ]
        else:
            left_antecedents[end, to_state].append(
                prefix := (cost, audit, from_state, backpointer)
            )
            edges = [
                (prefix, transition, end + 1)
                for transition in right_antecedents[end, to_state]
            ]
            if end == len(steps):
                yield _backtrack_transitions(backpointer)
        for (cost, audit, from_state, backpointer), transition, end in edges:
            weight = (cost + transition.cost, 0, audit + transition.audit)
            heapq.heappush(
                agenda,
                (*weight, end, from_state, transition.exit, (backpointer, transition)),
            )


def find_min_cost_derivation(
    steps: Sequence[Sequence[Transition]], entry_state: int, exit_state: int
) -> list[Transition]:
    """Return the minimum-cost derivation over all steps from ``entry_state`` to ``exit_state``."""
    return next(
        path
        for path in iter_derivations(steps, entry_state)
        if path[-1].exit == exit_state
    )


def collapse_steps(steps: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Collapse steps into minimum-cost transitions, encoding each audit's sort rank as one letter."""
    paths = sorted(
        iter_derivations(steps),
        key=lambda path: "".join(transition.audit for transition in path),
    )
    return [
        Transition(
            path[0].entry,
            path[-1].exit,
            sum(transition.cost for transition in path),
            chr(ord("A") + rank),
        )
        for rank, path in enumerate(paths)
    ]


def messages(
    transitions: Sequence[Transition],
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired message's row index (None if inserted) and new role (None if unchanged)."""
    for row_index, transition in enumerate(transitions):
        state = transition.entry
        for edit in transition.audit.rstrip(DELETE):
            role, state = EXPECTED_NEXT_ROLE[state]
            yield None if edit == INSERT else row_index, None if edit == KEEP else role


def _backtrack_transitions(backpointer: tuple | None) -> list[Transition]:
    transitions = []
    while backpointer:
        backpointer, transition = backpointer
        transitions.append(transition)
    return transitions[::-1]
