"""Compile multiple regular expressions into one minimal deterministic automaton (DFA) over bytes.

Thompson's construction combines the patterns into a nondeterministic automaton (NFA), subset
construction converts it to a DFA, and Moore's algorithm merges equivalent states.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np

from halfstar.llm.patterns import Alternation, Part, Repeat, parse

MAX_STATES = 60_000
LANE_BYTES = 256
WARMUP_BYTES = 32


@dataclass(frozen=True)
class Automaton:
    """A DFA in which state ``s`` moves to ``transitions[s, byte]``.

    ``accepts[s, i]`` is true if state ``s`` accepts pattern ``i``. The start state is 0.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The input is split into lanes that run in lockstep. Each lane speculates on its start state
        by reading the last bytes of the previous lane. Mispredictions are rare and are corrected
        byte by byte until the actual and speculative states converge.
        """
        lanes = (
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
        )
        table = self.transitions.ravel()
        predicted_starts = np.zeros(lanes.shape[1], table.dtype)
        for column in lanes[-WARMUP_BYTES:, :-1]:
            predicted_starts[1:] = table.take(predicted_starts[1:] * 256 + column)
        states_by_step = np.empty(lanes.shape, table.dtype)
        state = predicted_starts
        for step, column in enumerate(lanes):
            states_by_step[step] = state = table.take(state * 256 + column)

        states = states_by_step.T.flatten()[: len(data)]
        for lane in np.flatnonzero(predicted_starts[1:] != states_by_step[-1, :-1]) + 1:
            for position in range(lane * LANE_BYTES, len(data)):
                actual_state = self.transitions.item(
                    states.item(position - 1), data.item(position)
                )
                if actual_state == states.item(position):
                    break
                states[position] = actual_state
        return states

    def dead_ends(self) -> np.ndarray:
        """Return a boolean mask of the dead states, from which no match is possible."""
        is_self_loop = self.transitions == np.arange(len(self.transitions))[:, None]
        return is_self_loop.all(axis=1) & ~self.accepts.any(axis=1)


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile byte patterns into a DFA, anchored at the first byte read unless ``anywhere`` is set.

    With ``backwards``, the DFA reads a match from its last byte to its first. Anchors,
    lookarounds, backreferences and lazy quantifiers raise ``ValueError``.
    """
    nfa = _Graph(backwards)
    final_states = [nfa.add(parse(pattern), nfa.branch(0)) for pattern in patterns]
    if anywhere:
        nfa.moves[0].append((frozenset(range(256)), 0))

    byte_sets = {byte_set for edges in nfa.moves.values() for byte_set, _ in edges}
    membership = [
        [True, *(byte in byte_set for byte_set in byte_sets)] for byte in range(256)
    ]
    _, alphabet, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets, transitions = nfa.subsets(alphabet.tolist())
    accepts = np.array(
        [[state in subset for state in final_states] for subset in subsets], bool
    )
    transitions, accepts = _minimize(transitions, accepts)
    return Automaton(
        np.ascontiguousarray(transitions[:, byte_class], np.int32), accepts
    )


class _Graph:
    """An NFA with start state 0."""

    def __init__(self, backwards: bool):
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self._free_moves: dict[int, list[int]] = defaultdict(list)
        self._new_states = count(1)
        self._backwards = backwards

    def branch(self, *sources: int) -> int:
        """Create and return a state with an epsilon transition from each source."""
        target = next(self._new_states)
        for source in sources:
            self._free_moves[source].append(target)
        return target

    def add(self, node: Part, state: int) -> int:
        """Attach the NFA fragment for a pattern node to ``state`` and return its end state."""
        match node:
            case Alternation(options):
                return self.branch(
                    *(self._chain(nodes, self.branch(state)) for nodes in options)
                )
            case Repeat():
                return self._repeat(*node, state)
        self.moves[state].append((node, end := self.branch()))
        return end

    def subsets(
        self, alphabet: Sequence[int]
    ) -> tuple[list[frozenset[int]], np.ndarray]:
        """Run subset construction, returning the reachable state sets and the transition table."""
        closure = cache(self._closure)
        subsets = [closure(frozenset([0]))]
        subset_ids = {subsets[0]: 0}
        transitions = []
        for subset in subsets:
            edges = [edge for state in subset for edge in self.moves[state]]
            for byte in alphabet:
                successor = closure(
                    frozenset([dst for byte_set, dst in edges if byte in byte_set])
                )
                if successor not in subset_ids:
                    subset_ids[successor] = len(subsets)
                    subsets.append(successor)
                transitions.append(subset_ids[successor])
            if len(subsets) > MAX_STATES:
                raise ValueError(f"Over {MAX_STATES} states; use fewer counted repeats")
        return subsets, np.reshape(transitions, (len(subsets), -1))

    def _chain(self, nodes: list[Part], state: int) -> int:
        for node in reversed(nodes) if self._backwards else nodes:
            state = self.add(node, state)
        return state

    def _repeat(
        self, node: Part, min_count: int, max_count: int | None, state: int
    ) -> int:
        state = self._chain([node] * min_count, state)
        if max_count is None:
            loop = self.branch(state)
            self._free_moves[self.add(node, loop)].append(loop)
            return self.branch(loop)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(node, exit_states[-1]))
        return self.branch(*exit_states)

    def _closure(self, states: frozenset[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._free_moves[state]
        return frozenset(visited)


def _minimize(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize a DFA by merging equivalent states. The start state remains 0."""
    representative = np.zeros(len(transitions), np.int64)
    while True:
        signatures = np.column_stack([accepts, representative[transitions]])
        _, first, group = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if np.array_equal(first[group], representative):
            unique_states, new_ids = np.unique(representative, return_inverse=True)
            return new_ids[transitions[unique_states]], accepts[unique_states]
        representative = first[group]
