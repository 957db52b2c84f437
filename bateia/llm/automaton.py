"""Compile byte regular expressions to minimal DFAs, stored as transition tables.

Patterns are parsed by Python's regex parser and may use literals, character classes, groups, alternation,
greedy quantifiers and the flags `i` and `s`. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

from bateia.llm.batches import END_MARK

MAX_STATES = 20_000

_LANE_BYTES = 256
_ANY_BYTE = frozenset(range(256)) - {END_MARK}
_CATEGORIES = {
    members[0][1]: frozenset(b"".join(re.findall(escape.encode(), bytes(_ANY_BYTE))))
    for escape, (op, members) in syntax.CATEGORIES.items()
    if op is syntax.IN
}


class Automaton(NamedTuple):
    """A DFA starting in state 0. `moves[state, byte]` is the next state; bit i of `accepts[state]` marks pattern i."""

    moves: np.ndarray
    accepts: np.ndarray

    def trace(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state. A lane
        whose actual entry state differs is then rerun until it converges with the previous run.
        """
        padded = np.concatenate(
            [data, np.full(-len(data) % _LANE_BYTES, END_MARK, np.uint8)]
        )
        columns = padded.reshape(-1, _LANE_BYTES).T.copy()
        states = np.empty(columns.shape, np.uint16)
        transitions = self.moves.ravel()
        entry_states = np.zeros(columns.shape[1], np.int32)
        state = entry_states
        for step, column in enumerate(columns):
            states[step] = state = transitions.take((state << 8) + column)
        while len(lanes := np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1):
            entry_states[lanes] = state = states[-1, lanes - 1]
            for step, column in enumerate(columns):
                state = self.moves[state, column[lanes]]
                differs = state != states[step, lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]


class Scanner:
    """A multi-pattern matcher that finds match ends in one forward pass, then scans backward for their starts."""

    def __init__(self, patterns: Sequence[bytes]):
        self._forward = compile_patterns(patterns)
        if self._forward.accepts[0]:
            raise ValueError("a pattern matches the empty text")
        self._backward = [
            compile_patterns([pattern], backward=True) for pattern in patterns
        ]

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, pattern index, end) for each pattern's leftmost-longest, non-overlapping matches."""
        states = self._forward.trace(data)
        hits = np.flatnonzero((self._forward.accepts != 0).take(states))
        accept_masks = self._forward.accepts[states[hits]]
        for index, reverse_dfa in enumerate(self._backward):
            end_by_start = _find_longest_matches(
                reverse_dfa, data, hits[accept_masks >> index & 1 == 1] + 1
            )
            prev_end = 0
            for start, end in sorted(end_by_start.items()):
                if start >= prev_end:
                    yield start, index, end
                    prev_end = end


def compile_patterns(patterns: Sequence[bytes], backward: bool = False) -> Automaton:
    """Compile a DFA that accepts wherever a match ends or, with `backward`, a reverse DFA anchored at the match end."""
    nfa = _NFA(backward)
    final_states = []
    for tree in map(syntax.parse, patterns):
        final_states.append(nfa.link(nfa.extend(0, tree, tree.state.flags)))
    return _minimize_dfa(*_determinize(nfa, final_states, restart=not backward))


class _NFA:
    """An incrementally built nondeterministic finite automaton with start state 0."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.free_moves: list[list[int]] = [[]]
        self.byte_moves: list[list[tuple[frozenset, int]]] = [[]]

    def link(self, *sources: int) -> int:
        """Add and return a new state with an epsilon transition from each source."""
        for source in sources:
            self.free_moves[source].append(len(self.free_moves))
        self.free_moves.append([])
        self.byte_moves.append([])
        return len(self.free_moves) - 1

    def extend(self, state: int, nodes: Iterable, flags: int) -> int:
        """Add the transitions that match the parsed `nodes` from `state`, and return the end state."""
        for op, value in reversed(list(nodes)) if self.backward else nodes:
            if op is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                state = self.extend(state, subpattern, flags & ~del_flags | add_flags)
            elif op is syntax.BRANCH:
                state = self.link(
                    *[self.extend(state, branch, flags) for branch in value[1]]
                )
            elif op is syntax.MAX_REPEAT:
                state = self._repeat(state, *value, flags)
            else:
                source, state = state, self.link()
                self.byte_moves[source].append(
                    (_resolve_byte_set(op, value, flags) & _ANY_BYTE, state)
                )
        return state

    def closure(self, states: Iterable[int]) -> frozenset:
        """Return the epsilon closure of `states`."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return frozenset(visited)

    def _repeat(
        self,
        state: int,
        min_count: int,
        max_count: int,
        subpattern: Iterable,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.extend(state, subpattern, flags)
        if max_count is syntax.MAXREPEAT:
            loop_state = self.link(state)
            self.free_moves[self.extend(loop_state, subpattern, flags)].append(
                loop_state
            )
            return self.link(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.extend(exit_states[-1], subpattern, flags))
        return self.link(*exit_states)


def _resolve_byte_set(op: int, value: object, flags: int) -> frozenset:
    if op is syntax.ANY:
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - {ord("\n")}
    if op is syntax.CATEGORY:
        return _CATEGORIES[value]
    if op is syntax.NOT_LITERAL:
        return _ANY_BYTE - _resolve_byte_set(syntax.LITERAL, value, flags)
    if op is syntax.IN:
        members = frozenset().union(
            *(
                _resolve_byte_set(*node, flags)
                for node in value
                if node[0] is not syntax.NEGATE
            )
        )
        return _ANY_BYTE - members if value[0][0] is syntax.NEGATE else members
    if op in (syntax.LITERAL, syntax.RANGE):
        literals = bytes(
            [value] if op is syntax.LITERAL else range(value[0], value[1] + 1)
        )
        return frozenset(
            literals + literals.swapcase() if flags & re.IGNORECASE else literals
        )
    raise ValueError(f"patterns cannot use {str(op).lower()}")


def _determinize(
    nfa: _NFA, final_states: list[int], restart: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    labels = list(
        {label for edges in nfa.byte_moves for label, _ in edges} | {_ANY_BYTE}
    )
    membership = [[byte in label for label in labels] for byte in range(256)]
    _, representatives, byte_to_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([0])]
    restart_states = subsets[0] if restart else frozenset()
    successors = [
        [
            nfa.closure(target for label, target in edges if byte in label)
            for byte in representatives.tolist()
        ]
        for edges in nfa.byte_moves
    ]
    subset_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        for targets in zip(
            [()] * len(representatives), *(successors[state] for state in subset)
        ):
            next_subset = restart_states.union(*targets)
            transitions.append(subset_ids.setdefault(next_subset, len(subsets)))
            if len(subset_ids) > len(subsets):
                subsets.append(next_subset)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; replace long counted repeats by +"
            )
    accepts = [
        sum(1 << index for index, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    return (
        np.reshape(transitions, (len(subsets), -1)),
        np.array(accepts, object),
        byte_to_class,
    )


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray, byte_to_class: np.ndarray
) -> Automaton:
    """Minimize the DFA with Moore's algorithm, refining blocks until each contains only equivalent states."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    num_blocks = 0
    while num_blocks <= blocks.max():
        num_blocks = blocks.max() + 1
        blocks = np.unique(
            np.column_stack([blocks, blocks[transitions]]), axis=0, return_inverse=True
        )[1].ravel()
    representatives = np.sort(np.unique(blocks, return_index=True)[1])
    block_to_state = np.argsort(blocks[representatives])
    table = block_to_state[blocks[transitions[representatives]]][
        :, byte_to_class.ravel()
    ]
    return Automaton(np.ascontiguousarray(table, np.int32), accepts[representatives])


def _find_longest_matches(
    reverse_dfa: Automaton, data: np.ndarray, ends: np.ndarray
) -> dict[int, int]:
    """Map each match start to its furthest end. Scans stop at a visited (position, state) to keep runtime linear."""
    transitions = reverse_dfa.moves.data
    buffer = data.data
    dead_state = int(reverse_dfa.moves[0, END_MARK])
    accepts = reverse_dfa.accepts.tolist()
    end_by_start = {}
    visited = {}
    for end in ends[::-1].tolist():
        state = 0
        for position in range(end - 1, -1, -1):
            state = transitions[state, buffer[position]]
            visited_mask = visited.get(position, 0)
            if state == dead_state or visited_mask >> state & 1:
                break
            visited[position] = visited_mask | 1 << state
            if accepts[state]:
                end_by_start.setdefault(position, end)
    return end_by_start
