"""Compile multiple regexes into one minimal deterministic finite automaton (DFA) over bytes.

Supports literals, character classes, groups, ``|`` and the quantifiers ``? * + {n} {n,} {n,m}``.
Patterns must be ASCII. A negated class or a dot matches a single UTF-8 byte.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# Safe delimiter between texts: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF

_LANE_BYTES = 500
_TOKEN_PATTERN = re.compile(
    r"\[(?:\\.|[^\]])+\]|\\x..|\\.|\{\d+,?\d*\}|\(\?:|.", re.DOTALL
)
_QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_UNSUPPORTED = re.compile(r"[$^?*+{].*|\\[1-9AbBZ]")


@dataclass(frozen=True)
class Automaton:
    """DFA with next state ``transitions[state, byte]``. Bit i of ``accepts`` marks pattern i."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into fixed-size lanes for a vectorised scan, each speculatively run from
        the start state. The beginning of each lane is then rescanned from the actual state until
        the two runs converge, which is immediate unless the lane starts inside a match.
        """
        n_lanes = -(-len(data) // _LANE_BYTES)
        data, size = np.pad(data, (0, n_lanes * _LANE_BYTES - len(data))), len(data)
        lane_states = np.empty((_LANE_BYTES, n_lanes), self.transitions.dtype)
        current = np.full(n_lanes, self.start)
        flat_table = self.transitions.ravel()
        for step, column in enumerate(data.reshape(n_lanes, _LANE_BYTES).T.copy()):
            current = lane_states[step] = flat_table.take(current * 256 + column)

        states = lane_states.T.ravel()
        state_buf = memoryview(states)
        text = memoryview(data)
        table = self._rows
        for i in range(_LANE_BYTES, size, _LANE_BYTES):
            while (
                i < size and (state := table[state_buf[i - 1]][text[i]]) != state_buf[i]
            ):
                state_buf[i] = state
                i += 1
        return states[:size]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        table = self._rows
        accepts = self.accepts
        state = self.start
        end = start
        dead_state = table[state][SEPARATOR]
        for i in range(start, len(data)):
            state = table[state][data[i]]
            if state == dead_state:
                break
            if accepts[state]:
                end = i + 1
        return end

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False, max_states: int = 50_000
) -> Automaton:
    """Compile up to 63 patterns into a DFA that matches any of them at the start of its input.

    With ``search_backwards``, the DFA reads the input in reverse and accepts wherever a match
    begins. A ``(?i)`` prefix makes a pattern case-insensitive for ASCII letters.
    """
    nfa = _GlushkovNfa(search_backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    first = reduce(or_, (fragment.first for fragment in fragments), 0)
    byte_classes = sorted(set(nfa.of_byte))

    # Subset construction. Each DFA state is (possible next NFA positions, matched patterns).
    states, rows = [(first, 0)], []
    state_ids = {states[0]: 0}
    for candidates, _ in states:
        row = []
        for matched in (candidates & byte_class for byte_class in byte_classes):
            follow_sets = (nfa.follow[position] for position in _iter_set_bits(matched))
            state = (
                reduce(or_, follow_sets, first if search_backwards else 0),
                sum(
                    1 << i
                    for i, fragment in enumerate(fragments)
                    if matched & fragment.last
                ),
            )
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            row.append(state_ids[state])
        rows.append(row)
        if len(states) > max_states:
            raise ValueError(
                f"the patterns need over {max_states} states; use fewer counted repeats"
            )

    table, accepts, start = _minimise(
        np.array(rows), np.array([state[1] for state in states])
    )
    columns = [byte_classes.index(byte_class) for byte_class in nfa.of_byte]
    return Automaton(np.ascontiguousarray(table[:, columns], np.int32), accepts, start)


def _minimise(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Minimise a DFA with Moore's algorithm, refining groups until their states are equivalent."""
    groups, n_groups = accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[table]])
        _, members, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        groups = groups.ravel()
        if len(members) == n_groups:
            return groups[table[members]], accepts[members], int(groups[0])
        n_groups = len(members)


class _Fragment(NamedTuple):
    """NFA fragment: whether it matches the empty string, and first and last position bitsets."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNfa:
    """Glushkov NFA with one position per literal or character class."""

    def __init__(self, backwards: bool):
        self.follow: list[int] = []
        self.of_byte = [0] * 256
        self._backwards = backwards
        self._pieces: list[str] = []
        self._flags = 0

    def add(self, pattern: str) -> _Fragment:
        self._flags = re.compile(pattern.encode("ascii")).flags
        self._pieces = [*_TOKEN_PATTERN.findall(pattern.removeprefix("(?i)")), ")"]
        return self._group(0)[0]

    def _group(self, index: int) -> tuple[_Fragment, int]:
        """Parse an alternation at token ``index``; return it and the index after its ``)``."""
        alternatives = [_Fragment()]
        while self._pieces[index] != ")":
            if self._pieces[index] == "|":
                alternatives.append(_Fragment())
                index += 1
            else:
                fragment, index = self._repeat(index)
                alternatives[-1] = self._chain(alternatives[-1], fragment)
        return (
            _Fragment(*(reduce(or_, values) for values in zip(*alternatives))),
            index + 1,
        )

    def _repeat(self, index: int) -> tuple[_Fragment, int]:
        fragment, next_index = self._atom(index)
        quantifier = _QUANTIFIERS.get(
            self._pieces[next_index], self._pieces[next_index]
        )
        if not (bounds := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", quantifier)):
            return fragment, next_index
        min_count = int(bounds[1])
        unbounded = bounds[2] and not bounds[3]
        n_copies = max(min_count, 1) if unbounded else int(bounds[3] or min_count)
        copies = [fragment, *(self._atom(index)[0] for _ in range(n_copies - 1))][
            :n_copies
        ]
        if unbounded:
            self._chain(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._chain, copies, _Fragment()), next_index + 1

    def _atom(self, index: int) -> tuple[_Fragment, int]:
        token = self._pieces[index]
        if token in ("(", "(?:"):
            return self._group(index + 1)
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(f"{token} can't be used here in a deterministic automaton")
        position_bit = 1 << len(self.follow)
        regex = re.compile(token.encode(), self._flags)
        self.follow.append(0)
        for matched_byte in regex.findall(bytes(range(SEPARATOR))):
            self.of_byte[matched_byte[0]] |= position_bit
        return _Fragment(False, position_bit, position_bit), index + 1

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        if self._backwards:
            head, tail = tail, head
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        return _Fragment(
            head.optional and tail.optional,
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
        )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
