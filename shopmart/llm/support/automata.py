"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# Safe as a text delimiter: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF
MAX_PATTERNS = 64
MAX_STATES = 2**16
LANE_BYTES = 256

_CATEGORY_ESCAPES = {
    members[0][1]: escape.encode()
    for escape, (opcode, members) in syntax.CATEGORIES.items()
    if opcode is syntax.IN
}
_ALL_BYTES = frozenset(range(SEPARATOR))


@dataclass(frozen=True)
class Automaton:
    """An array-backed DFA with start state 0.

    `classes` maps each byte to a column of `transitions`. `accepts` holds, for each state, a
    bitmask of the patterns it accepts.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def longest_match(self, data: np.ndarray, start: int, stop: int) -> int:
        """Return the end offset of the longest match at `start`, or `start` if there is none."""
        state, end = 0, start
        for position in range(start, stop):
            next_state = self.transitions[state, self.classes[data[position]]]
            if self.accepts[next_state]:
                end = position + 1
            elif next_state == state and (self.transitions[state] == state).all():
                break
            state = next_state
        return end

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorised lanes that all start speculatively in state 0. A lane
        with the wrong start state is rerun until it converges with its previous run, which usually
        happens immediately.
        """
        padded = np.pad(self.classes[data], (0, -len(data) % LANE_BYTES))
        symbols = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        num_classes = self.transitions.shape[1]
        table = self.transitions.ravel()
        states = np.empty(symbols.shape, np.int32)
        state = start_states = np.zeros(symbols.shape[1], np.int32)
        for step, row in enumerate(symbols):
            states[step] = state = table.take(state * num_classes + row)

        while len(lanes := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1):
            start_states[lanes] = state = states[-1, lanes - 1]
            for step, row in enumerate(symbols):
                state = table.take(state * num_classes + row[lanes])
                diverged = state != states[step, lanes]
                lanes, state = lanes[diverged], state[diverged]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _byte_set(opcode, value, ignore_case: bool) -> frozenset[int]:
    """Return the bytes matched by a single-character element of a parsed pattern."""
    match opcode:
        case syntax.LITERAL:
            return _byte_set(syntax.RANGE, (value, value), ignore_case)
        case syntax.RANGE:
            members = bytes(range(value[0], value[1] + 1))
            return _ALL_BYTES & set(
                members + members.swapcase() if ignore_case else members
            )
        case syntax.NOT_LITERAL:
            return _ALL_BYTES - _byte_set(syntax.LITERAL, value, ignore_case)
        case syntax.ANY:
            return _ALL_BYTES - {ord("\n")}
        case syntax.CATEGORY:
            return frozenset(
                b"".join(re.findall(_CATEGORY_ESCAPES[value], bytes(_ALL_BYTES)))
            )
        case syntax.IN if value[0][0] is syntax.NEGATE:
            return _ALL_BYTES - _byte_set(syntax.IN, value[1:], ignore_case)
        case syntax.IN:
            return reduce(or_, (_byte_set(*member, ignore_case) for member in value))
    raise ValueError(f"a finite automaton cannot express {opcode}")


class _Fragment(NamedTuple):
    """An NFA fragment: whether it can match empty, and bitmasks of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


@dataclass
class _GlushkovNfa:
    """A Glushkov NFA with one state per byte set. State 0 is the start state."""

    backwards: bool
    byte_sets: list[frozenset[int]] = field(default_factory=lambda: [frozenset()])
    followers: list[int] = field(default_factory=lambda: [0])

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern and return the bitmask of its accepting positions."""
        parsed = syntax.parse(pattern.encode())
        fragment = self._sequence(parsed, _ignores_case(parsed.state.flags))
        self._link(1, fragment.first)
        return fragment.last

    def _link(self, sources: int, targets: int) -> None:
        for source in _iter_set_bits(sources):
            self.followers[source] |= targets

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        self._link(head.last, tail.first)
        return _Fragment(
            head.optional and tail.optional,
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
        )

    def _sequence(self, elements, ignore_case: bool) -> _Fragment:
        fragments = [
            self._element(opcode, value, ignore_case) for opcode, value in elements
        ]
        return reduce(
            self._then, fragments[::-1] if self.backwards else fragments, _Fragment()
        )

    def _element(self, opcode, value, ignore_case: bool) -> _Fragment:
        match opcode:
            case syntax.SUBPATTERN:
                _, added, removed, inner = value
                return self._sequence(
                    inner, (ignore_case or _ignores_case(added)) and not removed
                )
            case syntax.BRANCH:
                branches = [self._sequence(branch, ignore_case) for branch in value[1]]
                return _Fragment(
                    *(reduce(or_, values) for values in zip(*branches, strict=True))
                )
            case syntax.MAX_REPEAT:
                min_count, max_count, inner = value
                unbounded = max_count is syntax.MAXREPEAT
                count = max(min_count, 1) if unbounded else max_count
                copies = [self._sequence(inner, ignore_case) for _ in range(count)]
                if unbounded:
                    self._link(copies[-1].last, copies[-1].first)
                copies[min_count:] = [
                    copy._replace(optional=True) for copy in copies[min_count:]
                ]
                return reduce(self._then, copies, _Fragment())
        position_mask = 1 << len(self.byte_sets)
        self.byte_sets.append(_byte_set(opcode, value, ignore_case))
        self.followers.append(0)
        return _Fragment(False, position_mask, position_mask)


def _ignores_case(flags: int) -> bool:
    if flags & ~re.IGNORECASE.value:
        raise ValueError("the only flag that patterns may set is (?i)")
    return bool(flags)


def _subset_construction(
    nfa: _GlushkovNfa, accept_masks: list[int], anywhere: bool
) -> Automaton:
    byte_masks = [
        sum(1 << i for i, members in enumerate(nfa.byte_sets) if byte in members)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(or_, (nfa.followers[i] for i in _iter_set_bits(subset)), 0)
        targets = [reachable & mask | int(anywhere) for mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"over {MAX_STATES} states are needed; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, mask in enumerate(accept_masks) if s & mask) for s in subsets
    ]
    return Automaton(
        np.array([class_masks.index(mask) for mask in byte_masks], np.uint8),
        np.array(transitions, np.int32),
        np.array(accepts, np.uint64),
    )


def _minimise_automaton(automaton: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    groups = np.unique(automaton.accepts, return_inverse=True)[1]
    num_groups = 0
    while groups.max() + 1 > num_groups:
        num_groups, ids = groups.max() + 1, {}
        signatures = np.column_stack([groups, groups[automaton.transitions]])
        groups = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures]
        )
    representatives = np.unique(groups, return_index=True)[1]
    transitions = groups[automaton.transitions[representatives]].astype(np.int32)
    return Automaton(automaton.classes, transitions, automaton.accepts[representatives])


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile all patterns into a single minimal DFA.

    Patterns may use character classes, groups, alternation and repetition. Matches are anchored at
    the first byte read unless `anywhere` is set. With `backwards`, the DFA expects reversed text
    and therefore accepts at the start of each match. Empty matches are ignored.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
    nfa = _GlushkovNfa(backwards)
    accept_masks = [nfa.add_pattern(pattern) for pattern in patterns]
    return _minimise_automaton(_subset_construction(nfa, accept_masks, anywhere))
