"""A generalised suffix automaton: the minimal automaton that accepts every substring of a set of sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens, at ``start`` in the query text and ``offset`` in sequence number ``sequence``."""

    start: int
    sequence: int
    offset: int
    length: int


class SuffixAutomaton:
    """An automaton whose states each represent the substrings with the same end positions. State 0 is the root."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._moves[state][token]
                for suffix in self._suffixes(state, 1):
                    self._ends[suffix].append((sequence_id, end))

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each position, if it reaches ``min_length``."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary, state, length = transitions[0], 0, 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def maximal_matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> list[Match]:
        """Return all maximal exact matches of at least ``min_length`` tokens, in text order."""
        lengths = {}
        for end, length, state in self.matching_statistics(tokens, min_length):
            seen = set()
            for suffix in self._suffixes(state, min_length):
                match_length = min(length, self._longest[suffix])
                for sequence_id, sequence_end in self._ends[suffix]:
                    if (sequence_id, sequence_end) not in seen:
                        lengths[
                            end - match_length, sequence_id, sequence_end - match_length
                        ] = match_length
                seen.update(self._ends[suffix])
        return sorted(Match(*location, length) for location, length in lengths.items())

    def _suffixes(self, state: int, min_length: int) -> Iterator[int]:
        while self._longest[state] >= min_length:
            yield state
            state = self._link[state]

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
