"""Detect licence notices in documents, including notices that are partly reworded or embedded in comments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.license_texts import PHRASES, TEMPLATES
from tallyhouse.llm.suffix_automaton import Match, SuffixAutomaton
from tallyhouse.llm.workers import iter_text_chunks, with_text_fields

# ASCII letters, digits and all non-ASCII bytes are word characters.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_RESULT_SCHEMA = """n_words long, mentions array<struct<start: long, phrase: string, label: string>>,
             spans array<struct<start: long, end: long, label: string, coverage: double>>"""


class _MatchChain(NamedTuple):
    """In-order matches against one template, from ``start`` through ``last``, totalling ``covered`` words."""

    covered: int
    start: int
    last: Match

    @property
    def end(self) -> int:
        return self.last.start + self.last.length


class LicenseScanner:
    """Scan text for licences using a single suffix automaton built from all phrases and templates.

    ``phrases`` maps each phrase to its label; phrases must match word for word. ``templates`` maps each
    label to a longer text. Template matches of at least ``min_match`` words are chained across gaps of up
    to ``max_gap`` words. A chain is reported only if the fraction of the template it covers is at least
    ``min_coverage``.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        templates: Mapping[str, str] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ):
        self._phrases = list(phrases.items())
        self._labels = [*phrases.values(), *templates]
        sequences = [_words(text.encode()) for text in [*phrases, *templates.values()]]
        if not all(sequences):
            raise ValueError("Every phrase and template needs a word")
        self._lengths = list(map(len, sequences))
        self._automaton = SuffixAutomaton(sequences)
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, phrase mentions and template spans for a UTF-8 text."""
        n_words, mentions, matches_by_template = 0, [], defaultdict(list)

        def iter_words() -> Iterator[bytes]:
            nonlocal n_words
            for words in map(_words, iter_text_chunks(text)):
                n_words += len(words)
                yield from words

        for match in self._automaton.maximal_matches(
            iter_words(), min([self._min_match, *self._lengths])
        ):
            if match.sequence < len(self._phrases):
                if match.length == self._lengths[match.sequence]:
                    mentions.append((match.start, *self._phrases[match.sequence]))
            elif match.length >= self._min_match:
                matches_by_template[match.sequence].append(match)
        chains = [
            chain
            for matches in matches_by_template.values()
            for chain in self._chains(matches)
        ]
        return n_words, mentions, sorted(self._best_spans(chains, n_words))

    def _chains(self, matches: list[Match]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match against a single template."""
        active_chains: list[_MatchChain] = []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self._max_gap
            ]
            best_chain = _MatchChain(match.length, match.start, match)
            for covered, start, last_match in active_chains:
                advance = min(
                    match.start - last_match.start, match.offset - last_match.offset
                )
                n_added = min(match.length, advance + match.length - last_match.length)
                if advance > 0 and n_added > 0:
                    best_chain = max(
                        best_chain, _MatchChain(covered + n_added, start, match)
                    )
            active_chains.append(best_chain)
            yield best_chain

    def _best_spans(self, chains: list[_MatchChain], n_words: int) -> Iterator[tuple]:
        """Yield non-overlapping spans, best match first, since related licences share most of their words."""

        def match_cost(chain: _MatchChain) -> int:
            n_missing = self._lengths[chain.last.sequence] - chain.covered
            return n_missing - chain.covered

        assigned_mask = bytearray(n_words)
        for chain in sorted(chains, key=match_cost):
            coverage = chain.covered / self._lengths[chain.last.sequence]
            if coverage >= self._min_coverage and not any(
                assigned_mask[chain.start : chain.end]
            ):
                assigned_mask[chain.start : chain.end] = b"\x01" * (
                    chain.end - chain.start
                )
                yield chain.start, chain.end, self._labels[
                    chain.last.sequence
                ], coverage


def with_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add ``n_words``, phrase ``mentions`` and template ``spans`` without a shuffle.

    Positions are zero-based word offsets. Mentions may overlap, but spans do not; ties go to the span
    whose template matches first. Null and empty texts produce a word count of 0 and empty arrays.
    """
    scanner = scanner or LicenseScanner()

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [scanner.scan(text) for text in texts.to_pylist()]

    return with_text_fields(docs, scan_batch, _RESULT_SCHEMA)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()
