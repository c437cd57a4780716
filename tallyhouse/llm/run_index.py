"""A run-length Burrows-Wheeler transform (BWT) index over the passages compared by one task.

Its size is proportional to the number of BWT runs, which barely grows when a passage is repeated.
See Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space" (2020), and Boucher et al., "PHONI: streamed matching statistics" (2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Ends each passage and never matches any symbol, including itself. Bytes are encoded as their value plus 1.
TERMINATOR = 0

_SYMBOL_BITS = 9
_FIRST_SORT_SYMBOLS = 4


def to_symbols(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode ``content`` as symbols and terminate each passage. ``offsets`` must delimit non-empty passages."""
    return np.insert(content.astype(np.uint16) + 1, offsets[1:], TERMINATOR)


@dataclass(frozen=True)
class RunIndex:
    """Run-length BWT storing each run's symbol, its first row, and the suffix array sample at its last row."""

    symbols: np.ndarray
    first_rows: np.ndarray
    end_samples: np.ndarray
    rows: int

    @classmethod
    def build(cls, text: np.ndarray) -> RunIndex:
        """Build an index over terminated passages, retaining only the run-end samples of the suffix array."""
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_run_start = bwt == TERMINATOR
        is_run_start[1:] |= bwt[1:] != bwt[:-1]
        is_run_start[0] = True
        first_rows = np.flatnonzero(is_run_start)
        return cls(
            bwt[first_rows],
            first_rows,
            suffix_array[np.append(first_rows[1:], len(text)) - 1],
            len(text),
        )

    def stream(self, terminators: np.ndarray) -> np.ndarray:
        """Return, for each text position, the position of the lexicographically preceding suffix.

        All passages are traversed backward together, one LF-mapping step per symbol. Within a run, the
        predecessor has the same BWT symbol, so the match extends. At the start of a run the match
        breaks, and the new predecessor comes from the end sample of that symbol's previous run.
        """
        symbol_order = np.argsort(self.symbols, kind="stable")
        run_lengths = np.diff(self.first_rows, append=self.rows)[symbol_order]
        lf_starts = np.empty_like(symbol_order)
        previous_samples = np.empty_like(symbol_order)
        lf_starts[symbol_order] = np.cumsum(run_lengths) - run_lengths
        previous_samples[symbol_order] = self.end_samples[np.roll(symbol_order, 1)]
        # The smallest suffix that starts with a byte sorts directly after the last terminator.
        previous_samples[symbol_order[len(terminators)]] = self.rows

        lengths = np.diff(terminators, prepend=-1) - 1
        # Terminators sort first and in text order, so the traversal of passage n starts at row n.
        row = np.argsort(-lengths, kind="stable")
        position = terminators[row]
        predecessor = terminators[row - 1]
        run_boundaries = self.first_rows[1:]
        predecessors = np.full(self.rows, terminators[0])
        for num_active in np.searchsorted(
            -lengths[row], -np.arange(lengths.max())
        ).tolist():
            run = run_boundaries.searchsorted(row[:num_active], "right")
            run_offset = row[:num_active] - self.first_rows[run]
            predecessor = (
                np.where(run_offset, predecessor[:num_active], previous_samples[run])
                - 1
            )
            row = lf_starts[run] + run_offset
            position = position[:num_active] - 1
            predecessors[position] = predecessor
        return predecessors % self.rows


def matching_statistics(
    text: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length (up to ``max_length``) of each suffix's longest match among smaller suffixes."""
    pointers = RunIndex.build(text).stream(np.flatnonzero(text == TERMINATOR))
    is_break = (text != text[pointers]) | (text == TERMINATOR)
    is_break[:-1] |= pointers[:-1] + 1 != pointers[1:]
    breaks = np.flatnonzero(is_break)
    match_ends = breaks + _common_prefix_lengths(
        text, breaks, pointers[breaks], max_length
    )
    lengths = np.repeat(match_ends, np.diff(breaks, prepend=-1)) - np.arange(len(text))
    return pointers, np.minimum(lengths, max_length)


def find_repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions whose next ``length`` symbols also occur at an earlier position.

    Full-length matches link all occurrences of a substring into a chain. All but the earliest are flagged.
    """
    pointers, lengths = matching_statistics(text, length)
    positions = np.arange(len(text))
    active = np.flatnonzero(lengths == length)
    roots = positions.copy()
    roots[active] = pointers[active]
    while len(active):
        parents = roots[active]
        roots[active] = grandparents = roots[parents]
        active = active[grandparents != parents]
    earliest = positions.copy()
    np.minimum.at(earliest, roots, positions)
    return earliest[roots] < positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of terminated passages by prefix doubling."""
    size = len(text)
    terminators = np.flatnonzero(text == TERMINATOR)
    index_bits = size.bit_length()
    keys = np.zeros(size, np.int64)
    for offset in range(_FIRST_SORT_SYMBOLS):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= text[offset:]
    for offset in range(_FIRST_SORT_SYMBOLS):
        keys[terminators[terminators >= offset] - offset] &= -1 << _SYMBOL_BITS * (
            _FIRST_SORT_SYMBOLS - offset
        )

    order, keys = _stable_argsort(keys, index_bits)
    is_new_rank = (keys[1:] != keys[:-1]) | (
        keys[1:] & (1 << _SYMBOL_BITS) - 1 == TERMINATOR
    )
    ranks = np.empty(size, np.int32)
    prefix_length = _FIRST_SORT_SYMBOLS
    while not is_new_rank.all():
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(is_new_rank, dtype=np.int32)
        keys = np.left_shift(ranks, index_bits, dtype=np.int64)
        keys[:-prefix_length] |= ranks[prefix_length:]
        order, keys = _stable_argsort(keys, index_bits)
        is_new_rank = keys[1:] != keys[:-1]
        prefix_length = 2 * prefix_length
    return order


def _stable_argsort(keys: np.ndarray, index_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and sorted keys. Several times faster when key and index fit in one int64."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    for length in range(1, max_length + 1):
        symbols = text[left]
        match_idx = np.flatnonzero((symbols == text[right]) & (symbols != TERMINATOR))
        pairs = pairs[match_idx]
        left = left[match_idx] + 1
        right = right[match_idx] + 1
        lengths[pairs] = length
    return lengths
