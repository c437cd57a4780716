"""Compute sliding windows and their anchors for the document passages within a single task.

A window is any substring of the minimum repeat length. Its anchor is the minimum hash of its substrings
of a fixed shorter length (a minimizer), so identical windows always share an anchor and adjacent windows
usually do. See Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.workers import repeat_indices, flatten

# Hash windows in blocks that fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """A table of document passages, each at least one window long.

    Rows have a document key (``rank`` and ``variant``), a ``start`` offset in that document, and ``text``.
    A window is identified by its starting byte offset in ``content``, the concatenation of all texts.
    """

    def __init__(self, table: pa.Table, window: int):
        self.table, self.window = table, window
        self.content, self.offsets = flatten(table["text"])
        self.window_ends = self.offsets[1:] - window + 1

    def row_of(self, window_starts: np.ndarray) -> np.ndarray:
        """Return the index of the row in which each window starts."""
        return np.searchsorted(self.offsets, window_starts, "right") - 1

    def phrases(self, anchor_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor of each run of windows that share an anchor occurrence."""
        change_points, anchors = _find_minimizers(
            self.content, self.window, anchor_length
        )
        bounds = np.sort(
            np.concatenate([change_points, self.offsets, self.window_ends])
        )
        starts, ends = bounds[:-1], bounds[1:]
        starts, ends = starts[starts < ends], ends[starts < ends]
        is_valid = starts < self.window_ends[self.row_of(starts)]
        return (
            starts[is_valid],
            ends[is_valid],
            anchors[np.searchsorted(change_points, starts[is_valid], "right") - 1],
        )

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return the document key and byte span (``start``, ``length``) for each range of windows."""
        row_indices = self.row_of(starts)
        doc_offsets = (
            self.table["start"].to_numpy()[row_indices]
            + starts
            - self.offsets[row_indices]
        )
        doc_keys = self.table.select(["rank", "variant"]).take(row_indices)
        return doc_keys.append_column("start", [doc_offsets]).append_column(
            "length", [ends - starts + self.window - 1]
        )

    def extract(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return the result of ``locate`` plus the ``text`` of each range."""
        content = self.content.data
        overlap = self.window - 1
        texts = [
            bytes(content[start : end + overlap])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return self.locate(starts, ends).append_column(
            "text", pa.array(texts, pa.binary())
        )


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length`` and return their starts, ends and source range indices."""
    range_indices, chunk_indices = repeat_indices(-((starts - ends) // max_length))
    chunk_starts = starts[range_indices] + chunk_indices * max_length
    return (
        chunk_starts,
        np.minimum(chunk_starts + max_length, ends[range_indices]),
        range_indices,
    )


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in a boolean mask."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _find_minimizers(
    content: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the corresponding anchor hashes."""
    n_candidates = window - anchor_length + 1
    # Replace the low bits of each hash with its position, so the minimum also encodes the argmin.
    positions = np.arange(_WINDOWS_PER_BLOCK + n_candidates, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    change_points, anchors = [], []
    for block_start in range(0, len(content) - window + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_substrings(
            content[block_start : block_start + _WINDOWS_PER_BLOCK + window],
            anchor_length,
        )
        minima = hashes & ~position_mask | positions[: len(hashes)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_indices = np.flatnonzero(
            np.append(block_start == 0, minima[1:] != minima[:-1])
        )
        change_points.append(block_start + change_indices)
        anchors.append(hashes[minima[change_indices] & position_mask])
    return np.concatenate(change_points), np.concatenate(anchors)


def _hash_substrings(content: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=1)
    hashes = words.astype(np.uint64) * _HASH_MULTIPLIER
    while width < length:
        step = min(width, length - width)
        left = hashes[:-step]
        hashes = (
            (left ^ left >> 29) * _HASH_MULTIPLIER ^ hashes[step:]
        ) * _HASH_MULTIPLIER
        width = width + step
    return hashes
