"""Unicode script detection and word segmentation, where a word is a run of letters in the same script."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Inclusive code point ranges of the Unicode blocks for common scripts. All other letters map to "other".
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "other": [],
}

# Script ids start at 1, in the order above. Id 0 is reserved for word separators.
NUM_SCRIPT_IDS = len(SCRIPT_RANGES) + 1


class Words:
    """The words in a batch of texts, stored as arrays with one entry per word.

    ``start`` and ``end`` are offsets into ``letters``, which holds the lowercased code points of all
    texts, with 0 for separators. Text ``n`` begins at ``text_starts[n]``.
    """

    def __init__(self, texts: list[str]):
        script_table, lowercase_table = _build_lookup_tables()
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        script_ids = script_table.take(code_points)
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        self.letters = lowercase_table.take(code_points)
        self.start = boundaries[script_ids[boundaries] > 0]
        self.end = boundaries[script_ids[boundaries - 1] > 0]
        self.script = script_ids[self.start]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.per_text = np.diff(np.searchsorted(self.start, self.text_starts))


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Map every code point to its script id and lowercase form. A script's combining marks count as letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    script_table = np.where(
        np.strings.isalpha(characters), len(SCRIPT_RANGES), 0
    ).astype(np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            block = code_points[first : last + 1]
            marks = [
                code
                for code in block[script_table[block] == 0]
                if unicodedata.category(chr(code))[0] == "M"
            ]
            script_table[block[script_table[block] > 0]] = script_table[marks] = (
                script_id
            )
    uppercase_codes = code_points[np.strings.isupper(characters)]
    lowercase_table = code_points.copy()
    lowercase_table[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    lowercase_table[script_table == 0] = 0
    return script_table, lowercase_table
