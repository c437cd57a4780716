"""Normalize obfuscated words to a canonical spelling: case, font variants, homoglyphs and leetspeak."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Maps each Latin letter to the Cyrillic, Greek and other characters and digits that resemble it.
# The digit 1 can represent either i or l, so both letters normalize to i.
HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "вВβΒ8",
    "c": "сСϲ¢",
    "d": "ԁđ",
    "e": "еЕεΕ€3",
    "g": "ɡ9",
    "h": "һнНΗ",
    "i": "іІιΙıłl1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟø0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υμ",
    "v": "ν",
    "w": "ω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Symbols that are mapped to a letter unless they are at the end of a word.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "i", "+": "t"}

_DROPPED, _SPACE = 0, ord(" ")
_NORMALIZED_BLOCKS = (
    range(0x3000),
    range(0xFB00, 0x10000),
    range(0x1D400, 0x1D800),
    range(0x1F100, 0x1F200),
)


def normalize_texts(texts: list[str]) -> list[str]:
    """Return each text as normalized words, with a single space before, between and after them.

    Accented letters are preserved because they distinguish words in many languages. Leftover combining
    marks and invisible characters are dropped. Other non-alphanumeric characters are word separators.
    """
    texts = [unicodedata.normalize("NFC", text) for text in texts]
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    normalized = _build_translation_table().take(code_points)

    symbol_positions = np.flatnonzero(
        np.isin(normalized, list(map(ord, SYMBOL_TO_LETTER)))
    )
    run_ends = symbol_positions[np.diff(symbol_positions, append=-1) != 1]
    inside_word = (
        normalized[run_ends[np.searchsorted(run_ends, symbol_positions)] + 1] != _SPACE
    )
    normalized[symbol_positions[~inside_word]] = _SPACE
    for symbol, letter in SYMBOL_TO_LETTER.items():
        normalized[symbol_positions[normalized[symbol_positions] == ord(symbol)]] = ord(
            letter
        )

    # Mark the start of each text with a newline. This is safe because normalization has removed all others.
    normalized[np.cumsum([0, *(len(text) + 2 for text in texts)])[:-1]] = ord("\n")
    normalized = normalized[normalized != _DROPPED]
    is_extra_space = np.append(
        False, (normalized[1:] == _SPACE) & (normalized[:-1] <= _SPACE)
    )[: len(normalized)]
    return [
        f" {words}"
        for words in normalized[~is_extra_space]
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[1:]
    ]


@cache
def _build_translation_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalized code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.where(
        np.strings.isalnum(code_points.view("<U1")), code_points, _SPACE
    ).astype("<u4")
    homoglyph_map = {
        homoglyph: letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }
    for block in _NORMALIZED_BLOCKS:
        table[block] = [
            _normalize_character(chr(code_point), homoglyph_map) for code_point in block
        ]
    return table


def _normalize_character(character: str, homoglyph_map: dict[str, str]) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _DROPPED
    normalized = unicodedata.normalize("NFKC", character)
    if len(normalized) != 1 or character in homoglyph_map:
        normalized = character
    lower = normalized.lower()[0]
    letter = homoglyph_map.get(normalized) or homoglyph_map.get(lower, lower)
    return (
        ord(letter)
        if letter.isalnum()
        or letter in SYMBOL_TO_LETTER
        or unicodedata.category(letter) == "Mc"
        else _SPACE
    )
