"""Byte-level BPE tokenization, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.workers import decoded, flatten, slice_by_bytes, unflatten

# A worker clears its word cache once it exceeds this many entries.
WORD_CACHE_SIZE = 1_000_000

_BYTES_PER_CALL = 16 << 10
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def validate_tokenizer(definition: str) -> None:
    """Raise ValueError if encoding word by word could give different ids than encoding the whole text."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or any(
        map(config.get, ("normalizer", "truncation", "padding"))
    )
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or _find_word_starts(
            np.frombuffer(b" " + token["content"].encode(), np.uint8)
        ).any()
        or token["content"] != token["content"].strip()
        for token in config.get("added_tokens", [])
    )
    if not splits_words or alters_text or has_cross_word_tokens:
        raise ValueError(
            "Only byte-level BPE tokenizers that split words and do not alter the text are supported"
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker and reused across tasks."""
    return WordEncoder(definition)


class WordEncoder:
    """Produces the same ids as the tokenizer, several times faster, by splitting at boundaries no token can span."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and the offsets delimiting each text's ids."""
        content, text_offsets = flatten(texts)
        is_boundary = np.append(_find_word_starts(content), True)
        # Don't split before a text's last byte, since that boundary may depend on the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(unflatten(content, word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = [
            pa.array(
                [
                    word.ids
                    for word in self._tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                ],
                _TOKEN_IDS_TYPE,
            )
            for batch in map(
                decoded,
                slice_by_bytes(dict_encoded.dictionary[num_cached:], _BYTES_PER_CALL),
            )
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a split leaves the tokenization unchanged, regardless of context."""
    lowercase = content | 0x20
    is_newline = content == ord("\n")
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    is_visible = (content > 0x20) & (content < 0x7F)
    is_punct = (
        (content == ord("."))
        | (content == ord(","))
        | ((content >= ord("!")) & (content <= ord("&")))
    )
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    can_start_word = is_letter | (
        (content > 0xC2) & ((content < 0xE1) | (content > 0xE3))
    )
    is_space = is_newline | (content == ord(" "))
    starts = np.zeros(len(content), bool)
    starts[:-1] = is_space[:-1] & can_start_word[1:]
    starts[1:] |= (
        (is_visible[:-1] & is_space[1:])
        | (is_newline[:-1] & can_start_word[1:])
        | (is_letter[:-1] & is_punct[1:])
    )
    return starts
