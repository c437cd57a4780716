"""Long texts are processed in chunks. Test that results do not depend on the chunk boundaries."""

from functools import partial
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import mixing, quality, simhash, workers
from tallyhouse.llm.license_texts import TEMPLATES
from tallyhouse.llm.licenses import LicenseScanner

PIECES = [
    "a",
    "B",
    "a b ",
    "é",
    "#",
    ".",
    " ",
    "   ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    " cc by nc ",
    TEMPLATES["isc"],
]

MEASURES = {
    "whole text": lambda text: b"".join(workers.iter_text_chunks(text)),
    "fingerprint of words": partial(simhash._compute_fingerprint, shingle_words=1),
    "fingerprint of shingles": partial(simhash._compute_fingerprint, shingle_words=5),
    "size and quality": mixing._compute_size_and_quality,
    "rule statistics": quality._compute_statistics,
    "licences": LicenseScanner().scan,
}


@pytest.mark.parametrize("name", MEASURES)
@settings(max_examples=150)
@given(
    fragments=st.lists(st.sampled_from(PIECES), max_size=30),
    slice_bytes=st.integers(1, 12),
)
def test_chunked_result_matches_unchunked_result(name, fragments, slice_bytes):
    text = "".join(fragments).encode()
    expected = MEASURES[name](text)
    with patch.object(workers, "SLICE_BYTES", slice_bytes):
        assert MEASURES[name](text) == expected
