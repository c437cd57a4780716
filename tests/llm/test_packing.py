"""Tests that sequence packing round-trips the tokenizer's token IDs exactly."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import TOKEN_ID_DTYPE, pack_documents, assemble_sequences
from tallyhouse.llm.queries import get_tokenizer_path
from tallyhouse.llm.tokens import WordEncoder
from tests.comparing import explain_plan
from tests.llm.samples import corpus, edge_case_rows, sort_rows, random_text

FRAGMENTS = [
    *" \n\t\r.,!'$a1sé日\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "\n\n",
    "'ll",
    "Word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(Path(get_tokenizer_path()).read_text())


def decode_token_ids(buffer):
    return np.frombuffer(buffer, TOKEN_ID_DTYPE).tolist()


@settings(max_examples=600)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_packing_fills_sequences_and_round_trips_documents(spark, tokenizer):
    rows = [(i, random_text(i, 7 * i)) for i in range(40)] + edge_case_rows()
    packed_df = pack_documents(
        corpus(spark, rows).repartition(11), get_tokenizer_path(), sequence_length=128
    )

    documents, global_offset = [], 0
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 128)
        assert (
            segment.start == len(documents[-1][2])
            and 0 < segment.length <= 128 - segment.offset
        )
        documents[-1][2].extend(decode_token_ids(segment.ids))
        global_offset += segment.length

    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert sort_rows(documents) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert "Exchange" not in explain_plan(packed_df)


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    packed_df = pack_documents(
        corpus(spark, [(i, None) for i in range(documents)]), get_tokenizer_path(), 8
    )

    full_sequence, last_sequence = (
        assemble_sequences(packed_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )

    assert (
        decode_token_ids(full_sequence.ids),
        decode_token_ids(last_sequence.ids),
    ) == ([0] * 8, last)
    assert [boundary.offset for boundary in full_sequence.boundaries] == list(range(8))


def test_pack_documents_handles_empty_input(spark):
    assert pack_documents(corpus(spark, []), get_tokenizer_path()).count() == 0


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            corpus(spark, []),
            str(Path(get_tokenizer_path()).with_name("word_bpe_49k.json")),
        )
