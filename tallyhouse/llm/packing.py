"""Pack documents into training sequences by concatenating their tokens and splitting at fixed intervals.

Token ids are stored as binary, four little-endian bytes each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.tokens import validate_tokenizer, encoder_for
from tallyhouse.llm.workers import (
    repeat_indices,
    flatten,
    ship_package,
    slice_by_bytes,
    unflatten,
)
from tallyhouse.runtime.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODE_BATCH_BYTES = 4 << 20
_TOKENIZED_SCHEMA = "doc_id long, part int, place long, doc_tokens long, ids binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into fixed-length sequences.

    Returns one row per document piece in a sequence: ``doc_id``, ``start`` within the document,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and the token ``ids``.
    Only the last sequence may be incomplete.

    Tokens are never shuffled. The first pass tokenizes each partition and computes local offsets. The
    second pass converts them to global offsets using prefix sums of the per-partition token counts.

    Input order is preserved and every row is packed, including rows with null or duplicate ids. A null
    or empty text produces only ``end_id``. ``tokenizer_path`` is read on the driver.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer(definition)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    tokenized = materialize(
        texts.mapInArrow(
            partial(_tokenize, definition=definition, end_id=end_id), _TOKENIZED_SCHEMA
        )
    )

    totals = dict(tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect())
    part_starts = np.cumsum(
        [
            0,
            *(
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
        ]
    )
    return tokenized.mapInArrow(
        partial(
            _split_at_sequence_boundaries,
            part_starts=part_starts,
            window=sequence_length,
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    Each row has the token ``ids``, ``n_tokens`` before padding, and the document ``boundaries``. Short
    sequences are padded to ``sequence_length`` unless their own length is a power of two.
    """
    piece_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
            ids, offsets = encoder_for(definition).encode(texts)
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "part": np.full(len(texts), partition_id, np.int32),
                    "place": token_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": unflatten(ids, offsets),
                }
            )
            row_offset += len(texts)
            token_offset += len(ids)


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], part_starts: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = flatten(batch["ids"], TOKEN_ID_DTYPE)
        doc_tokens = np.diff(offsets)
        doc_starts = part_starts[batch["part"].to_numpy()] + batch["place"].to_numpy()
        doc_ends = doc_starts + doc_tokens
        doc_indices, piece_indices = repeat_indices(
            (doc_ends - 1) // window - doc_starts // window + 1
        )
        sequence_ids = doc_starts[doc_indices] // window + piece_indices
        piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * window)
        piece_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * window)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % window,
                "ids": unflatten(ids, np.append(0, np.cumsum(piece_lengths))),
            }
        )
