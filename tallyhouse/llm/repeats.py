"""Exact substring deduplication across a whole corpus.

A single index of the corpus would not fit on one machine, so the work is split across many small run-length indexes:

1. Anchors (see ``passages``) identify candidate duplicates and assign each a bucket key (``home``) shared
   by all its copies. They only determine which passages are compared, and do not remove any text.
2. The passages in each bucket, which are highly repetitive, are indexed (see ``run_index``). Their
   matching statistics flag the windows that have an earlier occurrence.
3. A skewed bucket, such as that of a passage found in a third of all documents, is salted and indexed in
   parts. Its unflagged windows go through another pass, with longer anchors to distribute them more evenly.

The result is exact: hash collisions only cause extra comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.passages import Passages, split_ranges, mask_to_ranges
from tallyhouse.llm.run_index import find_repeated_starts, to_symbols
from tallyhouse.llm.workers import flatten, find_run_starts, ship_package, unflatten
from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.runtime.scratch import materialize, materialize_measured

# Work unit sizes. Consecutive chunks and passages overlap, so every window lies in exactly one of each.
CHUNK_WINDOWS = 16_384
PASSAGE_WINDOWS = 900
PART_PASSAGES = 250
BLOCK_BYTES = 4 << 20
INDEX_BYTES = 256 << 10

FIRST_ANCHOR_LENGTH = 32

_PLACE = ["rank", "variant", "start"]
_PASSAGE = "rank long, variant long, start long, length long, text binary"
_CLAIM = np.dtype([("anchor", "<u8"), ("home", "<i4")])
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the same
    document, where the two may overlap. Matches never span documents and are found in the original text.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the
    ``kept`` bytes, which may not be valid UTF-8. Nothing is removed from null or short texts. Null ids sort
    first, and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and all get the same result.
    """
    if min_length < 1:
        raise ValueError("A repeat is at least one byte long")
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).withColumns(
        {"rank": F.coalesce("doc_id", F.lit(-(2**63))), "variant": F.xxhash64("text")}
    )
    eligible = texts.filter(F.length("text") >= min_length).selectExpr(
        "rank", "variant", "0L AS start", "text"
    )
    pending = eligible.mapInArrow(
        partial(_split_into_chunks, window=min_length), _PASSAGE
    )
    size = eligible.agg(F.sum(F.length("text"))).first()[0] or 1

    duplicates = []
    while size:
        dedup = _DedupPass(min_length, len(duplicates))
        results, size = materialize_measured(
            dedup.compare(dedup.route(pending, size)), F.sum(F.length("text"))
        )
        duplicates.append(results.filter("text IS NULL"))
        pending = results.filter("text IS NOT NULL")

    ranges = F.sort_array(F.collect_list(F.array("start", "length"))).alias("ranges")
    ranges_by_doc = union_by_name(duplicates).groupBy("rank", "variant").agg(ranges)
    joined = texts.join(ranges_by_doc, ["rank", "variant"], "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(_remove_ranges, _RESULT)


@dataclass(frozen=True)
class _DedupPass:
    """One deduplication pass over the unresolved passages."""

    window: int
    number: int

    @property
    def anchor_length(self) -> int:
        return min(self.window, FIRST_ANCHOR_LENGTH << self.number)

    @property
    def parts(self) -> Column:
        """Aggregate expression for the number of parts to split a bucket into."""
        if self.anchor_length < self.window:
            return F.ceil(F.count("*") / PART_PASSAGES)
        # Anchors are at maximum length. To ensure termination, size each part at 4x what it can leave unresolved.
        return F.ceil(F.sum("length") / (4 * PASSAGE_WINDOWS * self.window))

    def route(self, passages: DataFrame, size: int) -> DataFrame:
        """Return the passage segments whose anchors occur more than once, each with its ``home`` bucket.

        Each block of passages emits claims, or (anchor, home) pairs, serialized into one row per shard. A block
        emits at most two per anchor, regardless of frequency. Shards resolve each anchor to its minimum home.
        """
        num_partitions = int(
            passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = max(
            math.ceil(size / BLOCK_BYTES),
            min(num_partitions, math.ceil(size / CHUNK_WINDOWS)),
        )
        keyed = passages.withColumns(
            {
                "block": F.pmod(self._draw("block"), num_blocks),
                "home": F.hash(self._draw("home")),
            }
        )
        blocks = keyed.groupBy("block")
        message_schema = "shard long, block long, claims binary"
        claims = blocks.applyInArrow(
            lambda block: self._claim(block, num_blocks), message_schema
        )
        responses = claims.groupBy("shard").applyInArrow(
            _resolve_claims, "asker long, claims binary"
        )
        grouped = blocks.cogroup(responses.groupBy("asker"))
        return materialize(
            grouped.applyInArrow(
                lambda block, homes: self._send(block, homes), f"{_PASSAGE}, home int"
            )
        )

    def compare(self, passages: DataFrame) -> DataFrame:
        """Return the duplicate ranges (null ``text``) and the unresolved passages from skewed buckets."""
        part_counts = passages.groupBy("home").agg(self.parts.alias("parts"))
        salted = lookup_join(
            passages, materialize(part_counts.filter("parts > 1")), "home", "left"
        ).select(
            *_PLACE,
            "text",
            F.xxhash64("home", F.pmod(self._draw("part"), "parts")).alias("group"),
            F.col("parts").isNotNull().alias("crowded"),
        )
        return (
            salted.repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(self._mark, _PASSAGE)
        )

    def _draw(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{salt} {self.number}"), *_PLACE)

    def _claim(self, block: pa.Table, num_shards: int) -> pa.Table:
        passages = Passages(_sort_and_deduplicate(block), self.window)
        starts, _, anchors = passages.phrases(self.anchor_length)
        homes = passages.table["home"].to_numpy()[passages.row_of(starts)]
        claims, counts, _ = _min_home_per_anchor(anchors, homes)
        claims = np.repeat(claims, np.minimum(counts, 2))
        shard_ids, payloads = _serialize_claims(
            claims, (claims["anchor"] >> 16).astype(np.int64) % num_shards
        )
        return pa.table(
            {
                "shard": shard_ids,
                "block": pa.repeat(block["block"][0], len(payloads)),
                "claims": payloads,
            }
        )

    def _send(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        passages = Passages(_sort_and_deduplicate(block), self.window)
        starts, ends, anchors = passages.phrases(self.anchor_length)
        resolved, _ = flatten(responses["claims"], _CLAIM)
        claim_idx = (
            pc.index_in(anchors, pa.array(resolved["anchor"].copy()))
            .fill_null(-1)
            .to_numpy()
        )
        starts = starts[claim_idx >= 0]
        ends = ends[claim_idx >= 0]
        homes = resolved["home"][claim_idx[claim_idx >= 0]]

        # Merge adjacent phrases with the same home bucket into one passage.
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (homes[1:] != homes[:-1])
        starts, ends, source_idx = split_ranges(
            starts[is_boundary[:-1]], ends[is_boundary[1:]], PASSAGE_WINDOWS
        )
        return passages.extract(starts, ends).append_column(
            "home", [homes[is_boundary[:-1]][source_idx]]
        )

    def _mark(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            passages = Passages(_sort_and_deduplicate(table), self.window)
            duplicate_mask = find_repeated_starts(
                to_symbols(passages.content, passages.offsets), self.window
            )

            # Each passage has one position per window start, then ``window`` positions for its tail and terminator.
            window_counts = passages.window_ends - passages.offsets[:-1]
            is_skewed = passages.table["crowded"].to_numpy()
            span_lengths = np.column_stack(
                [window_counts, np.full_like(window_counts, self.window)]
            )
            skewed_mask = np.repeat(
                np.column_stack([is_skewed, np.zeros_like(is_skewed)]),
                span_lengths.ravel(),
            )

            duplicates = passages.locate(
                *_mask_to_window_ranges(duplicate_mask, passages)
            )
            yield from duplicates.append_column(
                "text", pa.nulls(len(duplicates), pa.binary())
            ).to_batches()
            yield from passages.extract(
                *_mask_to_window_ranges(skewed_mask & ~duplicate_mask, passages)
            ).to_batches()


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    batch_size = BLOCK_BYTES // CHUNK_WINDOWS
    for batch in batches:
        texts = Passages(pa.table(batch), window)
        starts, ends, _ = split_ranges(
            texts.offsets[:-1], texts.window_ends, CHUNK_WINDOWS
        )
        for row in range(0, len(starts), batch_size):
            yield from texts.extract(
                starts[row : row + batch_size], ends[row : row + batch_size]
            ).to_batches()


def _sort_and_deduplicate(passages: pa.Table) -> pa.Table:
    """Sort passages by corpus position and keep one row per position."""
    sort_keys = np.stack([passages[name].to_numpy() for name in _PLACE])
    order = np.lexsort(sort_keys[::-1])
    sort_keys = sort_keys[:, order]
    return passages.take(
        order[np.append(True, (sort_keys[:, 1:] != sort_keys[:, :-1]).any(axis=0))]
    )


def _min_home_per_anchor(
    anchors: np.ndarray, homes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one claim per anchor with its minimum home, the count per anchor, and the anchor sort order."""
    order = np.argsort(anchors)
    anchors = anchors[order]
    starts = find_run_starts(anchors)
    claims = np.empty(len(starts), _CLAIM)
    claims["anchor"], claims["home"] = anchors[starts], np.minimum.reduceat(
        homes[order], starts
    )
    return claims, np.diff(starts, append=len(order)), order


def _serialize_claims(
    claims: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations and one binary payload of claims for each."""
    order = np.argsort(destinations)
    destinations = destinations[order]
    starts = find_run_starts(destinations)
    return destinations[starts], unflatten(
        claims.take(order), np.append(starts, len(order))
    )


def _resolve_claims(messages: pa.Table) -> pa.Table:
    received, offsets = flatten(messages["claims"], _CLAIM)
    claims, counts, order = _min_home_per_anchor(
        received["anchor"].copy(), received["home"]
    )
    block_ids = np.repeat(messages["block"].to_numpy(), np.diff(offsets))[order]
    is_shared = counts > 1
    destinations, payloads = _serialize_claims(
        np.repeat(claims[is_shared], counts[is_shared]),
        block_ids[np.repeat(is_shared, counts)],
    )
    return pa.table({"asker": destinations, "claims": payloads})


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``group`` into tables of about ``INDEX_BYTES``, without splitting a group."""
    buffer, size, last_group = [], 0, None
    for batch in batches:
        groups, (_, offsets) = batch["group"].to_numpy(), flatten(batch["text"])
        start_row = 0
        for row in find_run_starts(groups).tolist():
            if (
                size + offsets[row] - offsets[start_row] >= INDEX_BYTES
                and groups[row] != last_group
            ):
                yield pa.Table.from_batches([*buffer, batch[start_row:row]])
                buffer, size, start_row = [], 0, row
            last_group = groups[row]
        buffer.append(batch[start_row:])
        size += offsets[-1] - offsets[start_row]
    if size:
        yield pa.Table.from_batches(buffer)


def _mask_to_window_ranges(
    mask: np.ndarray, passages: Passages
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a mask over the passages' symbols, including terminators, into window ranges."""
    starts, ends = mask_to_ranges(mask)
    terminators_before = np.searchsorted(
        passages.offsets[1:] + np.arange(passages.table.num_rows), starts
    )
    return starts - terminators_before, ends - terminators_before


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    range_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        content, offsets = flatten(batch["text"])
        removed = [
            _merge_ranges(ranges or []) for ranges in batch["ranges"].to_pylist()
        ]
        keep_mask = np.ones(len(content), bool)
        output_lengths = np.diff(offsets)
        for row, ranges in enumerate(removed):
            for start, end in ranges:
                keep_mask[offsets[row] + start : offsets[row] + end] = False
                output_lengths[row] -= end - start
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.array(removed, range_type),
                "kept": unflatten(
                    content[keep_mask], np.append(0, np.cumsum(output_lengths))
                ),
            }
        )


def _merge_ranges(ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Convert sorted (start, length) pairs to (start, end) ranges, merging overlapping or adjacent ones."""
    merged: list[tuple[int, int]] = []
    for start, length in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], start + length))
        else:
            merged.append((start, start + length))
    return merged
