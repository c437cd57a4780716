"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import doc_key
from tallyhouse.llm.workers import ship_package, iter_text_chunks, with_text_fields
from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.operators.graph import connected_components
from tallyhouse.runtime.scratch import materialize, materialize_measured

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Near-duplicate fingerprints share at least this many blocks. Distance 3 gives 20 keys of about 32 bits.
SHARED_BLOCKS = 3

# Maximum fingerprints per bucket compared in one task. Larger buckets are split on additional blocks.
BUCKET_SIZE = 2048

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_BIN_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's minimum
    id), ``kept`` (whether it is the cluster's representative), and ``doc_key``. Null and empty texts have
    fingerprint zero and are clustered like any other. Duplicate rows produce duplicate results. Null ids
    sort first, and different texts with the same id are ordered by hash.

    Exact duplicates share a fingerprint, so the search processes them only once.
    """
    keyed = docs.select("text", doc_key().alias("doc_key"))
    fingerprints = materialize(with_fingerprint(keyed, shingle_words).drop("text"))
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    components = connected_components(find_similarity_edges(distinct, max_distance))
    joined = lookup_join(
        fingerprints,
        components.selectExpr("node AS fingerprint", "component"),
        "fingerprint",
        "left",
    )
    clustered = materialize(
        joined.withColumn("component", F.hex(F.coalesce("component", "fingerprint")))
    )
    representatives = clustered.groupBy("component").agg(
        F.min("doc_key").alias("leader")
    )
    return lookup_join(clustered, representatives, "component").selectExpr(
        "doc_key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_key = leader AS kept",
        "doc_key",
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, whose bits are those set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> list[tuple]:
        return [
            (_compute_fingerprint(text, shingle_words),) for text in texts.to_pylist()
        ]

    return with_text_fields(docs, compute_fingerprints, "fingerprint long")


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (``source``, ``target``) edges that span each cluster of distinct, near-duplicate fingerprints.

    A near-duplicate pair differs in at most ``max_distance`` blocks, so it shares a bucket keyed on some
    of the remaining blocks. The same holds for the bits that still vary within an oversized bucket,
    so buckets can be split recursively without missing a pair.
    """
    if bucket_size < 2**max_distance:
        raise ValueError(
            "A bucket must have room for 2 ** max_distance fingerprints, or it cannot be split"
        )
    ship_package(fingerprints.sparkSession)
    bucketed = _assign_buckets(
        fingerprints.withColumn("bucket", F.lit(0)), _block_masks(max_distance)
    )
    small_buckets = []
    while True:
        stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        candidate_buckets, num_oversized = materialize_measured(
            stats.filter("size > 1"), F.count_if(F.col("size") > bucket_size)
        )
        bucketed = materialize(lookup_join(bucketed, candidate_buckets, "bucket"))
        small_buckets.append(bucketed.filter(F.col("size") <= bucket_size))
        if not num_oversized:
            break
        bucketed = _assign_buckets(
            bucketed.filter(F.col("size") > bucket_size),
            _varying_masks(max_distance + 1),
        )
    candidates = (
        union_by_name(small_buckets)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .select("prints")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "source long, target long",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words, byte_counts = [], np.zeros((8, 256))
    for chunk in iter_text_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        byte_counts += _hash_byte_histogram(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
    if words and not byte_counts.any():
        byte_counts += _hash_byte_histogram([words])
    majority_bits = byte_counts @ _BYTE_TO_BITS > byte_counts[0].sum() / 2
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "little", signed=True)


def _hash_byte_histogram(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    """Count the byte values at each of the eight byte positions of the shingle hashes."""
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    return np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BIN_OFFSETS).ravel(),
        minlength=8 * 256,
    ).reshape(8, 256)


def _block_masks(max_distance: int) -> Column:
    """Return a bitmask for every combination of ``SHARED_BLOCKS`` blocks."""
    num_blocks = max_distance + SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = np.array(
        [sum(combination) for combination in combinations(blocks, SHARED_BLOCKS)],
        np.uint64,
    )
    return F.lit(masks.view(np.int64).tolist()).cast("array<long>")


def _varying_masks(num_blocks: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin across ``num_blocks`` bitmasks."""
    set_bits_sql = f"filter(sequence(0, {FINGERPRINT_BITS - 1}), place -> getbit(varying, place) = 1)"
    block_bits_sql = (
        f"filter({set_bits_sql}, (place, number) -> number % {num_blocks} = block)"
    )
    mask_sql = (
        f"aggregate({block_bits_sql}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask_sql})")


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    return exploded.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_type = pa.struct({"source": pa.int64(), "target": pa.int64()})
    for batch in batches:
        fingerprints, offsets = (
            batch["prints"].values.to_numpy(),
            batch["prints"].offsets.to_pylist(),
        )
        edges = [
            edge
            for span in zip(offsets, offsets[1:])
            for edge in _build_spanning_forest(fingerprints[slice(*span)], max_distance)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(edges, edge_type))


def _build_spanning_forest(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a breadth-first spanning forest over a bucket's near-duplicate fingerprints."""
    unvisited = np.sort(unvisited)
    while len(unvisited) > 1:
        queue = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for source in queue:
            is_match = (
                np.bitwise_count((unvisited ^ source).view(np.uint64)) <= max_distance
            )
            targets = unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
            yield from zip(repeat(source), targets)
            if not len(unvisited):
                return
            queue.extend(targets)
