"""Join, union and projection helpers shared by the other operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.session import create_small_df

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 2% at 30 million keys.
BLOOM_WORDS = 1 << 22
BLOOM_BITS_PER_KEY = 4

# A key is skewed if it exceeds ``ROWS_PER_PART`` rows, estimated by sampling one row in ``SAMPLE_STEP``.
ROWS_PER_PART = 200_000
SAMPLE_STEP = 100
MAX_BUSY_KEYS = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST({name} AS {type_name}) AS {name}"
            for name, type_name in columns.items()
        )
    )


def estimate_skewed_keys(
    rows: DataFrame, keys: Sequence[Column | str], row_id: Column | str
) -> dict[int, int]:
    """Map the ``xxhash64`` of the most skewed keys to their estimated salt bucket counts. Triggers a Spark job.

    Use the estimate only for partitioning; results must not depend on it. Sampling is a filter on
    ``row_id``, so Spark can push it down through upstream joins and windows.
    """
    return dict(
        rows.filter(F.xxhash64(row_id) % SAMPLE_STEP == 0)
        .groupBy(F.xxhash64(*keys))
        .agg(F.ceil(F.count("*") * SAMPLE_STEP / ROWS_PER_PART).alias("parts"))
        .filter("parts > 1")
        .orderBy(F.desc("parts"))
        .take(MAX_BUSY_KEYS)
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, tolerating heavily skewed join keys.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Aggregating by the join key just
    before or after the join silently disables this. Casting string keys to binary gives the same
    matches, but forces dedicated shuffles for the join.

    AQE only splits partitions of hundreds of compressed megabytes, which take gigabytes to sort.
    If skew is expected, set ``spread_by`` to a column that distinguishes the rows to enable salting.
    This eagerly runs ``estimate_skewed_keys``, including on null keys. If any keys are skewed, their rows
    are salted, their lookup rows are replicated per salt bucket, and only the lookup side is held in memory.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table has no broadcast
    hint: Spark broadcasts it only if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(table.dtypes)
    key_aliases = {key: f"_wanted_{key}" for key in keys}

    def cast_join_key(column: str, key: str) -> Column:
        cast_type = "binary" if dtypes[key] == "string" else dtypes[key]
        return F.expr(f"CAST({column} AS {cast_type})")

    key_exprs = [cast_join_key(key, key) for key in keys]
    if spread_by and (skewed_keys := estimate_skewed_keys(rows, key_exprs, spread_by)):
        bucket_counts = F.broadcast(
            create_small_df(
                rows.sparkSession, skewed_keys.items(), "_hash bigint, _parts bigint"
            )
        )
        num_buckets = F.coalesce("_parts", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_bucket_counts = df.join(
                bucket_counts, F.xxhash64(*key_exprs) == F.col("_hash"), "left"
            )
            return with_bucket_counts.withColumn("_part", salt).drop("_hash", "_parts")

        salted_rows = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_buckets))
        replicated_lookup = add_salt(
            table, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return lookup_join(
            salted_rows, replicated_lookup.hint("shuffle_hash"), [*keys, "_part"], how
        ).drop("_part")

    condition = reduce(
        operator.and_,
        (
            cast_join_key(key, key) == cast_join_key(key_aliases[key], key)
            for key in keys
        ),
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    table: DataFrame, key: str, filter_df: DataFrame, filter_key: str
) -> DataFrame:
    """Filter ``table`` to the keys in ``filter_df``, plus a few false positives, without shuffling it.

    Use this before joining a batch to a much larger table. It builds a Bloom filter from the keys and
    broadcasts only the nonzero words. The broadcast is capped at ``BLOOM_WORDS`` pairs of numbers
    regardless of key count; a saturated filter only raises the false positive rate.
    """

    def word_index_expr(column: str) -> str:
        return f"pmod(xxhash64({column}), {BLOOM_WORDS})"

    def bitmask_expr(column: str) -> str:
        positions = (
            f"int(shiftright(xxhash64({column}), {58 - 6 * n}) & 63)"
            for n in range(BLOOM_BITS_PER_KEY)
        )
        return " | ".join(f"shiftleft(1L, {position})" for position in positions)

    bloom = filter_df.groupBy(F.expr(f"{word_index_expr(filter_key)} AS _word")).agg(
        F.expr(f"bit_or({bitmask_expr(filter_key)}) AS _bits")
    )
    return table.join(
        F.broadcast(bloom),
        F.expr(
            f"{word_index_expr(key)} = _word AND ({bitmask_expr(key)}) & ~_bits = 0"
        ),
        "left_semi",
    )
