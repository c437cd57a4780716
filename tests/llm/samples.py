"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runtime.session import create_small_df

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score",
    "kept",
    "digest",
    "doc_key",
    "fingerprint",
    "bucket",
    "start",
    "length",
    "rank",
    "home",
    "group",
    "part",
    "ids",
    "target",
    "weight",
    "copies",
    "spans",
    "n_words",
    "message",
    "level",
    "_value",
    "a.b",
)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_schema`` columns, plus the clashing columns."""
    return with_clashing_columns(
        create_small_df(
            spark,
            rows,
            ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
        )
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and non-ASCII texts, a duplicate row, a duplicate ID and a null ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, random_text(9004, 40_000)),
        (9005, "Ünï çödé 日本語 🙂 \x00 end " * 12),
        (9006, random_text(9006, 80)),
        (9006, random_text(9006, 80)),
        (9007, random_text(9007, 60)),
        (9007, random_text(9008, 60)),
        (None, random_text(9009, 60)),
        (-(2**62), "One"),
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with ``sort_rows``."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` for a deterministic, null-safe order."""
    return sorted(rows, key=repr)
