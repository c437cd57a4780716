"""Utilities for processing text batches in Python inside Spark tasks, with bounded memory."""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import scratch_folder

# Intermediate arrays are many times larger than the input text, so Spark batches are processed in slices.
SLICE_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")
_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so executors can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    zip_name = f"{_PACKAGE.name}-modules.zip"
    folder.publish(zip_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_app_ids.add(sc.applicationId)


def with_text_fields(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], list[tuple]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``batch_fn``, which maps a batch of UTF-8 texts to one tuple per text."""
    ship_package(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_text_fields(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for batch in slice_by_bytes(texts, slice_bytes)
                for row in batch_fn(batch)
            ],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it when filtering on its result.
    fields_udf = F.arrow_udf(compute_text_fields, struct_type).asNondeterministic()
    struct_col = f"_{uuid.uuid4().hex}"
    output_cols = {name: F.col(struct_col)[name] for name in struct_type.names}
    return (
        docs.withColumn(struct_col, fields_udf(text_bytes()))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = flatten(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield consecutive chunks of about ``SLICE_BYTES``, splitting only before ASCII whitespace."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + SLICE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as a flat NumPy array of ``dtype``, plus the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def unflatten(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild an Arrow binary array from the output of ``flatten`` without copying ``items``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to strings. Invalid bytes become replacement characters."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, plus each repetition's zero-based position."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
