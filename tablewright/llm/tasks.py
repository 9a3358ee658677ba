"""Helpers for running vectorised text functions inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.shipping import distribute_package

# Process texts in blocks of about this size so that their arrays fit in the CPU cache.
BLOCK_BYTES = 2**18

Built = TypeVar("Built")

_worker_cache: dict[tuple[Callable, str], object] = {}


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to one of the same length."""
    distribute_package(spark)
    return arrow_udf(with_memory_release(func), result_type)


def with_memory_release(func: Callable) -> Callable:
    """Wrap ``func`` to run ``release_memory`` after each call."""

    def wrapper(*args):
        result = func(*args)
        release_memory()
        return result

    return wrapper


def release_memory() -> None:
    """Release unused Arrow memory so the process does not hold its peak during later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_or_build_cached(factory: Callable[[str], Built], definition: str) -> Built:
    """Return ``factory(definition)``, reused across tasks via a single-entry worker cache."""
    if (factory, definition) not in _worker_cache:
        _worker_cache.clear()
        release_memory()
        _worker_cache[factory, definition] = factory(definition)
    return _worker_cache[factory, definition]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Like ``make_arrow_udf``, but call ``func`` on blocks of texts with nulls as empty strings."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in blocks(texts.fill_null(""))])

    return make_arrow_udf(spark, apply_to_blocks, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the column values of each row. Intended for expensive per-row work."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Python objects use far more memory than Arrow data, so convert one slice at a time.
            step = max(len(batch) * 4 * BLOCK_BYTES // max(batch.nbytes, 1), 1)
            for start in range(0, len(batch), step):
                columns = (
                    column.to_pylist() for column in batch.slice(start, step).columns
                )
                if rows := [row for values in zip(*columns) for row in func(*values)]:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return map_batches(df, apply_to_rows, schema)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``block_bytes`` without splitting any text."""
    return (texts[start:end] for start, end in _block_bounds(texts, block_bytes))


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``block_bytes`` of data in ``column``."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _block_bounds(batch[column], block_bytes)
        )


def _block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    # Add a fixed overhead, since even an empty text uses memory in per-row arrays.
    starts = offsets_of(pc.binary_length(texts).to_numpy() + 64)[:-1]
    return pairwise(run_bounds(starts // block_bytes) if len(texts) else (0, 0))


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, followed by the final end index."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``values`` at element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Inverse of ``binary_array``."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
