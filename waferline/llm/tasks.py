"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

S = TypeVar("S")
T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Return a getter that calls `factory(source)` once per Python worker and caches it across tasks.

    `source` is broadcast, so it must have a fixed size, such as a tokenizer definition.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def to_utf8_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about `size` bytes each, to bound memory for per-byte work."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def concat_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning the values and the range index of each value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    offsets = starts - (np.cumsum(lengths) - lengths)
    return np.arange(len(range_indices)) + offsets[range_indices], range_indices


def to_record_batches(
    records: Iterator[dict],
    schema: pa.Schema,
    estimate_bytes: Callable[[dict], int] = lambda record: 0,
) -> Batches:
    """Group records into batches of bounded size, using `estimate_bytes` to size large records."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += 1024 + estimate_bytes(record)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def iter_records(batches: Batches, at_once: int = 256) -> Iterator[dict]:
    """Yield the rows of `batches` as dictionaries, converting `at_once` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()
