"""Conversions between Arrow batches and flat NumPy arrays, in bounded-size blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2**18


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_to_bytes`. Offsets count elements of `data`, which may be multi-byte."""
    buffers = [(offsets * data.itemsize).astype(np.int64), np.ascontiguousarray(data)]
    large_binary = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return large_binary.cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sliding_value_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one fixed-width value starting at each byte."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, np.ascontiguousarray(data), strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_bounded_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive runs into slices that exceed `size` by at most their last run's length."""
    boundaries = [*find_run_starts(offsets[:-1] // size).tolist(), len(offsets) - 1]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about `size` bytes of `text`."""
    for batch in batches:
        for row_slice in iter_bounded_slices(flatten_to_bytes(batch["text"])[1], size):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_starts(pending[key].to_numpy())[-1]
        if last_group_start:
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = BLOCK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF to blocks of non-null texts, cast to binary."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(flatten_to_bytes(texts)[1], size):
                yield kernel(texts[row_slice])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        text.cast("binary")
    )
