"""NumPy and Arrow helpers for processing data within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Polynomial hash base: 2**64 divided by the golden ratio, an odd number.
HASH_BASE = 0x9E3779B97F4A7C15

_ROWS_PER_BATCH = 20_000


def hash_values(values: Collection[bytes | str]) -> np.ndarray:
    """Compute a 64-bit hash of each value."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
        hashes = left * np.uint64(pow(HASH_BASE, span, 2**64))
        hashes += right
        return hashes

    return _rolling_reduce(values * np.uint64(HASH_BASE), width, combine_hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values."""
    return _rolling_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def concatenated_ranges(starts: np.ndarray, stops: np.ndarray | int) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], starts, [len(values)]])
        if len(values)
        else np.zeros(1, int)
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array slices into binary values, which Spark transfers without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets. Inverse of ``pack_binary``."""
    chunks = column.to_pylist()
    values = np.frombuffer(b"".join(chunks), dtype)
    return values, np.cumsum([0, *map(len, chunks)]) // values.itemsize


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def merge_batches(parts: Iterable[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Coalesce small dicts of column arrays into larger Arrow batches."""
    for chunk in chunk_by_size(
        parts, lambda part: 1 + max(map(len, part.values())), _ROWS_PER_BATCH
    ):
        yield pa.record_batch(
            {name: np.concatenate([p[name] for p in chunk]) for name in chunk[0]}
        )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(vectors), -1)


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce sliding windows by doubling up to ``width``; the last step's halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values
