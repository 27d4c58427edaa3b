"""Executor-side helpers for Arrow text batches: size limits, zero-copy splitting and array compression."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

BoundaryFn = Callable[[np.ndarray], np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Partition ``sizes`` into index ranges, each totalling at most ``target_size`` plus the size of its last item."""
    offsets = lengths_to_offsets(sizes)
    n_ranges = offsets[-1] // target_size + 1
    split_points = np.searchsorted(
        offsets[:-1], np.arange(n_ranges) * (offsets[-1] / n_ranges)
    )
    return pairwise(np.unique([*split_points, len(sizes)]).tolist())


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array. This is the inverse of :func:`get_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that each hold at most ``max_bytes`` of ``column``, plus one value."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.diff(get_bytes_and_offsets(batch[column])[1])
            yield from (
                batch.slice(start, stop - start)
                for start, stop in split_ranges_by_size(sizes, max_bytes)
            )
    release_memory()


def release_memory() -> None:
    """Return unused Arrow memory to the OS.

    Arrow's pool retains freed memory and Spark keeps idle Python workers alive, so their peak usage would add up.
    """
    pa.default_memory_pool().release_unused()


def split_texts(
    texts: pa.Array, boundary_fn: BoundaryFn
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte flagged by ``boundary_fn``. Return all chunks in order and the count per text.

    Chunks are never empty, and concatenating a text's chunks reproduces the text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return from_bytes(data, splits, pa.large_string()).dictionary_encode(), np.diff(
        np.searchsorted(splits, offsets)
    )


def shift_mask(mask: np.ndarray, shift: int) -> np.ndarray:
    """Shift a boolean mask right by ``shift`` positions (left if negative), padding with False."""
    padding = np.zeros(abs(shift), bool)
    return (
        np.concatenate([padding, mask])[: len(mask)]
        if shift > 0
        else np.concatenate([mask, padding])[-shift:]
    )


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays into a single blob, byte-shuffling them first to improve the compression ratio."""
    planes = [
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T.tobytes()
        for array in arrays
    ]
    lengths = np.array([len(array) for array in arrays], np.int64)
    return zstandard.compress(b"".join([lengths.tobytes(), *planes]), 1)


def decompress_arrays(compressed: bytes, *dtypes: DTypeLike) -> list[np.ndarray]:
    """Restore the arrays serialized by :func:`compress_arrays`."""
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    arrays, start = [], 8 * len(dtypes)
    for length, dtype in zip(
        data[:start].view(np.int64), map(np.dtype, dtypes), strict=True
    ):
        planes = data[start : start + length * dtype.itemsize].reshape(
            dtype.itemsize, length
        )
        arrays.append(np.stack(list(planes), axis=1).view(dtype).ravel())
        start += planes.size
    return arrays
