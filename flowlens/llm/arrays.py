"""Array helpers for vectorized text processing, in batches that bound per-task memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized element gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` on row boundaries so each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array that has no nulls."""
    binary_array = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
