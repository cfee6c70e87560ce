"""NumPy helpers for hashing and ragged arrays, stored as a flat array split into runs by ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute an order-sensitive hash of each pair of unsigned 64-bit integers."""
    hashes = first * _GOLDEN_GAMMA + second
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_runs(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run with ``ufunc`` (a sum by default), returning 0 for empty runs."""
    result = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def translate_bytes(table: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Compute ``table[content]`` for a table of 256 bytes or booleans, faster than indexing."""
    return np.frombuffer(content.tobytes().translate(table.tobytes()), table.dtype)


def set_bits(bitmap: np.ndarray, indices: np.ndarray) -> None:
    """Set the given bits of a byte array in place, using ``numpy.packbits`` bit order."""
    np.bitwise_or.at(
        bitmap, indices >> 3, np.uint8(0x80) >> (indices & 7).astype(np.uint8)
    )


def get_bits(bitmap: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return whether each given bit is set, using the same bit order as ``set_bits``."""
    return bitmap[indices >> 3] << (indices & 7).astype(np.uint8) >= 0x80


def from_strings(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, treating nulls as empty."""
    column = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each run."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def characters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split an Arrow string column into a flat array of characters and its offsets."""
    content, _ = from_strings(strings)
    utf32 = content.tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<U1"), lengths_to_offsets(
        pc.utf8_length(strings).fill_null(0).to_numpy()
    )
