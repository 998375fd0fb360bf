"""NumPy views of Arrow columns for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# 2**64 divided by the golden ratio: the standard odd multiplier for hashing.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Build from a string or binary column with no nulls, reinterpreting its bytes as `dtype`."""
        column = _to_contiguous(column.cast(pa.large_binary()))
        if len(column) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a column of numeric lists, treating null lists as empty."""
        column = _to_contiguous(column)
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_item(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per element in that row."""
        return np.repeat(row_values, self.lengths())

    def remaining(self) -> np.ndarray:
        """Return the number of elements from each position to the end of its row, inclusive."""
        return self.per_item(self.offsets[1:]) - np.arange(len(self.values))

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self) -> np.ndarray:
        """Sum each row independently, so floating-point results are unaffected by other rows."""
        return np.bincount(self.per_item(np.arange(len(self))), self.values, len(self))

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the given values and the same row offsets."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate rows `row_offsets[i]:row_offsets[i + 1]` into output row i."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values in each row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(sorted_rows.changes())

    def changes(self) -> np.ndarray:
        """Return a mask of the elements that start a row or differ from the previous element."""
        is_boundary = np.ones(len(self.values) + 1, bool)
        is_boundary[1:-1] = self.values[1:] != self.values[:-1]
        is_boundary[self.offsets] = True
        return is_boundary[:-1]

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), pa.array(self.values)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ragged_arange(lengths: np.ndarray) -> RaggedArray:
    """Return a ragged array in which row i is `arange(lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), offsets
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def leading_bytes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the `width` most significant bytes of 64-bit integers as order-preserving byte strings."""
    return values.astype(">u8").view("S8").astype(f"S{width}")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
