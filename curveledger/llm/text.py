"""Vectorized word splitting, line splitting and hashing for Arrow text batches, without a Python object per word.

A word is a run of characters other than space and U+0009 to U+000D. Null texts are treated as empty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Spans up to this many bytes use a vectorized hash, eight bytes per step. Longer ones are rare and hashed individually.
_SHORT_SPAN = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into one hash, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count pair."""
    bounds = lengths_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segmented_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds. The last bound must equal ``len(values)``."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = bounds[1:] > bounds[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first entry is always true."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of values that occur more than once in a sorted array."""
    is_start = is_run_start(sorted_values)
    return ~(is_start & np.roll(is_start, -1))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose rows hold the raw bytes of the values between consecutive bounds."""
    offsets = (bounds * values.dtype.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row bounds of a column without nulls. Inverse of ``to_binary_column``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.dtype.itemsize


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint byte ranges of ``data``. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def strings(self) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_column(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        blocks = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            remaining_bytes = lengths[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining_bytes > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[span] : self.ends[span]]
            )
        return hashes


@dataclass(frozen=True)
class Texts:
    """A buffer of UTF-8 texts, each followed by a line feed. Text ``i`` starts at ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create an instance from a string or binary column."""
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = column.cast(pa.large_binary()).fill_null(empty)
        return cls(
            *from_binary_column(
                pc.binary_join_element_wise(filled, empty, line_feed), np.uint8
            )
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def ends(self) -> np.ndarray:
        """The end offset of each text, which is the position of its appended line feed."""
        return self.bounds[1:] - 1

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text, including its appended line feed."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(
            self.data | (is_upper.view(np.uint8) * np.uint8(0x20)), self.bounds
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build spans from the given byte ranges, assigning each to its text."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans of all words."""
        offsets = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        return self.spans(offsets[0::2].copy(), offsets[1::2].copy())

    def lines(self) -> Spans:
        """Return the spans of all lines, including empty ones, splitting only on line feeds."""
        ends = np.flatnonzero(self.data == 0x0A)
        return self.spans(np.concatenate([[0], ends + 1])[:-1], ends)


def ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every n-gram of ``width`` tokens that does not cross a text boundary."""
    window_hashes = hash_windows(hashes, width)
    positions = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[width - 1 :]
    )
    return window_hashes[positions], positions
