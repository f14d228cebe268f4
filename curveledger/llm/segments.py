"""Split texts into segments so that suffixes with a common prefix can be sorted in the same partition.

A window is the first ``length`` bytes of a suffix. Its anchor (minimizer) is the minimum hash of its substrings of
half that length, so identical windows have the same anchor regardless of position (Roberts et al., "Reducing Storage
Requirements for Biological Sequence Comparison", 2004). Adjacent windows usually share an anchor, and each such run
forms a segment.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curveledger.llm.batches import find_run_bounds
from curveledger.llm.text import (
    Texts,
    to_binary_column,
    uint64_windows,
    mix64,
    is_run_start,
    concat_ranges,
)

_WINDOWS_PER_STEP = 1 << 15


class Segments(NamedTuple):
    """Runs of ``counts`` consecutive windows beginning at ``starts``, with their anchors and document IDs."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray

    def take(self, indexer: np.ndarray) -> "Segments":
        """Select segments by boolean mask or index array."""
        return Segments(*(column[indexer] for column in self))

    def windows(self) -> np.ndarray:
        """Return the start position of every window."""
        return concat_ranges(self.starts, self.counts)

    def cut(self, max_windows: int) -> "Segments":
        """Split the segments so that each has at most ``max_windows`` windows."""
        num_splits = -(-self.counts // max_windows)
        parents = self.take(np.repeat(np.arange(len(num_splits)), num_splits))
        offsets = concat_ranges(np.zeros_like(num_splits), num_splits) * max_windows
        return parents._replace(
            starts=parents.starts + offsets,
            counts=np.minimum(parents.counts - offsets, max_windows),
        )


class DeduplicatedSegments(NamedTuple):
    """Segments split into first occurrences (``distinct``), duplicates (``copies``) and each copy's ``original``."""

    distinct: Segments
    copies: Segments
    original: Segments

    def unfold(self, matched: np.ndarray) -> None:
        """Flag duplicate windows that occur in an earlier document, in place, given the flags for distinct windows."""
        is_later_doc = np.repeat(
            self.copies.doc_ids > self.original.doc_ids, self.copies.counts
        )
        matched[self.copies.windows()] = is_later_doc | matched[self.original.windows()]


@dataclass(frozen=True)
class Windows:
    """Segmentation over sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 16 <= self.length <= 500:
            raise ValueError("Repeats can be matched from a length of 16 to 500 bytes.")

    @property
    def anchor_length(self) -> int:
        """Length of an anchor substring in bytes."""
        return self.length // 16 * 8

    @property
    def per_segment(self) -> int:
        """Maximum windows per segment, which is the number that can contain the same anchor occurrence."""
        return self.length - self.anchor_length + 1

    @property
    def row_bytes(self) -> int:
        """Row width in bytes needed to store any segment and its window count."""
        return self.length + self.per_segment

    def segments(self, texts: Texts, doc_ids: np.ndarray) -> Segments:
        """Group windows into segments, excluding windows that cross a text boundary."""
        minimizers = self._least_hashes(texts.data)
        first_invalid = np.maximum(texts.ends - self.length + 1, texts.bounds[:-1])
        minimizers[concat_ranges(first_invalid, texts.bounds[1:] - first_invalid)] = 0
        bounds = find_run_bounds(minimizers)
        is_valid = minimizers[bounds[:-1]] != 0
        starts = bounds[:-1][is_valid]
        runs = Segments(
            starts,
            np.diff(bounds)[is_valid],
            mix64(minimizers[starts]),
            doc_ids[texts.owner_of(starts)],
        )
        return runs.cut(self.per_segment)

    def content_hashes(self, data: np.ndarray, segments: Segments) -> np.ndarray:
        """Hash each segment's prefix and suffix. With the anchor between them, they identify it almost uniquely."""
        blocks = uint64_windows(data)
        hashes = np.zeros(len(segments.starts), np.uint64)
        suffix_starts = segments.starts + segments.counts + self.per_segment - 2
        for offset in range(0, self.anchor_length, 8):
            hashes = mix64(
                mix64(hashes + blocks[segments.starts + offset])
                + blocks[suffix_starts + offset]
            )
        return hashes

    def rows(self, data: np.ndarray, segments: Segments) -> np.ndarray:
        """Encode each segment as a zero-padded, fixed-width row with its window count in the last byte."""
        padded = np.concatenate([data, np.zeros(self.row_bytes, np.uint8)])
        rows = sliding_window_view(padded, self.row_bytes)[segments.starts]
        rows *= np.tri(
            self.per_segment + 1, self.row_bytes, self.length - 2, np.uint8
        ).take(segments.counts, axis=0)
        rows[:, -1] = segments.counts
        return rows

    def fold(self, data: np.ndarray, segments: Segments) -> DeduplicatedSegments:
        """Deduplicate byte-identical segments, keeping the one with the lowest document ID as the original."""
        rows = to_binary_column(
            self.rows(data, segments).ravel(),
            np.arange(len(segments.starts) + 1) * self.row_bytes,
        )
        content_ids = rows.dictionary_encode().indices.to_numpy()
        order = np.lexsort((segments.doc_ids, content_ids))
        is_first = is_run_start(content_ids[order])
        originals = order[is_first]
        duplicates = order[~is_first]
        return DeduplicatedSegments(
            segments.take(originals),
            segments.take(duplicates),
            segments.take(originals[content_ids[duplicates]]),
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the minimizer hash of the window at each position. Hashes are never 0."""
        blocks = uint64_windows(np.concatenate([data, np.zeros(self.length, np.uint8)]))
        multipliers = mix64(np.arange(1, self.anchor_length // 8 + 1)) | np.uint64(1)
        minimizers = np.empty(len(data), np.uint64)
        for start in range(0, len(data), _WINDOWS_PER_STEP):
            chunk = blocks[
                start : min(start + _WINDOWS_PER_STEP, len(data)) + self.length - 8
            ].copy()
            chunk ^= chunk >> 32
            count = len(chunk) - self.anchor_length + 8
            hashes = sum(
                chunk[8 * step : 8 * step + count] * factor
                for step, factor in enumerate(multipliers)
            )
            width = 1
            while width < self.per_segment:
                step = min(width, self.per_segment - width)
                hashes = np.minimum(hashes[:-step], hashes[step:])
                width = width + step
            minimizers[start : start + _WINDOWS_PER_STEP] = hashes | np.uint64(1)
        return minimizers
