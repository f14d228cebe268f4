"""Compute shingle sets, b-bit MinHash signatures and index keys for multi-index Hamming search.

A signature has one b-bit symbol per hash function (Li and Koenig, "b-Bit Minwise Hashing", 2010). Signatures are
compared by Hamming distance over their symbols and split into chunks. If two signatures differ in at most
``chunks * (chunk_errors + 1) - 1`` symbols, then by the pigeonhole principle some chunk differs in at most
``chunk_errors`` (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each chunk emits one
key per combination of ``chunk_errors`` masked symbols, so every such pair is guaranteed to share a key.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from curveledger.llm.text import (
    Texts,
    lengths_to_bounds,
    mix64,
    is_run_start,
    hash_windows,
)


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash parameters and operations for near-duplicate detection.

    With the defaults, signatures have 192 symbols and match up to a Hamming distance of 63. The false negative
    probability is 1e-5 at a Jaccard similarity of 0.8 and 2e-10 at 0.85. Each index key covers five symbols.
    """

    shingle_words: int = 5
    min_similarity_percent: int = 80
    bits: int = 16
    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self):
        if not (
            1 <= self.bits <= 16
            and 0 <= self.chunk_errors < self.chunk_symbols
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "A symbol has 1 to 16 bits, a key needs a symbol, and a shingle needs a word."
            )

    @property
    def symbols(self) -> int:
        """Number of symbols per signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        """Number of index keys per signature."""
        return self.chunks * comb(self.chunk_symbols, self.chunk_errors)

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than ``shingle_words`` is treated as a single shingle, unless it has no words.
        """
        words = Texts.of(texts).lowered().words()
        word_hashes = words.hashes()
        shingle_hashes = hash_windows(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    hash_windows(word_hashes[start:end], max(end - start, 1))
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per shingle set. The signature of an empty set is not meaningful."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_bounds(sizes)[:-1][sizes > 0]
        # The shingle hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        min_hashes = np.empty((self.symbols, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(
            min_hashes,
            mix64(np.arange(1, self.symbols + 1)).astype(np.uint32) | np.uint32(1),
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(shingle_sets), self.symbols), np.uint16)
        signatures[sizes > 0] = (min_hashes.T >> 1) & ((1 << self.bits) - 1)
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature."""
        hashes = mix64(signatures + (np.arange(1, self.symbols + 1) << 16)).reshape(
            -1, self.chunks, self.chunk_symbols
        )
        chunk_sums = hashes.sum(axis=2)
        masks = combinations(range(self.chunk_symbols), self.chunk_errors)
        return np.hstack(
            [chunk_sums - hashes[:, :, list(mask)].sum(axis=2) for mask in masks]
        ).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) signature pairs within ``max_distance``."""
        return (left[:, None] != right).sum(
            axis=2, dtype=np.uint16
        ) <= self.max_distance

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two non-empty shingle sets meets the threshold."""
        if 100 * min(len(left), len(right)) < self.min_similarity_percent * max(
            len(left), len(right)
        ):
            return False
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.min_similarity_percent * (
            len(left) + len(right) - intersection_size
        )
