"""Token counts for a training corpus, and the mapping from tokens to a language model's vocabulary units.

Tokens are ASCII-lowercased words, followed by one end token per text, and are identified by 64-bit hashes. The most
frequent tokens each get a dedicated unit. Every other token is bucketed into a shared unit by its first two bytes,
and takes a share of that unit's probability proportional to its count plus one (add-one smoothing). One extra
pseudocount is reserved for unseen tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from curveledger.llm.batches import find_run_bounds, slices
from curveledger.llm.text import Texts, mix64
from curveledger.session import materialize

# Counts for this many tokens are shipped with every task. Any other token is too rare to be a hot key in a join.
MAX_VOCAB_SIZE = 1 << 18

END = 0

_COUNT_BATCH_BYTES = 8 << 20


class Tokens(NamedTuple):
    """A tokenized batch of texts: each token's hash and spelling group (prefix bucket), and each text's offsets."""

    hashes: np.ndarray
    spellings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, spelling_groups: int) -> "Tokens":
        """Tokenize a column of texts."""
        words = Texts.of(texts).lowered().words()
        second_bytes = np.where(
            words.ends - words.starts > 1, words.data[words.starts + 1], 0
        )
        group_by_prefix = (
            (mix64(np.arange(1 << 16)) % spelling_groups)
            .astype(np.int32)
            .reshape(256, 256)
        )
        return cls(
            np.insert(words.hashes().view(np.int64), words.bounds[1:], END),
            np.insert(
                group_by_prefix[words.data[words.starts], second_bytes],
                words.bounds[1:],
                0,
            ),
            words.bounds + np.arange(len(words.bounds)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """Corpus statistics shipped to tasks: ``total`` and ``distinct`` token counts, and the most frequent tokens.

    ``shares`` holds the smoothed count of each unit; the last ``spelling_groups`` units are the shared ones.
    """

    total: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    spelling_groups: int

    @property
    def own_units(self) -> int:
        """The number of units reserved for individual tokens."""
        return len(self.shares) - self.spelling_groups

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. The count is 0 for out-of-vocabulary tokens."""
        ranks = self._index.get_indexer(tokens.hashes)
        units = np.where(
            (ranks >= 0) & (ranks < self.own_units),
            ranks,
            self.own_units + tokens.spellings,
        )
        return units, np.append(self.counts, 0)[ranks]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


def count_tokens(
    documents: DataFrame, num_units: int, max_vocab_size: int = MAX_VOCAB_SIZE
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary of the ``text`` column, and a distributed table of all counts (``token``, ``count``)."""
    num_groups = max(num_units // 4, 1)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _COUNT_BATCH_BYTES):
            tokens = Tokens.of(batch["text"], num_groups)
            order = np.argsort(tokens.hashes)
            bounds = find_run_bounds(tokens.hashes[order])
            unique_indices = order[bounds[:-1]]
            yield pa.record_batch(
                {
                    "token": tokens.hashes[unique_indices],
                    "spelling": tokens.spellings[unique_indices],
                    "count": np.diff(bounds),
                }
            )

    partial_counts = documents.select("text").mapInArrow(
        count_per_batch, "token bigint, spelling int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token", "spelling").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    top_tokens = counts.orderBy(desc("count"), "token").limit(max_vocab_size).toArrow()
    hashes, spellings, top_counts = (column.to_numpy() for column in top_tokens.columns)
    group_stats = (
        counts.groupBy("spelling").agg(F.sum("count"), count(lit(1))).toArrow()
    )
    group_ids, totals, distinct_counts = (
        column.to_numpy() for column in group_stats.columns
    )

    dedicated_counts = top_counts[: num_units - num_groups] + 1.0
    shared_counts = (
        1
        + np.bincount(group_ids, totals + distinct_counts, num_groups)
        - np.bincount(spellings[: len(dedicated_counts)], dedicated_counts, num_groups)
    )
    padding = np.full(num_units - num_groups - len(dedicated_counts), 1e-9)
    smoothed_counts = np.concatenate([dedicated_counts, padding, shared_counts])
    vocabulary = Vocabulary(
        int(totals.sum()),
        int(distinct_counts.sum()),
        hashes,
        top_counts,
        smoothed_counts,
        num_groups,
    )
    return vocabulary, counts.select("token", "count")
