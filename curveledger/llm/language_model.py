"""Train a log-bilinear language model on a full corpus and use it to score documents.

Training runs for one epoch, split into a few rounds. In each round, every task trains a local model replica on its
own partition, and the replicas are then averaged, weighted by token count. Texts are never shuffled; only token
counts and weights are.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from curveledger.llm.batches import slices
from curveledger.llm.frames import select_texts
from curveledger.llm.log_bilinear import LogBilinear, ModelSettings
from curveledger.llm.text import (
    to_binary_column,
    from_binary_column,
    concat_ranges,
    segmented_sum,
)
from curveledger.llm.vocabulary import MAX_VOCAB_SIZE, Tokens, Vocabulary, count_tokens
from curveledger.session import materialize

# Number of shards the weights are split into. Each shard is aggregated independently.
_NUM_WEIGHT_SHARDS = 256

_WEIGHT_SHARD_SCHEMA = "stripe bigint, tokens bigint, weights binary"
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_model double, unlisted array<bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a fixed-size ``state`` and ``vocabulary``, plus a DataFrame of all token ``counts``."""

    settings: ModelSettings
    state: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


def train_language_model(
    documents: DataFrame,
    settings: ModelSettings = ModelSettings(),
    rounds: int = 3,
    listed: int = MAX_VOCAB_SIZE,
) -> LanguageModel:
    """Train on every row of ``documents`` (``doc_id``, ``text``). The ID is only used to assign a row to a round.

    Null text is treated as empty and contributes one end token. Duplicate rows are counted each time. Empty input
    yields a uniform model. Training is deterministic for a given partitioning of the input.
    """
    documents = select_texts(documents)
    vocabulary, counts_df = count_tokens(documents, settings.units, listed)
    state = LogBilinear(settings, vocabulary.shares).state
    for round_idx in range(rounds):
        texts_df = documents.filter(
            pmod(xxhash64("doc_id"), lit(rounds)) == round_idx
        ).select("text")
        state = _train_round(texts_df, settings, vocabulary, state)
    return LanguageModel(settings, state, vocabulary, counts_df)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``score``, the log10 probability of the full text, for each row of ``documents`` (``doc_id``, ``text``).

    ``base_score`` is the same measure under a unigram model with add-one smoothing. ``n_tokens`` counts the words plus
    the end token, ``n_known`` counts those seen in training, and ``train_tokens`` is the total training token count.
    Null text is treated as empty and has one token. Scores depend only on the text, so null IDs and duplicate rows
    are preserved. Other columns are ignored.
    """
    settings = model.settings
    state = model.state
    vocabulary = model.vocabulary

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(settings, vocabulary.shares, state)
        log_shares = np.log(vocabulary.shares)
        for batch in slices(batches, "text"):
            tokens = Tokens.of(batch["text"], vocabulary.spelling_groups)
            unit_ids, counts = vocabulary.look_up(tokens)
            log_probs = network.log_probabilities(
                _build_contexts(unit_ids, tokens.bounds, settings.context), unit_ids
            )
            oov_indices = np.flatnonzero(counts == 0)
            offsets = np.searchsorted(oov_indices, tokens.bounds).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.bounds),
                    "n_known": segmented_sum(counts > 0, tokens.bounds),
                    "log_counts": segmented_sum(np.log10(counts + 1), tokens.bounds),
                    "log_model": segmented_sum(
                        log_probs - log_shares[unit_ids], tokens.bounds
                    )
                    / math.log(10),
                    "unlisted": pa.ListArray.from_arrays(
                        offsets, tokens.hashes[oov_indices]
                    ),
                }
            )

    partial_df = select_texts(documents).mapInArrow(
        score_partition, _PARTIAL_SCORE_SCHEMA
    )
    # Materialize the generated row IDs before they are used, so a retry cannot change them.
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id()), "partial-scores"
    )
    oov_df = partial_df.select("row", explode("unlisted").alias("token")).join(
        model.counts.hint("shuffle_hash"), "token"
    )
    oov_df = oov_df.groupBy("row").agg(
        F.count("token").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare")
    )

    log_counts = col("log_counts") + coalesce("rare", lit(0.0))
    log_total = math.log10(vocabulary.total + vocabulary.distinct + 1)
    return partial_df.join(oov_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_model")).alias("score"),
    )


def _build_contexts(
    unit_ids: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return the ``length`` units before each token, left-padded with end tokens so contexts never span documents."""
    positions = concat_ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds))
    return np.column_stack(
        [
            np.where(positions > lag, np.roll(unit_ids, lag + 1), unit_ids[-1])
            for lag in range(length)
        ]
    )


def _train_round(
    texts_df: DataFrame,
    settings: ModelSettings,
    vocabulary: Vocabulary,
    state: np.ndarray,
) -> np.ndarray:
    shard_bounds = np.linspace(0, len(state), _NUM_WEIGHT_SHARDS + 1).astype(np.int64)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(settings, vocabulary.shares, state)
        num_tokens = 0
        for batch in slices(batches, "text"):
            tokens = Tokens.of(batch["text"], vocabulary.spelling_groups)
            unit_ids = vocabulary.look_up(tokens)[0]
            rng = np.random.default_rng(tokens.hashes.view(np.uint64).sum())
            network.train(
                _build_contexts(unit_ids, tokens.bounds, settings.context),
                unit_ids,
                rng,
            )
            num_tokens += len(unit_ids)
        if num_tokens:
            weights = to_binary_column(network.state, shard_bounds)
            yield pa.record_batch(
                {
                    "stripe": np.arange(_NUM_WEIGHT_SHARDS),
                    "tokens": [num_tokens] * _NUM_WEIGHT_SHARDS,
                    "weights": weights,
                }
            )

    shards_df = texts_df.mapInArrow(train_partition, _WEIGHT_SHARD_SCHEMA).repartition(
        "stripe"
    )
    averaged = (
        shards_df.mapInArrow(_average_weight_shards, _WEIGHT_SHARD_SCHEMA)
        .toArrow()
        .sort_by("stripe")
    )
    return (
        from_binary_column(averaged["weights"], np.float32)[0]
        if averaged.num_rows
        else state
    )


def _average_weight_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the token-weighted mean of each shard. Replicas are streamed, so memory does not grow with their count."""
    weighted_sums = defaultdict(float)
    token_counts = defaultdict(int)
    for batch in batches:
        for row in batch.to_pylist():
            weighted_sums[row["stripe"]] += (
                np.frombuffer(row["weights"], np.float32).astype(np.float64)
                * row["tokens"]
            )
            token_counts[row["stripe"]] += row["tokens"]
    if weighted_sums:
        means = [
            (weighted_sums[shard] / count).astype(np.float32).tobytes()
            for shard, count in token_counts.items()
        ]
        yield pa.record_batch(
            {
                "stripe": list(token_counts),
                "tokens": list(token_counts.values()),
                "weights": means,
            }
        )
