"""Quality filtering using count-based heuristics and a likelihood ratio between trusted texts and the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets, and one multinomial over the buckets is fitted
to the trusted texts and one to the whole corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A document's score is its mean log-likelihood ratio per n-gram, compared to a fixed threshold.
Only bucket counts are shuffled, never the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from curveledger.llm.batches import slices
from curveledger.llm.frames import configure_arrow_batch_size, select_texts
from curveledger.llm.text import (
    Spans,
    Texts,
    is_duplicated,
    is_space,
    mix64,
    ngrams,
    is_run_start,
)
from curveledger.session import run_concurrently

NUM_HASH_BUCKETS = 1 << 16

# Characters that are common in markup and spam and rare in prose.
SYMBOLS = b"#*$%&|<>"

# Minimum length, in words, for a passage to count as repeated.
REPEAT_WINDOW = 8

_QUALITY_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, log_ratio double"
)

# Byte class lookup table: 0 is whitespace, 1 is alphanumeric or non-ASCII, and 2 is punctuation.
_BYTE_CLASSES = bytes(
    0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    for byte in map(int.to_bytes, range(256))
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. At the default log ratio, n-grams are about 25% less likely in trusted text."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.3


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    num_buckets: int = NUM_HASH_BUCKETS,
    prior: float = 4.0,
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``trusted`` to ``corpus``, fitted on every ``text`` in both.

    Both multinomials are smoothed with the same uniform weight, equivalent to ``prior`` trusted n-grams per bucket,
    so buckets with few observations stay near 0. Returns all zeros if either input has no words.
    """
    corpus_counts, trusted_counts = run_concurrently(
        corpus.sparkSession,
        lambda: _count_ngrams_by_bucket(corpus, num_buckets),
        lambda: _count_ngrams_by_bucket(trusted, num_buckets),
    )
    if not corpus_counts.any() or not trusted_counts.any():
        return np.zeros(num_buckets)
    return np.log(trusted_counts + prior) - np.log(
        corpus_counts * (trusted_counts.sum() / corpus_counts.sum()) + prior
    )


def evaluate_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and a pass/fail result for each row of ``documents`` (``doc_id``, ``text``).

    ``word_chars`` counts code points in words, and ``n_symbols`` counts occurrences of ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by repeated
    eight-word windows, compared by 64-bit hash. ``base_failed`` flags too few words or too many repeated words;
    ``kept`` requires passing both checks and the ``log_ratio`` threshold. All thresholds are inclusive.

    Null or empty texts have all counts 0 and fail. Long texts are not truncated. Each row is evaluated on its text
    alone, so null ids and duplicate rows pass through, and other columns are ignored.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            results = _compute_quality_results(
                Texts.of(batch["text"]), log_ratios, thresholds
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **results})

    return select_texts(documents).mapInArrow(evaluate_batches, _QUALITY_RESULT_SCHEMA)


def filter_by_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged and without a shuffle."""

    @arrow_udf("boolean")
    def passes_quality_checks(texts: pa.Array) -> pa.Array:
        chunks = (
            Texts.of(batch["text"])
            for batch in slices([pa.record_batch({"text": texts})], "text")
        )
        return pa.array(
            [
                passed
                for chunk in chunks
                for passed in _compute_quality_results(chunk, log_ratios, thresholds)[
                    "kept"
                ]
            ],
            "bool",
        )

    return configure_arrow_batch_size(documents).filter(passes_quality_checks("text"))


def _count_ngrams_by_bucket(documents: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(
                _hash_ngram_features(Texts.of(batch["text"]), num_buckets)[0],
                minlength=num_buckets,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
        )

    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(count_partition_ngrams, "bucket bigint, ngrams bigint")
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), num_buckets
    )


def _hash_ngram_features(
    texts: Texts, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram.

    A token is a run of word characters or of punctuation. All bigrams of two identical tokens share one bucket,
    since each is too rare on its own to signal repetitive text.
    """
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    run_starts = np.flatnonzero(is_run_start(byte_classes))
    token_runs = np.flatnonzero(byte_classes[run_starts])
    tokens = texts.spans(run_starts[token_runs], run_starts[token_runs + 1])
    unigrams = tokens.hashes()
    doc_indices = tokens.owners()
    bigrams, positions = ngrams(unigrams, doc_indices, 2)
    bigrams[unigrams[positions] == unigrams[positions + 1]] = 0
    bucket_ids = (np.concatenate([unigrams, bigrams]) >> 32) * np.uint64(
        num_buckets
    ) >> 32
    return bucket_ids.view(np.int64), np.concatenate(
        [doc_indices, doc_indices[positions]]
    )


def _compute_quality_results(
    texts: Texts, log_ratios: np.ndarray, thresholds: QualityThresholds
) -> dict[str, np.ndarray]:
    words = texts.words()
    n_words = words.counts
    n_repeat_words = _count_repeated_words(words)
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    features, doc_indices = _hash_ngram_features(texts, len(log_ratios))
    n_features = np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
    log_ratio = np.bincount(doc_indices, log_ratios[features], len(texts)) / n_features
    is_continuation_byte = (texts.data & 0xC0) == 0x80
    return {
        "n_words": n_words,
        "word_chars": np.diff(texts.bounds)
        - texts.count(is_space(texts.data) | is_continuation_byte),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(texts.lines(), words),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= thresholds.min_log_ratio),
        "log_ratio": log_ratio,
    }


def _count_duplicate_lines(lines: Spans, words: Spans) -> np.ndarray:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_codes = lines.strings().dictionary_encode().indices.to_numpy()
    sorted_keys = np.sort((lines.owners() << 32 | line_codes)[has_word])
    return np.bincount(
        sorted_keys[~is_run_start(sorted_keys)] >> 32, minlength=len(lines.counts)
    )


def _count_repeated_words(words: Spans) -> np.ndarray:
    doc_indices = words.owners()
    window_hashes, positions = ngrams(words.hashes(), doc_indices, REPEAT_WINDOW)
    window_hashes ^= mix64(doc_indices[positions])
    order = np.argsort(window_hashes)
    repeat_starts = positions[order[is_duplicated(window_hashes[order])]]
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.counts))
