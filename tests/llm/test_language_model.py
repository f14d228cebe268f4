"""Tests for the language model: normalisation, held-out performance, and counts against a Python reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from curveledger.llm.language_model import score_documents, train_language_model
from curveledger.llm.log_bilinear import LogBilinear, ModelSettings
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_words_of,
    generate_text,
    with_colliding_columns,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    classes=8, members=8, dimensions=8, batch_tokens=256, learning_rate=0.2
)


def generate_cyclic_text(seed, num_words=200):
    """Generate synthetic text that cycles through 30 words, with a 10% chance of a random jump at each step."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < num_words:
        word_ids.append(
            rng.randrange(30) if rng.random() < 0.1 else (word_ids[-1] + 1) % 30
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_probabilities_over_all_units_sum_to_one():
    rng = np.random.default_rng(0)
    unit_counts = rng.integers(1, 99, SMALL_MODEL_SETTINGS.units).astype(float)
    network = LogBilinear(SMALL_MODEL_SETTINGS, unit_counts)
    contexts = np.full((SMALL_MODEL_SETTINGS.units, SMALL_MODEL_SETTINGS.context), 7)
    assert np.exp(
        network.log_probabilities(contexts, np.arange(SMALL_MODEL_SETTINGS.units))
    ) == pytest.approx(unit_counts / unit_counts.sum())
    network.train(
        np.full((5000, SMALL_MODEL_SETTINGS.context), 7), np.full(5000, 21), rng
    )
    trained_probs = np.exp(
        network.log_probabilities(contexts, np.arange(SMALL_MODEL_SETTINGS.units))
    )
    assert trained_probs.sum() == pytest.approx(1, abs=1e-5)
    assert trained_probs[21] > 0.9


def test_learned_word_order_generalizes_to_held_out_text(spark):
    model = train_language_model(
        documents(spark, [generate_cyclic_text(seed) for seed in range(300)]),
        SMALL_MODEL_SETTINGS,
    )
    held_out = generate_cyclic_text(-1)
    shuffled = " ".join(random.Random(0).sample(held_out.split(), 200))
    ordered_row, shuffled_row = (
        score_documents(documents(spark, [held_out, shuffled]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 2 * ordered_row.score


def test_unigram_scores_use_all_counts_with_truncated_vocabulary(spark):
    train_texts = [*EDGE_CASE_TEXTS, "One ONE one", generate_text(1, 300)]
    texts = [*train_texts, generate_text(2, 300), "never seen"]
    model = train_language_model(
        documents(spark, train_texts), SMALL_MODEL_SETTINGS, rounds=1, listed=50
    )
    counts = Counter(
        token for text in train_texts for token in [*lower_words_of(text), " "]
    )
    assert model.vocabulary.shares.sum() == pytest.approx(
        counts.total() + len(counts) + SMALL_MODEL_SETTINGS.units // 4
    )
    scored_rows = (
        score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row, text in zip(scored_rows, texts, strict=True):
        token_counts = [counts[token] for token in [*lower_words_of(text), " "]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_score_depends_only_on_text(spark):
    rows = [
        (1, generate_cyclic_text(1)),
        (1, generate_cyclic_text(1)),
        (2, generate_cyclic_text(2, 77)),
        (None, generate_cyclic_text(1)),
        (3, None),
    ]
    input_df = with_colliding_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1)
    )
    scores = collect_sorted(
        score_documents(
            input_df, train_language_model(input_df, SMALL_MODEL_SETTINGS, rounds=1)
        ),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, _ in scores] == [None, 1, 1, 2, 3]
    assert [score for _, score in scores[:3]] == pytest.approx([scores[0][1]] * 3)


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    model = train_language_model(documents(spark, []), SMALL_MODEL_SETTINGS, rounds=1)
    assert score_documents(documents(spark, []), model).isEmpty()
    (row,) = score_documents(documents(spark, ["two words"]), model).collect()
    assert row[1:] == (3, 0, 0, 0.0, pytest.approx(3 * math.log10(1 / 16)))
