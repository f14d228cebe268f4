"""Tests for quality rules against a Python reference and likelihood-ratio scoring of unlabelled texts.

All texts are synthetic.
"""

from collections import Counter

import numpy as np
import pytest

from curveledger.llm.quality import (
    QualityThresholds,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)
from tests.builders import make_df, get_physical_plan, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)

ZERO_WEIGHTS = np.zeros(16)
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split() for _ in range(4)),
]


def compute_expected_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_counts_match_python_reference(spark):
    ngram = "a b c d e f g h "
    filler = [f"w{i}" for i in range(56)]
    at_limit, over_limit = (ngram * 3 + " ".join(filler[:count]) for count in (56, 55))
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        at_limit,
        over_limit,
        " ".join(filler[:19]),
        " ".join(filler[:20]),
        "<a|b> & #1",
    ]
    actual = collect_sorted(
        evaluate_quality(documents(spark, texts), ZERO_WEIGHTS).drop("log_ratio")
    )
    assert actual == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-5:-1]] == [True, False, False, True]


def test_keeps_unlabelled_clean_texts_and_rejects_corrupted_texts(spark):
    texts = [generate_text(seed, 150) for seed in range(200)]
    texts += [
        TEXT_CORRUPTIONS[seed % 4](generate_text(seed, 150)) for seed in range(200, 240)
    ]
    corpus_df = documents(spark, texts)
    quality_df = evaluate_quality(
        corpus_df, fit_log_ratios(corpus_df, corpus_df.filter("doc_id < 80"))
    )
    assert collect_sorted(quality_df, "doc_id", "base_failed", "kept") == [
        (n, False, n < 200) for n in range(240)
    ]


def test_score_is_a_mean_and_threshold_is_inclusive(spark):
    quality_df = evaluate_quality(
        documents(spark, [generate_text(0, 30), generate_text(1, 3000)]),
        ZERO_WEIGHTS - 0.5,
        QualityThresholds(20, 30, -0.5),
    )
    assert collect_sorted(quality_df, "log_ratio", "kept") == [(-0.5, True)] * 2


@pytest.mark.parametrize("texts", [[], [None, generate_text(0, 30)]])
def test_only_count_based_rules_apply_without_trusted_texts(spark, texts):
    corpus_df = documents(spark, texts)
    log_ratios = fit_log_ratios(corpus_df, corpus_df.limit(0))
    assert not log_ratios.any()
    assert collect_sorted(evaluate_quality(corpus_df, log_ratios), "kept") == [
        (bool(text),) for text in texts
    ]


def test_filter_preserves_duplicates_null_ids_and_columns_without_shuffle(spark):
    valid_text = generate_text(0, 30)
    input_df = with_colliding_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [
                (1, valid_text),
                (1, valid_text),
                (None, valid_text),
                (2, None),
                (3, "short"),
            ],
        )
    )
    filtered_df = filter_by_quality(input_df, ZERO_WEIGHTS)
    assert collect_sorted(filtered_df, "doc_id", "text") == [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
    ]
    assert collect_sorted(
        evaluate_quality(input_df, ZERO_WEIGHTS).filter("kept"), "doc_id"
    ) == [(None,), (1,), (1,)]
    assert_columns_preserved(filtered_df, input_df)
    assert "Exchange" not in get_physical_plan(filtered_df)
