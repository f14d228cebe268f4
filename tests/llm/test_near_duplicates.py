"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curveledger.llm.frames import BROADCAST_ROWS_CONF_KEY
from curveledger.llm.minhash import MinHashScheme
from curveledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from curveledger.session import configured
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    lower_words_of,
    generate_text,
    with_colliding_columns,
)


def brute_force_clusters(texts, width):
    tokenized = map(lower_words_of, texts)
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = (
                labels
                if low == high
                else [low if label == high else label for label in labels]
            )
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_share_a_key_despite_evenly_spread_errors(
    errors,
):
    scheme = MinHashScheme(chunk_errors=errors)
    signatures = np.zeros((3, scheme.chunks, scheme.chunk_symbols), np.uint16)
    signatures[1:, :, : errors + 1] = 1
    signatures[1, 17, 0] = 0
    signatures = signatures.reshape(3, -1)
    base_keys, near_keys, far_keys = map(set, scheme.keys(signatures).tolist())
    assert (len(base_keys), len(base_keys & near_keys), len(base_keys & far_keys)) == (
        scheme.keys_per_signature,
        1,
        0,
    )
    assert scheme.are_close(signatures[:1], signatures).tolist() == [
        [True, True, False]
    ]


def test_signature_distances_follow_binomial_distribution():
    scheme = MinHashScheme(shingle_words=1)
    distances = []
    for seed in range(300):
        texts = [
            " ".join(f"{seed}.{n}" for n in range(start, start + 90))
            for start in (0, 10)
        ]
        left, right = scheme.signatures(scheme.shingle_sets(pa.array(texts)))
        distances.append(np.count_nonzero(left != right))
    assert np.mean(distances) == pytest.approx(0.2 * scheme.symbols, rel=0.03)
    assert np.var(distances) == pytest.approx(0.16 * scheme.symbols, rel=0.25)


def test_groups_match_brute_force_for_edge_cases_chains_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(300)]
    chained_texts = [
        " ".join(words[start : start + 100])
        for start in (70, 10, 50, 0, 30, 60, 20, 40, 200)
    ]
    short_texts = [
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
        "ONE",
        "é",
        "É",
        "x y x y",
        "y x y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        *chained_texts,
        *short_texts,
    ]
    assert collect_sorted(
        find_near_duplicate_groups(documents(spark, texts), MinHashScheme(2))
    ) == brute_force_clusters(texts, 2)


@pytest.mark.parametrize(
    ("width", "most_edits", "broadcast_rows"), [(2, 9, 0), (5, 4, 10_000)]
)
def test_large_cluster_near_threshold_matches_brute_force(
    spark, width, most_edits, broadcast_rows
):
    rng = random.Random(width)
    base_text = generate_text(0, 120)
    variants = [
        apply_random_edits(base_text, rng.randint(1, most_edits), rng)
        for _ in range(150)
    ]
    pairs = [
        apply_random_edits(generate_text(seed, 80), rng.randint(0, 3), rng)
        for seed in range(1, 40)
        for _ in range(2)
    ]
    texts = [
        *variants,
        *(apply_random_edits(text, 1, rng) for text in variants[:50]),
        *pairs,
        *[generate_text(99, 50)] * 100,
    ]
    rng.shuffle(texts)
    with configured(spark, {BROADCAST_ROWS_CONF_KEY: str(broadcast_rows)}):
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), MinHashScheme(width), tile_seats=12
        )
        assert collect_sorted(groups_df) == brute_force_clusters(texts, width)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (6, text + " end"),
        (7, None),
        (7, other_text),
        (8, other_text),
    ]
    input_df = with_colliding_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (None, text), (9, ""), (10, "")])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (5, text),
        (7, other_text),
        (9, ""),
        (10, ""),
    ]
    assert_columns_preserved(deduplicated_df, input_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
