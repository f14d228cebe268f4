"""Tests for longest previous factors and repeated-span removal against brute-force references."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curveledger.llm.repeated_spans import remove_repeated_spans
from curveledger.llm.suffixes import longest_previous_factors
from tests.builders import make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_colliding_columns,
)


def brute_force_repeated_spans(rows, min_length):
    ranked_rows = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank, results = {}, []
    for rank, doc_id, data in sorted(ranked_rows, key=lambda row: row[0]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_seen_rank.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                retained_bytes,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def assert_matches_brute_force(spark, rows, min_length=50, **options):
    result = remove_repeated_spans(
        with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        min_length,
        **options,
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_spans(rows, min_length), key=repr
    )
    return {row[0]: row[3] for row in actual}


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from(b"\0a\xff"), st.integers(0, 4)),
        min_size=6,
        max_size=60,
    )
)
def test_longest_previous_factors(byte_rank_pairs):
    data = bytes(byte for byte, _ in byte_rank_pairs)
    ranks = [rank for _, rank in byte_rank_pairs][:-5]
    suffixes = [(data[start : start + 6], rank) for start, rank in enumerate(ranks)]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other, other_rank in suffixes
                if other_rank < rank
            ),
            default=0,
        )
        for suffix, rank in suffixes
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(ranks)), np.array(ranks), 6
    )
    assert actual.tolist() == expected


def test_keeps_first_occurrence_and_requires_minimum_match_length(spark):
    passage = "".join(map(chr, range(40, 100)))
    rows = [
        (2, passage * 2),
        (3, f"é{passage[:50]}!{passage[:49]}"),
        (4, passage[:30]),
        (5, passage[30:]),
    ]
    assert assert_matches_brute_force(spark, rows) == {
        2: [],
        3: [(2, 52)],
        4: [],
        5: [],
    }


def test_handles_edge_case_texts_and_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (-5, "x" * 50),
        (99, generate_text(1, 30)),
        (99, generate_text(1, 30)),
        (None, generate_text(1, 40)),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (100, "\0" * 70),
            (101, "\0" * 60 + "\n"),
            (102, "\n" * 49),
            (103, "\n" * 51),
        ],
    )


@pytest.mark.parametrize(
    ("length", "crowded"), [(50, 1024), (50, 2), (16, 0), (131, 4)]
)
def test_handles_overlapping_excerpts_and_high_frequency_passage(
    spark, length, crowded
):
    rng = random.Random(length)
    source = generate_text(0, 3000)
    frequent_passage = generate_text(1, 40)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(4 * length)]

    texts = [
        sample_excerpt()
        + generate_text(n + 2, n % 9)
        + frequent_passage * (n % 3 == 0)
        + sample_excerpt() * rng.randint(1, 3)
        for n in range(240)
    ]
    assert_matches_brute_force(
        spark,
        list(zip(rng.sample(range(240), 240), texts)),
        length,
        block_bytes=8000,
        crowded=crowded,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows)
