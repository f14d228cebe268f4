"""Tests for tokenization and sequence packing: exact round trips, plan validity, and near-optimality."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curveledger.llm.configurations import solve_configuration_lp
from curveledger.llm.corpus import get_tokenizer_path
from curveledger.llm.linear_grouping import plan_packing, round_up_in_groups
from curveledger.llm.packing import assemble_sequences, pack_pieces
from curveledger.llm.tokens import Encoder, tokenize_and_split
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_sequences(plan):
    return max(
        (
            placement.first_sequence + placement.pieces // placement.each
            for placement in plan
        ),
        default=0,
    )


def assert_gapless(sequences, capacity):
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in map(sorted, sequences.values()):
        ends = np.cumsum([length for _, length in pieces]).tolist()
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\xa0　\x1c\x85aZ9é中😀.'-",
        "'s",
        "'LL",
        "  ",
        "́",
        "٣",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [
        ids.tolist() for ids in Encoder(tokenizer_json).encode(pa.array(texts))
    ] == [encoding.ids for encoding in expected]


def test_groups_have_equal_cardinality_and_round_up():
    members_by_size = round_up_in_groups({9: 1, 8: 4, 7: 1, 6: 2}, groups=3)
    expected = {9: [(9, 1), (8, 2)], 8: [(8, 2), (7, 1)], 6: [(6, 2)]}
    assert {
        size: list(members) for size, members in members_by_size.items()
    } == expected


def test_configuration_lp_reaches_known_optimum():
    demands = np.array([97, 610, 395, 211])
    configurations, amounts = solve_configuration_lp(
        np.array([45, 36, 31, 14]), demands, 100
    )
    assert amounts @ configurations == pytest.approx(demands)
    assert amounts.sum() == pytest.approx(452.25)


def test_configuration_lp_beats_best_fit_on_known_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(plan_packing(histogram, 100, small_share=1)) == 1100
    assert count_sequences(plan_packing(histogram, 100, small_share=0.2)) == 900


@settings(max_examples=150)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 25)),
    st.integers(1, 9),
    st.sampled_from([0.05, 0.2, 1 / 3]),
)
def test_plan_places_every_piece_once_without_gaps(histogram, num_groups, small_share):
    sequences = defaultdict(list)
    ranks = defaultdict(list)
    for placement in plan_packing(histogram, 40, num_groups, small_share):
        for i in range(placement.pieces):
            offset = placement.first_offset + i % placement.each * placement.length
            sequences[placement.first_sequence + i // placement.each].append(
                (offset, placement.length)
            )
            ranks[placement.length].append(placement.first_rank + i)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert_gapless(sequences, 40)


def test_plan_for_a_trillion_pieces_is_small_and_nearly_optimal():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1.1, 100_000).astype(int) % 2048 + 1
    )
    histogram = {
        length: count * 10_000_019
        for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(histogram, 2048)
    assert len(plan) < 20_000 and sum(placement.pieces for placement in plan) == sum(
        histogram.values()
    )
    assert (
        count_sequences(plan)
        < 1.002 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 127,
        " a" * 128,
        *(generate_text(seed, seed) for seed in range(90)),
    ]
    pieces_df = tokenize_and_split(
        with_colliding_columns(documents(spark, texts)),
        get_tokenizer_path(),
        128,
        end_id=0,
    )
    packed_df = pack_pieces(pieces_df, 128).cache()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    sequences = defaultdict(list)
    recovered = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(recovered[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 128
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        recovered[piece.doc_id] += ids_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    packed_df.unpersist()
    assert_gapless(sequences, 128)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert list(recovered.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_duplicate_rows_and_null_ids_are_all_packed(spark):
    pieces_df = tokenize_and_split(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, "a")]),
        get_tokenizer_path(),
        4,
        end_id=0,
    )
    input_df = with_colliding_columns(
        pieces_df.select("doc_id", "piece", "length").union(
            make_df(spark, PIECES_SCHEMA, [(2, 0, None), (3, 0, 0)])
        )
    )
    packed_df = pack_pieces(input_df, 4)
    assert collect_sorted(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    assert_columns_preserved(packed_df.drop("sequence_id", "offset"), input_df)


def test_document_copies_are_packed_into_different_sequences(spark):
    packed_df = pack_pieces(
        make_df(spark, PIECES_SCHEMA, [(doc_id, 0, 10) for doc_id in range(50)] * 2),
        100,
    )
    assignments = set(collect_sorted(packed_df, "doc_id", "sequence_id"))
    assert len(assignments) == 100 and {
        sequence_id for _, sequence_id in assignments
    } == set(range(10))


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), get_tokenizer_path(), 4, end_id=0),
            4,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, 9)]), 4)
