"""Tests for the vectorized text and batch helpers against Python references."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curveledger.llm.batches import (
    deserialize_records,
    slices,
    serialize_records,
    iter_complete_groups,
)
from curveledger.llm.text import Texts
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

texts = st.lists(st.none() | st.text(" \t\n\r\x00\xa0aB😀", max_size=90), max_size=6)


def group_spans_by_text(spans):
    decoded = [span.decode() for span in spans.strings().to_pylist()]
    return [decoded[start:end] for start, end in pairwise(spans.bounds)]


@settings(max_examples=200)
@given(texts)
def test_word_and_line_splitting_matches_python_reference(input_texts):
    batch = Texts.of(pa.array(["sliced off", *input_texts], pa.string())[1:])
    assert group_spans_by_text(batch.words()) == [
        split_words(text) for text in input_texts
    ]
    assert group_spans_by_text(batch.lines()) == [
        (text or "").split("\n") for text in input_texts
    ]


def test_word_hashes_are_consistent_and_do_not_collide():
    similar_words = " ".join(
        "a" * length + suffix for length in range(80) for suffix in ("a", "b", "\x00")
    )
    words = Texts.of(pa.array([*EDGE_CASE_TEXTS, similar_words, similar_words])).words()
    pairs = set(zip(words.strings().to_pylist(), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slices_preserve_all_rows_and_limit_byte_size():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 3})
    chunks = [
        chunk["text"].to_pylist() for chunk in slices([batch, batch[:0]], "text", 1000)
    ]
    assert sum(chunks, []) == EDGE_CASE_TEXTS * 3
    assert max(sum(len(text or "") for text in chunk[1:]) for chunk in chunks) <= 1000


@settings(max_examples=200)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    actual = [
        list(group)
        for table in iter_complete_groups(batches, "key")
        for _, group in groupby(table["key"].to_pylist())
    ]
    assert actual == [list(group) for _, group in groupby(keys)]


def test_serialized_records_round_trip_grouped_by_destination():
    serialized = serialize_records(
        np.arange(5, dtype=np.int16), np.array([70_000, 2, 70_000, 0, 2])
    )
    records = [
        deserialize_records(serialized.slice(row, 1), np.int16).tolist()
        for row in range(3)
    ]
    assert dict(zip(serialized["destination"].to_pylist(), records)) == {
        0: [3],
        2: [1, 4],
        70_000: [0, 2],
    }
