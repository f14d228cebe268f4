"""Tokenize documents and split the token IDs into pieces that fit in a training sequence."""

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from curveledger.llm.batches import find_run_bounds, slices
from curveledger.llm.frames import select_texts
from curveledger.llm.text import (
    Texts,
    to_binary_column,
    lengths_to_bounds,
    is_space,
    concat_ranges,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts with a word or whitespace run longer than this many bytes skip the tiktoken fast path.
_LONG_RUN = 2000


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    split_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``end_id``, and split into pieces of up to ``max_length``.

    Only a document's first piece can be shorter than ``max_length``. ``piece`` is the zero-based index, ``start`` is
    the token offset, and ``ids`` holds ``length`` token IDs as little-endian uint32 values. ``tokenizer_path`` points
    to a ``tokenizers`` file, which is read where the job is submitted and serialized with the tasks. If
    ``split_special_tokens`` is set, special token strings in the input are tokenized as ordinary text.

    A null or empty text produces one piece containing only ``end_id``. Null document IDs and duplicate rows are
    preserved, and other columns are ignored.
    """
    encoder = Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), split_special_tokens
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            encoded = encoder.encode(batch["text"])
            doc_lengths = np.array([len(token_ids) for token_ids in encoded])
            token_ids = np.insert(
                np.concatenate(encoded), np.cumsum(doc_lengths), end_id
            )
            yield _build_piece_batch(
                batch["doc_id"], token_ids, doc_lengths + 1, max_length
            )

    return select_texts(documents).mapInArrow(tokenize_batches, PIECE_SCHEMA)


class Encoder:
    """Encode texts to the same token IDs that the ``tokenizers`` library produces for a tokenizer file.

    Plain byte-level BPE uses ``tiktoken``, which computes the same IDs from the same vocabulary several times faster.
    Texts with a special token or a very long run fall back to ``tokenizers`` because the libraries differ on them.
    """

    def __init__(self, tokenizer_json: str, split_special_tokens: bool = False):
        self._definition = tokenizer_json
        self._split_special_tokens = split_special_tokens
        config = json.loads(tokenizer_json)
        self._special_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = _extract_merge_ranks(config)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        texts = texts.fill_null("")
        return [
            (
                self._fast.encode_to_numpy(text)
                if use_fast_path
                else self._encode_by_file(text)
            )
            for text, use_fast_path in zip(texts.to_pylist(), self._is_plain(texts))
        ]

    def _encode_by_file(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _is_plain(self, column: pa.Array) -> np.ndarray:
        use_fast_path = np.full(len(column), self._ranks is not None)
        for token in self._special_tokens:
            use_fast_path &= ~pc.match_substring(column, token).to_numpy(
                zero_copy_only=False
            )
        texts = Texts.of(column)
        run_bounds = find_run_bounds(is_space(texts.data))
        long_runs = np.flatnonzero(np.diff(run_bounds) > _LONG_RUN)
        for first, last in zip(
            texts.owner_of(run_bounds[long_runs]),
            texts.owner_of(run_bounds[long_runs + 1] - 1),
        ):
            use_fast_path[first : last + 1] = False
        return use_fast_path

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._split_special_tokens
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs if the tokenizer is plain byte-level BPE with IDs in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE") or any(
        unsupported_options
    ):
        return None
    # The vocabulary encodes printable bytes as themselves and all other bytes as code points starting at U+0100.
    printable = sorted(ord(char) for char in ByteLevel.alphabet() if ord(char) < 256)
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable)), 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    token_ids = [
        model["vocab"].get(token) for token in [*ByteLevel.alphabet(), *merged_tokens]
    ]
    if None in token_ids or any(
        prev_id >= next_id for prev_id, next_id in pairwise(token_ids[256:])
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in [*ByteLevel.alphabet(), *merged_tokens]
    }


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_column(
                token_ids.astype("<u4", copy=False), lengths_to_bounds(lengths)
            ),
        }
    )
