"""Render conversations as training text with a loss mask, validated by round-trip parsing.

A single shuffle sorts the turns by conversation. Tasks stream the turns and emit very long conversations in multiple
parts, so no conversation has to fit in memory. Conversations large enough to be hot keys are split across tasks.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from curveledger.llm.batches import slices
from curveledger.llm.chat_grammar import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    GrammarError,
    Turn,
)
from curveledger.operators.skew import HotKeys

PART_CHARS = 1 << 18

_ROWS_PER_BATCH = 128

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "part": "int64",
        "text": "string",
        "loss_spans": pa.list_(pa.struct({"start": "int64", "end": "int64"})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "n_turns": "int64",
        "turns_sha256": "string",
        "loss_chars": "int64",
        "loss_sha256": "string",
        "formatted_chars": "int64",
    }
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one ``text`` per conversation and ``part``.

    ``loss_spans`` holds the half-open code point ranges of the text from ``trained_roles``. A part contains whole
    turns and ends once it reaches ``part_chars`` characters. Concatenating parts in ``part`` order gives the full
    conversation. Parts are numbered from 0 unless the conversation is split across tasks (``is_spread``).

    Turns are sorted by ``turn`` (nulls last), role and text; duplicates are kept. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input produces
    empty output.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _iter_conversations(batches):
            remaining_turns = (Turn(row["role"], row["text"]) for row in rows)
            part_index = 0
            while part := _render_part(
                remaining_turns, template, trained_roles, part_chars
            ):
                yield conv_id, part_index, *part
                part_index += 1

    def render_partitions(
        partitioned_df: DataFrame, part_id: Column, is_spread: bool
    ) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
        parts = sorted_df.mapInArrow(
            lambda batches: _to_record_batches(
                render_batches(batches), _FORMATTED_SCHEMA
            ),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
        return parts.withColumns({"part": part_id, "is_spread": lit(is_spread)})

    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text"]
    normalized_turns = turns.select(
        col("conv_id").cast("bigint"), "turn", "role", "text"
    ).fillna({"role": "", "text": ""})
    return HotKeys.find(["conv_id"], normalized_turns).apart(
        lambda regular_df: render_partitions(
            regular_df.repartition("conv_id"), col("part"), is_spread=False
        ),
        lambda skewed_df: render_partitions(
            skewed_df.repartitionByRange(*sort_keys),
            monotonically_increasing_id(),
            is_spread=True,
        ),
        normalized_turns,
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the rendered text and return per-conversation counts and digests of the result.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes the
    unescaped text under the loss mask. Hashing is sequential, so the parts of a conversation split across tasks are
    shuffled to one partition and streamed. All other parts must still be contiguous and in order, as returned by
    ``format_conversations``.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in _iter_conversations(batches):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part_index, part in enumerate(parts):
                if part["part"] != part_index and not part["is_spread"]:
                    raise ValueError(
                        f"The parts of conversation {conv_id} are not together and in order."
                    )
                turns, text = template.parse(part["text"]), part["text"]
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    colocated_parts = (
        formatted_df.where("is_spread")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    parts = (
        formatted_df.where("NOT is_spread")
        .union(colocated_parts)
        .select(*_FORMATTED_SCHEMA.names, "is_spread")
    )
    return parts.mapInArrow(
        lambda batches: _to_record_batches(compute_digests(batches), _DIGEST_SCHEMA),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def _render_part(
    turns: Iterator[Turn],
    template: ChatTemplate,
    trained_roles: Collection[str],
    part_chars: int,
) -> tuple[str, list[tuple[int, int]]] | None:
    """Render the next part and return its text and loss spans, or None if ``turns`` is exhausted."""
    source_turns = []
    fragments = []
    loss_spans = []
    length = 0
    while length < max(part_chars, 1) and (turn := next(turns, None)):
        prefix, content, suffix = template.render(turn)
        start = length + len(prefix)
        if turn.role in trained_roles:
            loss_spans.append((start, start + len(content)))
        source_turns.append(turn)
        fragments += [prefix, content, suffix]
        length = start + len(content) + len(suffix)
    text = "".join(fragments)
    if not template.reads_back(text, source_turns):
        raise GrammarError("The template's marks run into each other between turns.")
    return (text, loss_spans) if source_turns else None


def _iter_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby(
        (row for batch in slices(batches, "text") for row in batch.to_pylist()),
        itemgetter("conv_id"),
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )
