"""Exact substring deduplication across documents using a partitioned suffix array.

Shuffling every suffix would move many times the corpus size, so suffixes are partitioned by anchor (see ``segments``)
and shuffled as segments. Documents are compressed and hash-partitioned into blocks of a few megabytes, which are
processed in three passes:

1. Emit each block's anchors and find those that occur more than once. Only suffixes with these anchors can repeat.
2. Shuffle the deduplicated segments of those anchors. Each partition sorts its suffixes, builds their
   longest-previous-factor array, and returns the positions whose factor spans a full window.
3. Remove the bytes covered by those windows.

Hashes are used only for partitioning. Matching compares the actual bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from curveledger.llm.batches import (
    RECORD_BLOB_SCHEMA,
    build_record_array,
    find_run_bounds,
    slices,
    serialize_records,
)
from curveledger.llm.frames import (
    hash_partition_id,
    compute_num_partitions,
    select_texts,
)
from curveledger.llm.segments import DeduplicatedSegments, Segments, Windows
from curveledger.llm.suffixes import longest_previous_factors
from curveledger.llm.text import (
    Texts,
    to_binary_column,
    from_binary_column,
    lengths_to_bounds,
    is_run_start,
    concat_ranges,
    segmented_sum,
)

BLOCK_BYTES = 4 << 20

# An anchor in more distinct segments than this is hot: its windows are partitioned individually to avoid skew.
HOT_ANCHOR_THRESHOLD = 1024

_ANCHOR_VARIANT_DTYPE = np.dtype([("anchor", "<u4"), ("variant", "<u2")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("crowded", "?")])
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("count", "u1")])

_MESSAGE_SCHEMA = f"{RECORD_BLOB_SCHEMA}, sender bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"


def remove_repeated_spans(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove spans of at least ``min_length`` bytes that also occur in a document with a smaller ``doc_id``.

    For each row of ``documents`` (``doc_id``, ``text``), returns its UTF-8 length ``n_bytes``, the maximal ``removed``
    spans (end-exclusive), and the ``kept`` bytes, which may start or end mid-character. Matches are computed on the
    original input and never cross document boundaries; repeats within a single document are preserved.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Other columns are ignored. Empty input returns an empty result.
    """
    texts = select_texts(documents).withColumn("text", col("text").cast("binary"))
    total_bytes = texts.agg(F.sum(coalesce(length("text"), lit(0)) + 8)).first()[0] or 0
    job = _SpanDedupJob(
        Windows(min_length),
        compute_num_partitions(texts, total_bytes, block_bytes),
        crowded,
    )
    with_block_ids = texts.withColumn(
        "block", hash_partition_id(job.parts, "doc_id", "text")
    )
    blocks = with_block_ids.mapInArrow(_compress_texts, with_block_ids.schema).groupBy(
        "block"
    )

    anchors = blocks.applyInArrow(
        lambda key, block: job.announce(key, block), _MESSAGE_SCHEMA
    )
    shared_anchors = anchors.groupBy("destination").applyInArrow(
        lambda key, messages: job.find_shared(key, messages), _MESSAGE_SCHEMA
    )
    with_shared_anchors = blocks.cogroup(shared_anchors.groupBy("destination"))
    segments = with_shared_anchors.applyInArrow(
        lambda key, block, messages: job.send_segments(key, block, messages),
        _MESSAGE_SCHEMA,
    )
    matches = segments.groupBy("destination").applyInArrow(
        lambda key, messages: job.find_matches(key, messages), _MESSAGE_SCHEMA
    )
    replies = shared_anchors.withColumn("is_match", lit(False)).union(
        matches.withColumn("is_match", lit(True))
    )
    with_replies = blocks.cogroup(replies.groupBy("destination"))
    return with_replies.applyInArrow(
        lambda block, messages: job.cut_out(block, messages), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SpanDedupJob:
    """Executor-side steps. ``parts`` is the number of blocks, of anchor partitions and of suffix partitions."""

    windows: Windows
    parts: int
    crowded: int

    def announce(self, key: tuple, block: pa.Table) -> pa.Table:
        """Emit a block's (anchor, short segment hash) pairs, each at most twice, which is enough to detect a repeat."""
        _, texts, segments = self._open(block)
        variants = self.windows.content_hashes(texts.data, segments) >> 48
        variant_keys = np.sort(segments.anchors >> 16 << 16 | variants)
        variant_keys = np.concatenate(
            [variant_keys[:2], variant_keys[2:][variant_keys[2:] != variant_keys[:-2]]]
        )
        anchor_ids, partitions = self._address(variant_keys)
        return _serialize_messages(
            key,
            build_record_array(
                _ANCHOR_VARIANT_DTYPE,
                len(variant_keys),
                anchor=anchor_ids,
                variant=variant_keys & 0xFFFF,
            ),
            partitions,
        )

    def find_shared(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Find the anchors that occur more than once in this partition and route them back to their source blocks."""
        records, senders = _deserialize_messages(messages, _ANCHOR_VARIANT_DTYPE)
        variant_keys = records["anchor"].astype(np.int64) << 16 | records["variant"]
        order = np.argsort(variant_keys)
        variant_keys = variant_keys[order]
        bounds = find_run_bounds(variant_keys >> 16)
        anchor_counts = np.diff(bounds)
        is_hot = np.repeat(
            segmented_sum(is_run_start(variant_keys), bounds) > self.crowded,
            anchor_counts,
        )
        shared_indices = np.flatnonzero(np.repeat(anchor_counts > 1, anchor_counts))
        replies = build_record_array(
            _SHARED_ANCHOR_DTYPE,
            len(shared_indices),
            anchor=variant_keys[shared_indices] >> 16,
            crowded=is_hot[shared_indices],
        )
        return _serialize_messages(key, replies, senders[order[shared_indices]])

    def send_segments(
        self, key: tuple, block: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        """Emit a block's distinct segments that have shared anchors."""
        _, texts, segments = self._open(block)
        distinct = self._fold_shared(texts, segments, shared_anchors)[-1].distinct
        rows = self.windows.rows(texts.data, distinct)
        records = build_record_array(
            self._segment_record,
            len(rows),
            row=rows,
            doc_id=distinct.doc_ids,
            start=distinct.starts,
        )
        return _serialize_messages(key, records, self._address(distinct.anchors)[1])

    def find_matches(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Return the runs of windows in this partition that also occur in an earlier document."""
        records, senders = _deserialize_messages(messages, self._segment_record)
        data = records["row"].ravel()
        row_bytes = self.windows.row_bytes
        window_length = self.windows.length
        starts = np.arange(len(records)) * row_bytes
        counts = records["row"][:, -1].astype(np.int64)
        deduped = self.windows.fold(
            data, Segments(starts, counts, np.zeros_like(starts), records["doc_id"])
        )
        positions = deduped.distinct.windows()
        doc_ids = np.repeat(deduped.distinct.doc_ids, deduped.distinct.counts)
        match_mask = np.zeros(len(data), bool)
        match_mask[positions] = (
            longest_previous_factors(data, positions, doc_ids, window_length)
            == window_length
        )
        deduped.unfold(match_mask)

        starts, ends = _runs(match_mask)
        row_indices, offsets = np.divmod(starts, row_bytes)
        runs = build_record_array(
            _MATCH_DTYPE,
            len(row_indices),
            start=records["start"][row_indices] + offsets,
            count=ends - starts,
        )
        return _serialize_messages(key, runs, senders[row_indices])

    def cut_out(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Remove the bytes covered by matched windows from a block's documents."""
        doc_ids, texts, segments = self._open(block)
        is_match = replies["is_match"].to_numpy()
        runs = _deserialize_messages(replies.filter(is_match), _MATCH_DTYPE)[0]
        match_mask = np.zeros(len(texts.data), bool)
        match_mask[concat_ranges(runs["start"], runs["count"])] = True
        for deduped in reversed(
            self._fold_shared(texts, segments, replies.filter(~is_match))
        ):
            deduped.unfold(match_mask)
        return _remove_matched_windows(doc_ids, texts, match_mask, self.windows.length)

    @property
    def _segment_record(self) -> np.dtype:
        return np.dtype(
            [("row", "u1", self.windows.row_bytes), ("start", "<u4"), ("doc_id", "<i8")]
        )

    def _open(self, block: pa.Table) -> tuple[pa.ChunkedArray, Texts, Segments]:
        """Sort, decompress and segment a block. Sorting keeps byte offsets stable across passes and task retries."""
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = Texts.of(
            pa.array(
                map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist()),
                pa.binary(),
            )
        )
        doc_sort_keys = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return block["doc_id"], texts, self.windows.segments(texts, doc_sort_keys)

    def _address(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's 32-bit partition-local id and its partition."""
        anchor_ids, partitions = np.divmod((anchors >> 16).view(np.int64), self.parts)
        return anchor_ids & 0xFFFFFFFF, partitions

    def _fold_shared(
        self, texts: Texts, segments: Segments, messages: pa.Table
    ) -> list[DeduplicatedSegments]:
        """Deduplicate segments with shared anchors, then split hot segments into windows and deduplicate those."""
        shared_anchors, senders = _deserialize_messages(messages, _SHARED_ANCHOR_DTYPE)
        shared_keys = senders << 32 | shared_anchors["anchor"]

        def has_anchor_in(candidates: Segments, anchor_keys: np.ndarray) -> np.ndarray:
            anchor_ids, partitions = self._address(candidates.anchors)
            return pc.is_in(
                partitions << 32 | anchor_ids, pa.array(anchor_keys)
            ).to_numpy(zero_copy_only=False)

        deduped_segments = self.windows.fold(
            texts.data, segments.take(has_anchor_in(segments, shared_keys))
        )
        is_hot = has_anchor_in(
            deduped_segments.distinct, shared_keys[shared_anchors["crowded"]]
        )
        hot_windows = deduped_segments.distinct.take(is_hot).cut(1)
        hot_windows = hot_windows._replace(
            anchors=self.windows.content_hashes(texts.data, hot_windows)
        )
        deduped_windows = self.windows.fold(texts.data, hot_windows)
        distinct = Segments(
            *map(
                np.concatenate,
                zip(deduped_segments.distinct.take(~is_hot), deduped_windows.distinct),
            )
        )
        return [deduped_segments, deduped_windows._replace(distinct=distinct)]


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts with zstd: blocks stay on disk for the whole job, and Spark's shuffle codec does poorly on prose."""
    compress = zstandard.ZstdCompressor().compress
    for batch in slices(batches, "text"):
        compressed = pa.array(
            [compress(text or b"") for text in batch["text"].to_pylist()], pa.binary()
        )
        yield batch.set_column(batch.schema.get_field_index("text"), "text", compressed)


def _serialize_messages(
    key: tuple, records: np.ndarray, destinations: np.ndarray
) -> pa.Table:
    blobs = serialize_records(records, destinations)
    return blobs.append_column("sender", pa.repeat(key[0], blobs.num_rows))


def _deserialize_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    records, bounds = from_binary_column(messages["records"], dtype)
    return records, np.repeat(messages["sender"].to_numpy(), np.diff(bounds))


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return run_bounds[0::2], run_bounds[1::2]


def _remove_matched_windows(
    doc_ids: pa.ChunkedArray, texts: Texts, match_mask: np.ndarray, window_length: int
) -> pa.Table:
    removal_mask = match_mask.copy()
    run_ends = _runs(match_mask)[1]
    for offset in range(window_length - 1):
        removal_mask[run_ends + offset] = True
    removed = texts.spans(*_runs(removal_mask))
    n_bytes = texts.ends - texts.bounds[:-1]
    n_kept = n_bytes - segmented_sum(removed.ends - removed.starts, removed.bounds)
    doc_starts = texts.bounds[removed.owners()]
    spans = pa.StructArray.from_arrays(
        [removed.starts - doc_starts, removed.ends - doc_starts], ["start", "end"]
    )
    removal_mask[texts.ends] = True
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": n_bytes,
            "kept": to_binary_column(
                texts.data[~removal_mask], lengths_to_bounds(n_kept)
            ),
            "removed": pa.ListArray.from_arrays(removed.bounds.astype(np.int32), spans),
        }
    )
