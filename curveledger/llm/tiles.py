"""Compare documents in bounded-size tiles to avoid materializing a row per document pair.

A tile assignment places a document on side 0 or 1 of a tile. A two-sided tile compares one side with the other, and
a one-sided tile is compared with itself. Documents that already share a ``component_id`` are skipped. If the
assignments include the index ``key`` they were grouped by, pairs that also share a smaller key are deferred to it.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curveledger.llm.batches import find_run_bounds, slices, iter_complete_groups
from curveledger.llm.frames import materialize_with_count, join_on_id
from curveledger.llm.minhash import MinHashScheme
from curveledger.llm.text import from_binary_column


def find_verified_links(
    assignments: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return links (``doc_id``, ``other_id``) between components, as a spanning forest of each tile's similar pairs.

    ``assignments`` has columns ``tile``, ``side``, ``key``, ``doc_id``, ``component_id`` and ``signature``.
    Signatures are compared first, so text is joined only for rows that belong to a candidate pair.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches, "tile"):
            signatures = from_binary_column(table["signature"], np.uint16)[0].reshape(
                -1, scheme.symbols
            )
            has_candidate = np.zeros(table.num_rows, bool)
            for left, right, pair_mask in _iter_candidate_pairs(
                table, signatures, scheme
            ):
                has_candidate[left[pair_mask.any(axis=1)]] = has_candidate[
                    right[pair_mask.any(axis=0)]
                ] = True
            yield from table.drop_columns("signature").filter(
                has_candidate
            ).to_batches()

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(slices(batches, "text"), "tile"):
            components = table["component_id"].to_numpy()
            shingle_sets = scheme.shingle_sets(table["text"])
            labels = components.copy()
            for left, right, pair_mask in _iter_candidate_pairs(
                table, scheme.signatures(shingle_sets), scheme
            ):
                _merge_similar(labels, shingle_sets, left, right, pair_mask, scheme)
            is_merged = labels != components
            yield pa.record_batch(
                {"doc_id": components[is_merged], "other_id": labels[is_merged]}
            )

    assignments = assignments.select(
        "tile", "side", "key", "doc_id", "component_id", "signature"
    )
    assignments, count = materialize_with_count(
        _partition_by_tile(assignments).mapInArrow(
            filter_candidates, assignments.drop("signature").schema
        ),
        "close-seats",
    )
    return _partition_by_tile(join_on_id(texts, assignments, count)).mapInArrow(
        verify_candidates, "doc_id bigint, other_id bigint"
    )


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return assignments.repartition("tile").sortWithinPartitions(
        "tile", "side", "doc_id"
    )


def _iter_candidate_pairs(
    assignments: pa.Table, signatures: np.ndarray, scheme: MinHashScheme
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's left and right row indices and a boolean matrix of the pairs with similar signatures."""
    sides = assignments["side"].to_numpy()
    components = assignments["component_id"].to_numpy()
    for start, end in pairwise(
        find_run_bounds(assignments["tile"].to_numpy()).tolist()
    ):
        split = start + sides[start:end].searchsorted(1)
        left = np.arange(start, split)
        right = np.arange(split if split < end else start, end)
        pair_mask = scheme.are_close(signatures[left], signatures[right])
        pair_mask &= (components[left, None] != components[right]) & (
            left[:, None] < right
        )
        if not pair_mask.any():
            continue
        if (key := assignments["key"][start].as_py()) is not None:
            keys, (left_idx, right_idx) = scheme.keys(
                signatures[start:end]
            ), np.nonzero(pair_mask)
            left_keys = keys[left[left_idx] - start]
            right_keys = keys[right[right_idx] - start]
            pair_mask[left_idx, right_idx] = ~(
                (left_keys == right_keys) & (left_keys < key)
            ).any(axis=1)
        yield left, right, pair_mask


def _merge_similar(
    labels: np.ndarray,
    shingle_sets: list,
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    scheme: MinHashScheme,
) -> None:
    """Merge a tile's similar rows under their smallest label, in place, skipping pairs that are already connected."""
    tile_labels = labels[left[0] : right[-1] + 1]
    for row, is_candidate in zip(left, pair_mask):
        for other in right[is_candidate & (labels[right] != labels[row])]:
            if labels[other] != labels[row] and scheme.are_similar(
                shingle_sets[row], shingle_sets[other]
            ):
                min_label, max_label = sorted(labels[[row, other]])
                tile_labels[tile_labels == max_label] = min_label
