"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Group the representatives into buckets by index key; ``minhash`` explains why similar signatures must share
   a key.
3. Compare each document within a random slice of its largest buckets. This takes linear time and connects most
   of each near-duplicate group.
4. Compare, in tiles, all pairs that share a bucket and are not yet connected. This step alone would find every link.

Candidate pairs are filtered by signature distance, then verified on the full shingle sets. No bucket is capped or
skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from curveledger.llm.batches import (
    RECORD_BLOB_SCHEMA,
    deserialize_records,
    build_record_array,
    slices,
    serialize_records,
)
from curveledger.llm.components import connected_components
from curveledger.llm.frames import (
    broadcast_if_small,
    materialize_with_count,
    hash_partition_id,
    deduplicate_by_id,
    compute_num_partitions,
    select_texts,
    with_group_total,
    filter_by_ids,
)
from curveledger.llm.minhash import MinHashScheme
from curveledger.llm.text import (
    to_binary_column,
    from_binary_column,
    is_duplicated,
    mix64,
    is_run_start,
)
from curveledger.llm.tiles import find_verified_links
from curveledger.session import materialize

# Approximate number of documents per tile side. A long document takes one extra slot per ``_SHINGLES_PER_SLOT``.
TILE_SLOTS = 128
_SHINGLES_PER_SLOT = 2048

# A bucket's documents are compared against a whole component only if it is at most this many times the bucket's size.
_MAX_LARGEST_COMPONENT_RATIO = 16

_POSTING_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("shared", "?")])
_POSTINGS_PER_PARTITION = 500_000


def find_near_duplicate_groups(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    tile_seats: int = TILE_SLOTS,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    ``documents`` must have ``doc_id`` and ``text``; other columns are ignored. Texts are compared in full with ASCII
    letters lowercased, and the similarity threshold is inclusive. Texts that are null or have no words never match.
    Rows are deduplicated by id, keeping the greatest text. Rows with a null id cannot be linked and are kept with
    a null ``component_id``. Empty input returns an empty result.
    """
    return _build_duplicate_groups(
        deduplicate_by_id(documents.select("doc_id", "text")), scheme, tile_seats
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return one row per document that ``find_near_duplicate_groups`` keeps, with all columns unchanged."""
    documents = deduplicate_by_id(documents)
    return filter_by_ids(
        documents,
        _build_duplicate_groups(documents, scheme, TILE_SLOTS).filter(~col("kept")),
        "left_anti",
    )


def _build_duplicate_groups(
    documents: DataFrame, scheme: MinHashScheme, tile_seats: int
) -> DataFrame:
    texts = select_texts(documents)
    sketches = materialize(_compute_sketches(texts, scheme), "sketches")
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    representatives = (
        sketches.filter(is_linkable)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count(lit(1)).alias("copies"))
    )
    representatives, num_docs = materialize_with_count(representatives, "originals")
    components = _find_components(representatives, num_docs, texts, scheme, tile_seats)

    digest_components = representatives.join(components, "doc_id", "left").filter(
        "copies > 1 OR component_id IS NOT NULL"
    )
    digest_components = digest_components.select(
        "digest", coalesce("component_id", "doc_id").alias("component_id")
    )
    all_docs = sketches.select(
        "doc_id", "n_shingles", when(is_linkable, col("digest")).alias("digest")
    )
    component_id = coalesce("component_id", "doc_id")
    return all_docs.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingle_sets = scheme.shingle_sets(batch["text"])
            signatures = scheme.signatures(shingle_sets).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": to_binary_column(
                        signatures, np.arange(len(shingle_sets) + 1) * scheme.symbols
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary",
    )


def _find_components(
    representatives: DataFrame,
    num_docs: int,
    texts: DataFrame,
    scheme: MinHashScheme,
    tile_slots: int,
) -> DataFrame:
    memberships = materialize(
        _build_bucket_memberships(representatives, num_docs, scheme), "buckets"
    )
    weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)).alias("weight")
    # When the largest bucket is split, slices of the second-largest bucket overlap its slices and connect them.
    top_memberships = memberships.filter(
        (col("place") == 1) | ((col("place") == 2) & (col("size") > tile_slots))
    )
    members = materialize(
        top_memberships.join(
            representatives.select("doc_id", weight, "signature"), "doc_id"
        ),
        "members",
    )
    initial_assignments = _sliced(members, "key", tile_slots).withColumns(
        {
            "tile": xxhash64("key", "slice"),
            "side": lit(0),
            "component_id": col("doc_id"),
            "key": _null_key(),
        }
    )
    initial_components = connected_components(
        find_verified_links(initial_assignments, texts, scheme)
    )

    labelled_docs = members.filter("place = 1").join(
        initial_components, "doc_id", "left"
    )
    labelled_docs = labelled_docs.selectExpr(
        "doc_id",
        "coalesce(component_id, doc_id) AS component_id",
        "weight",
        "signature",
    )
    labelled_docs = materialize(
        _sliced(labelled_docs, "component_id", tile_slots), "labelled"
    )
    remaining_assignments = _assign_remaining_tiles(
        labelled_docs, memberships, tile_slots
    )
    links = find_verified_links(
        remaining_assignments.join(labelled_docs, "doc_id"), texts, scheme
    )
    return connected_components(links.union(initial_components))


def _build_bucket_memberships(
    representatives: DataFrame, num_docs: int, scheme: MinHashScheme
) -> DataFrame:
    """Return one row per shared ``key`` and ``doc_id``, with the bucket's ``size`` and per-document rank (``place``)."""
    num_partitions = compute_num_partitions(
        representatives, num_docs * scheme.keys_per_signature, _POSTINGS_PER_PARTITION
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "signature"):
            keys = scheme.keys(
                from_binary_column(batch["signature"], np.uint16)[0].reshape(
                    -1, scheme.symbols
                )
            )
            order = np.argsort(keys, axis=None)
            doc_ids = batch["doc_id"].to_numpy()[order // keys.shape[1]]
            keys = keys.ravel()[order]
            # A key repeated within this batch is known to be shared. Send one posting to the key's partition and
            # salt the rest to avoid skew.
            destinations = (
                np.where(is_run_start(keys), keys, keys ^ mix64(doc_ids).view(np.int64))
                % num_partitions
            )
            postings = build_record_array(
                _POSTING_DTYPE,
                len(keys),
                key=keys,
                doc_id=doc_ids,
                shared=is_duplicated(keys),
            )
            yield from serialize_records(postings, destinations).to_batches()

    def filter_shared_postings(posting_blobs: pa.Table) -> pa.Table:
        postings = deserialize_records(posting_blobs, _POSTING_DTYPE)
        order = np.argsort(postings["key"])
        shared_indices = order[
            postings["shared"][order] | is_duplicated(postings["key"][order])
        ]
        return pa.table(
            {
                "key": postings["key"][shared_indices],
                "doc_id": postings["doc_id"][shared_indices],
            }
        )

    posting_blobs = representatives.select("doc_id", "signature").mapInArrow(
        emit_postings, RECORD_BLOB_SCHEMA
    )
    shared_postings = posting_blobs.groupBy("destination").applyInArrow(
        filter_shared_postings, "key bigint, doc_id bigint"
    )
    memberships = with_group_total(
        materialize(shared_postings, "postings"), "key", lit(1), "size", ["doc_id"]
    )
    return memberships.withColumn(
        "place",
        row_number().over(Window.partitionBy("doc_id").orderBy(desc("size"), "key")),
    )


def _sliced(members: DataFrame, group_col: str, tile_slots: int) -> DataFrame:
    """Add each group's ``total`` weight and hash-partition the group into ``slices`` sized for one tile side."""
    with_totals = with_group_total(
        members, group_col, col("weight"), "total", ["doc_id"]
    )
    with_slice_counts = with_totals.withColumn(
        "slices", ceil(col("total") / tile_slots)
    )
    return with_slice_counts.withColumn(
        "slice", hash_partition_id(col("slices"), "doc_id", group_col)
    )


def _assign_remaining_tiles(
    labelled_docs: DataFrame, memberships: DataFrame, tile_slots: int
) -> DataFrame:
    """Return tile assignments covering every pair of documents that share a bucket and are not yet connected.

    ``host`` is a bucket's largest eligible component. It is compared against the non-host documents of all its
    buckets at once, which avoids replicating a large near-duplicate group to each bucket. Non-host documents are
    compared with each other per bucket.
    """
    bucket_members = memberships.join(labelled_docs.drop("signature"), "doc_id")
    within_size_limit = col("total") <= _MAX_LARGEST_COMPONENT_RATIO * col(
        "size"
    ) * col("weight")
    buckets = bucket_members.groupBy("key").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
        F.max(when(within_size_limit, struct("total", "component_id", "slices"))).alias(
            "largest"
        ),
    )
    mixed_buckets = buckets.filter("is_mixed")
    largest_components = mixed_buckets.selectExpr(
        "key", "largest.component_id AS host", "largest.slices AS host_slices"
    )
    candidates = bucket_members.join(
        broadcast_if_small(
            *materialize_with_count(largest_components, "mixed-buckets")
        ),
        "key",
    )
    comparison_targets = array(
        struct(col("key").alias("group"), lit(None).cast("bigint").alias("opposite")),
        struct(col("host").alias("group"), col("host_slices").alias("opposite")),
    )
    groups = candidates.filter("host IS DISTINCT FROM component_id").select(
        "doc_id", "weight", inline(comparison_targets)
    )
    groups = materialize(groups.filter("group IS NOT NULL").distinct(), "guests")
    targets_component = col("opposite").isNotNull()
    groups = materialize(
        _sliced(groups, "group", tile_slots).filter(
            targets_component | expr("total > weight")
        ),
        "guest-slices",
    )

    compared_components = (
        groups.filter(targets_component)
        .selectExpr("group AS component_id", "slices AS opposite")
        .distinct()
    )
    own_slice = col("slice")
    other_slice = col("other_slice")
    bucket_tile_id = xxhash64(
        "group", least(own_slice, other_slice), greatest(own_slice, other_slice)
    )
    return (
        _assign_tiles(
            labelled_docs.join(compared_components, "component_id"),
            xxhash64("component_id", own_slice, other_slice),
            lit(False),
            _null_key(),
        )
        .union(
            _assign_tiles(
                groups.filter(targets_component),
                xxhash64("group", other_slice, own_slice),
                lit(True),
                _null_key(),
            )
        )
        .union(
            _assign_tiles(
                groups.filter(~targets_component),
                bucket_tile_id,
                own_slice > other_slice,
                col("group"),
            )
        )
    )


def _assign_tiles(
    members: DataFrame, tile_id: Column, is_second_side: Column, key: Column
) -> DataFrame:
    """Assign each document to one tile per ``other_slice`` of the ``opposite`` group, or of its own group if null."""
    exploded = members.withColumn(
        "other_slice", explode(sequence(lit(0), coalesce("opposite", "slices") - 1))
    )
    return exploded.select(
        "doc_id",
        tile_id.alias("tile"),
        is_second_side.cast("int").alias("side"),
        key.alias("key"),
    )


def _null_key() -> Column:
    return lit(None).cast("bigint")
