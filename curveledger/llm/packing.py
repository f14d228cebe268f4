"""Bin packing of tokenized pieces into training sequences using linear grouping.

The whole corpus is treated as one packing problem. The plan is computed from a length histogram with at most
``capacity`` rows. Each piece is then joined to the plan on its length and its rank among pieces of that length.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    sort_array,
    struct,
)

from curveledger.functions.sql_text import identifier
from curveledger.llm.frames import (
    broadcast_if_small,
    make_unique_column_name,
    with_group_rank,
)
from curveledger.llm.linear_grouping import (
    DEFAULT_NUM_GROUPS,
    SMALL_PIECE_FRACTION,
    Placement,
    plan_packing,
)
from curveledger.session import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = DEFAULT_NUM_GROUPS,
    small_piece_fraction: float = SMALL_PIECE_FRACTION,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row of ``pieces`` (``doc_id``, ``piece``, ``length``).

    Pieces are contiguous from offset 0, and no sequence exceeds ``capacity``. Equal-length pieces are ordered by a
    hash of ``doc_id`` and ``piece``, so the result is deterministic. Ids may be null, and duplicate rows are placed
    separately. Pieces with null or zero length are dropped; a piece longer than ``capacity`` raises ``ValueError``.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. Empty input returns
    an empty result.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset").filter(col("length") > 0), "pieces"
    )
    histogram = dict(
        pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than a sequence of {capacity}."
        )
    placements = plan_packing(histogram, capacity, num_groups, small_piece_fraction)

    rank_col = make_unique_column_name(pieces, "rank")
    placement_col = make_unique_column_name(pieces, "placement")
    placement_array = pa.array(
        placements, pa.struct([(field, pa.int64()) for field in Placement._fields])
    )
    plan = broadcast_if_small(
        pieces.sparkSession.createDataFrame(pa.table({placement_col: placement_array})),
        len(placements),
    )
    ranked = with_group_rank(pieces, "length", rank_col, ["doc_id", "piece"])
    placement = col(placement_col)
    relative_rank = col(rank_col) - placement["first_rank"]
    assigned = ranked.join(
        plan,
        (col("length") == placement["length"])
        & (relative_rank >= 0)
        & (relative_rank < placement["pieces"]),
    )
    # Copies of a document have consecutive ranks, so round-robin assignment spreads them across sequences.
    num_sequences = call_function("div", placement["pieces"], placement["each"])
    return assigned.select(
        *map(identifier, pieces.columns),
        (placement["first_sequence"] + relative_rank % num_sequences).alias(
            "sequence_id"
        ),
        (
            placement["first_offset"]
            + call_function("div", relative_rank, num_sequences) * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
