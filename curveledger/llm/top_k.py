"""Exact top-k search by inner product, using the three-phase uniform threshold (TPUT) algorithm.

The algorithm is from Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004. The dimensions
are split into ``lists`` slices, so that a score is the sum of one partial score from each list.

1. Each candidate shard selects the top entries of each of its lists. The k-th highest total score among them is the
   query's cutoff, a lower bound on its true k-th score. Summing the lowest selected entry of each list gives an
   upper bound on the scores of the shard's remaining candidates.
2. The cutoff is sent to the shards whose upper bound reaches it; the more shards there are, the fewer qualify. They
   collect the partial scores of at least ``cutoff / lists``. A candidate without one cannot reach the cutoff.
3. Candidates whose upper bound still reaches the cutoff are scored exactly, and the top k are returned.

The search runs in tiles, each pairing a query block with a candidate shard, so neither side has to fit on one executor.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    transform,
    when,
)

from curveledger.llm.frames import (
    broadcast_if_small,
    materialize_with_count,
    hash_partition_id,
    compute_num_partitions,
)
from curveledger.llm.text import lengths_to_bounds
from curveledger.session import materialize

TILE_ROWS = 16384

_QUERIES_PER_MATMUL = 64
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

_TILE_KEY = ["block", "shard"]

# One shard's result for one query. A null bound means no other candidate in the shard can be in the top k.
_TILE_RESULT_SCHEMA = "row bigint, query_id bigint, shard bigint, best array<struct<vec_id: bigint, score: bigint>>, bound bigint"


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, and scores are clamped to the 64-bit range. Candidates are not deduplicated, and queries with the
    same id share one ranking. If either input is empty, the result is empty.
    """
    if k < 1 or lists < 1:
        raise ValueError("At least one result and one list are needed.")
    # Materialize the row ids before they are used, so a task retry cannot change them.
    queries = (
        _filter_valid_vectors(queries)
        .toDF("query_id", "vector")
        .withColumn("row", monotonically_increasing_id())
    )
    queries, query_count = materialize_with_count(queries, "queries")
    candidates, candidate_count = materialize_with_count(
        _filter_valid_vectors(candidates), "candidates"
    )
    num_blocks = max(-(-query_count // tile_rows), 1)
    num_shards = compute_num_partitions(candidates, candidate_count, tile_rows)
    block_id = hash_partition_id(num_blocks, "row")
    sharded = candidates.withColumns(
        {"shard": hash_partition_id(num_shards, "vec_id")}
    ).withColumn("block", _explode_range(num_blocks))

    def search_tiles(
        query_df: DataFrame,
        candidate_df: DataFrame,
        search: Callable[[_Tile], pa.Table],
    ) -> DataFrame:
        tiles = (
            query_df.withColumn("block", block_id)
            .groupBy(*_TILE_KEY)
            .cogroup(candidate_df.groupBy(*_TILE_KEY))
        )
        return tiles.applyInArrow(
            lambda left, right: search(_Tile(left, right, k, lists)),
            _TILE_RESULT_SCHEMA,
        )

    initial_results = materialize(
        search_tiles(
            queries.withColumn("shard", _explode_range(num_shards)),
            sharded,
            _Tile.nominate,
        ),
        "heads",
    )
    cutoffs = (
        _rank_candidates(initial_results, k)
        .filter(col("rank") == k)
        .select("query_id", col("score").alias("cutoff"))
    )
    initial_results = initial_results.join(
        broadcast_if_small(*materialize_with_count(cutoffs, "cutoffs")),
        "query_id",
        "left",
    )

    needs_rescan = col("bound").isNotNull() & (
        col("bound") >= coalesce("cutoff", lit(_LOWEST))
    )
    rescan_requests = initial_results.filter(needs_rescan).select(
        "row", "shard", "cutoff"
    )
    rescan_tiles = broadcast_if_small(
        *materialize_with_count(
            rescan_requests.select(block_id.alias("block"), "shard").distinct(),
            "open-tiles",
        )
    )
    rescan_results = search_tiles(
        rescan_requests.join(queries, "row"),
        sharded.join(rescan_tiles, _TILE_KEY, "left_semi"),
        _Tile.collect,
    )
    return _rank_candidates(
        initial_results.filter(~needs_rescan)
        .drop("cutoff")
        .unionByName(rescan_results),
        k,
    )


def _rank_candidates(tile_results: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    candidates = tile_results.select("query_id", inline("best"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


class _Tile:
    """In-memory search of one candidate shard for one block of queries."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int, lists: int):
        self._asked = queries
        self._k = k
        self._lists = lists
        self._query_ids = queries["query_id"].to_numpy()
        self._ids = candidates["vec_id"].to_numpy()
        left = _to_matrix(queries["vector"])
        right = _to_matrix(candidates["vector"])
        num_dims = min(left.shape[1], right.shape[1])
        # Doubles represent every sum exactly unless the components are huge; then fall back to Python integers.
        score_bound = (
            num_dims
            * np.abs(left, dtype=float).max(initial=0)
            * np.abs(right, dtype=float).max(initial=0)
        )
        dtype = np.float64 if score_bound < 1 << 52 else object
        self._queries = left[:, :num_dims].astype(dtype)
        self._candidates = right[:, :num_dims].astype(dtype)
        self._slices = [
            slice(*bounds)
            for bounds in pairwise(np.linspace(0, num_dims, lists + 1).astype(int))
        ]

    def nominate(self) -> pa.Table:
        """Phase 1: return the highest scores among each list's top entries, and an upper bound on all other scores."""
        # Take k + 1 entries, since one of them may be the query itself.
        depth = min(self._k + 1, len(self._ids))

        def select_top_entries(
            query_index: int, partial_scores: np.ndarray
        ) -> tuple[np.ndarray, int | None]:
            top_indices = np.argpartition(partial_scores, -depth, axis=1)[:, -depth:]
            selected = np.unique(top_indices)
            bound = int(
                np.take_along_axis(partial_scores, top_indices[:, :1], axis=1).sum()
            )
            return selected, (
                min(max(bound, _LOWEST), _HIGHEST)
                if len(selected) < len(self._ids)
                else None
            )

        return self._resolve(select_top_entries)

    def collect(self) -> pa.Table:
        """Phases 2 and 3: return the highest scores among all candidates that may reach the cutoff."""
        cutoffs = self._asked["cutoff"].fill_null(_LOWEST).to_pylist()

        def prune_by_cutoff(
            query_index: int, partial_scores: np.ndarray
        ) -> tuple[np.ndarray, None]:
            if cutoffs[query_index] == _LOWEST:
                return np.arange(len(self._ids)), None
            threshold = -(-cutoffs[query_index] // self._lists)
            eligible = np.flatnonzero((partial_scores >= threshold).any(axis=0))
            upper_bounds = np.maximum(partial_scores[:, eligible], threshold - 1).sum(
                axis=0
            )
            return eligible[upper_bounds >= cutoffs[query_index]], None

        return self._resolve(prune_by_cutoff)

    def _score_lists(self) -> Iterator[np.ndarray]:
        """Yield each query's partial scores as a matrix with one row per list and one column per candidate."""
        for start in range(
            0, len(self._queries) if len(self._ids) else 0, _QUERIES_PER_MATMUL
        ):
            batch = self._queries[start : start + _QUERIES_PER_MATMUL]
            yield from np.stack(
                [batch[:, dims] @ self._candidates[:, dims].T for dims in self._slices],
                axis=1,
            )

    def _resolve(
        self,
        select_candidates: Callable[[int, np.ndarray], tuple[np.ndarray, int | None]],
    ) -> pa.Table:
        """Return one row per query with the top k exact scores among the selected candidates, and the upper bound."""
        results, bounds = [], []
        for query_index, partial_scores in enumerate(self._score_lists()):
            selected, bound = select_candidates(query_index, partial_scores)
            selected = selected[self._ids[selected] != self._query_ids[query_index]]
            scores = (
                partial_scores[:, selected]
                .sum(axis=0)
                .clip(_LOWEST, _HIGHEST)
                .astype(np.int64)
            )
            best = np.lexsort((self._ids[selected], ~scores))[: self._k]
            results.append(np.column_stack([self._ids[selected[best]], scores[best]]))
            bounds.append(bound)
        ids, scores = np.vstack([np.empty((0, 2), np.int64), *results]).T
        offsets = lengths_to_bounds(
            np.array([len(matches) for matches in results], np.int64)
        ).astype(np.int32)
        best = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([ids, scores], ["vec_id", "score"])
        )
        query_keys = self._asked.select(["row", "query_id", "shard"]).slice(
            0, len(results)
        )
        return query_keys.append_column("best", best).append_column(
            "bound", pa.array(bounds, pa.int64())
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
