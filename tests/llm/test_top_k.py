"""Compare the threshold-based top-k search with a brute-force reference."""

import random

import pytest

from curveledger.llm.top_k import quantize, top_k
from tests.builders import make_df, recording_writes, collect_sorted
from tests.llm.corpora import with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or []))
        ]

    def score(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), 2**63 - 1), -(2**63))

    results = []
    for query_id, query in drop_nulls(queries):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def assert_matches_brute_force(spark, queries, candidates, k, **options):
    result_df = top_k(
        with_colliding_columns(make_df(spark, VECTORS_SCHEMA, queries)),
        make_df(spark, VECTORS_SCHEMA, candidates),
        k,
        **options
    )
    assert collect_sorted(result_df) == brute_force_top_k(queries, candidates, k)


@pytest.mark.parametrize(("lists", "spread"), [(1, 99), (2, 99), (3, 1)])
def test_matches_brute_force_with_ties_across_many_tiles(spark, lists, spread):
    rng = random.Random(lists)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(8)] if n % 3 else [spread] * 8)
        for n in range(600)
    ]
    assert_matches_brute_force(spark, rows[::5], rows, 5, lists=lists, tile_rows=64)


def test_finds_best_candidate_that_ranks_first_in_no_list(spark):
    unbalanced_rows = [(n, [100, -90] if n % 2 else [-90, 100]) for n in range(2, 400)]
    assert_matches_brute_force(
        spark, [(0, [1, 1]), (-1, [-1, -1])], [(1, [6, 6]), *unbalanced_rows], 1
    )


def test_prunes_shards_with_upper_bound_below_cutoff(spark):
    def count_rescanned_tiles(candidates):
        with recording_writes() as writes:
            assert_matches_brute_force(
                spark, [(-1, [1, 1])], candidates, 3, tile_rows=50
            )
        return spark.read.parquet(
            *[path for path, _ in writes if "open-tiles" in path]
        ).count()

    assert count_rescanned_tiles([(n, [n, n]) for n in range(2000)]) == 0
    assert count_rescanned_tiles([(n, [n, -n]) for n in range(2000)]) >= 40


def test_duplicate_query_ids_share_one_ranking_and_exclude_self_matches(spark):
    queries = [(0, [1, 0]), (0, [0, 1])]
    candidates = [*[(0, [99, 99])] * 9, *[(n, [n, 61 - n]) for n in range(1, 60)]]
    result_df = top_k(
        make_df(spark, VECTORS_SCHEMA, queries),
        make_df(spark, VECTORS_SCHEMA, candidates),
        3,
    )
    assert collect_sorted(result_df) == [(0, 1, 1, 60), (0, 2, 2, 59), (0, 3, 59, 59)]


def test_handles_malformed_rows_overflow_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [3, -1]),
        (1, None),
        (None, [1, 1]),
        (2, [1, None]),
        (3, []),
        (4, [5]),
        (5, [-2, 0, 7]),
    ]
    rows += [
        (6, [2**31 + 1, 1]),
        (7, [2**31 + 1, 2]),
        (8, [2**62, 0]),
        (9, [-(2**62), 0]),
    ]
    assert_matches_brute_force(spark, rows, [*rows, rows[0]], 20)
    assert_matches_brute_force(spark, rows, [*rows, rows[0]], 2)


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    assert_matches_brute_force(spark, queries, candidates, 3)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings_df = make_df(spark, "n int, embedding array<float>", enumerate(vectors))
    results = collect_sorted(
        embeddings_df.select("n", quantize("embedding", 256).alias("vector"))
    )
    assert [vector for _, vector in results] == [[128, -1], [], None, None, None, None]
