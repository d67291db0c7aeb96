"""Tests for exact vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from leadloom.llm.kd_tree import NO_CHILD, NO_ID, NO_SCORE, KdTree, TopKResults
from leadloom.llm.search import build_forest, quantise, search_top_k
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(query_id, query, vectors, k):
    scored = [
        (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in vectors
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
    ]


def make_unbounded_top_k(num_queries, k):
    return TopKResults(np.full(num_queries, NO_SCORE), np.full(num_queries, NO_ID), k)


def test_kd_tree_splits_at_median_with_tight_bounding_boxes():
    points = np.random.default_rng(1).integers(-128, 129, (101, 3))
    tree = KdTree.from_bytes(
        KdTree.build(points, np.arange(101), leaf_size=8).to_bytes()
    )
    assert (tree.points == points[tree.ids]).all()
    for (start, stop), low, high, child in zip(
        tree.spans, tree.lows, tree.highs, tree.first_children
    ):
        node_points = tree.points[start:stop]
        assert (low == node_points.min(axis=0)).all() and (
            high == node_points.max(axis=0)
        ).all()
        assert (
            stop - start <= 8
            if child == NO_CHILD
            else tree.spans[child].tolist() == [start, (start + stop) // 2]
        )


@pytest.mark.parametrize(
    ("dimensions", "reach"), [(2, 2), (3, 1000), (64, 40), (4, 10**6), (2, 10**9)]
)
def test_kd_tree_search_matches_brute_force(dimensions, reach):
    points = np.random.default_rng(2).integers(-reach, reach + 1, (400, dimensions))
    ids = np.arange(400)
    top_k = make_unbounded_top_k(10, k=7)
    KdTree.build(points, ids, leaf_size=16).search(points[:10], ids[:10], top_k)
    for query_id in range(10):
        expected = [
            row[2:]
            for row in brute_force_top_k(
                query_id, points[query_id], zip(ids, points), 7
            )
        ]
        assert list(zip(top_k.ids[query_id], top_k.scores[query_id])) == expected


def test_search_prunes_by_bounds_ties_and_propagated_min_score():
    ids = np.arange(20_000)
    query = np.array([[3, -2, 1]])
    query_ids = np.array([-1])
    tree = KdTree.build(
        np.random.default_rng(3).integers(-999, 999, (20_000, 3)), ids, leaf_size=32
    )
    assert tree.search(query, query_ids, make_unbounded_top_k(1, k=5)) < 1000
    assert (
        tree.search(query, query_ids, TopKResults(np.array([6000]), np.array([0]), 5))
        == 0
    )
    assert (
        KdTree.build(np.ones((20_000, 3), int), ids, leaf_size=32).search(
            query, query_ids, make_unbounded_top_k(1, k=5)
        )
        <= 32
    )


def test_search_raises_on_score_overflow():
    points = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        KdTree.build(points, np.arange(2), 8).search(
            points, np.arange(2), make_unbounded_top_k(2, k=1)
        )


def test_sharded_search_matches_brute_force_with_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(4)
    rows = [
        (
            vec_id,
            [0.5, -0.25, 0.0] if vec_id % 3 == 0 else rng.normal(0, 0.1, 3).tolist(),
        )
        for vec_id in range(-30, 150)
    ]
    rows += [rows[1], (2**40, [0.5]), (200, []), (210, [0.1, 0.1, 0.1, -0.9])]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = quantise(
        with_conflicting_columns(
            make_df(spark, EMBEDDING_SCHEMA, rows + invalid_rows),
            "vector",
            "score",
            "shard",
        )
    )
    result_df = search_top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        build_forest(vectors_df, 10, leaf_size=4),
        k=12,
        block_size=11,
    )

    quantised_rows = [
        (vec_id, [math.floor(64 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
    ]
    query_rows = [
        (vec_id, vector) for vec_id, vector in quantised_rows if vec_id % 10 == 0
    ]
    assert collect_rows(result_df) == [
        row
        for vec_id, vector in query_rows
        for row in brute_force_top_k(vec_id, vector, quantised_rows, 12)
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(0, [1.0]), (0, [1.0]), (1, [-0.001])],
            [(0, 1, 1, -64), (1, 1, 0, -64), (1, 2, 0, -64)],
        ),
    ],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    vectors_df = quantise(make_df(spark, EMBEDDING_SCHEMA, rows))
    assert (
        collect_rows(search_top_k(vectors_df, build_forest(vectors_df), k=20))
        == expected
    )
