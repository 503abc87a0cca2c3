import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from panewright.llm import vectors
from panewright.llm.block_search import BlockIndex, exact_top_k
from panewright.llm.multi_index import Codebooks, build_index, find_nearest_neighbours
from tests.llm.support import table, with_conflicting_columns

pytestmark = pytest.mark.concurrent

SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_ROWS = [
    (0, [1.0, 0.5]),
    (1, [2.0, 0.0]),
    (1, [2.0, 0.0]),
    (2, [2.0]),
    (3, [-0.0001, -1.0, 7.0]),
    (4, [0.0, 0.0]),
    (5, []),
    (6, None),
    (7, [9.0, None]),
    (8, [math.nan, 9.0]),
    (9, [math.inf, 9.0]),
    (None, [9.0, 9.0]),
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_COMPONENTS", 8000)
    monkeypatch.setattr(vectors, "QUERY_BLOCK_COMPONENTS", 500)


def random_vectors(count: int) -> np.ndarray:
    """Generate vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(count, 15)) * rng.uniform(0.5, 2, (count, 1))
    points[::3] = points[0]
    return points.astype(np.float32)


def brute_force_neighbours(
    points: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(points), query_stride):
        scores = sum(
            points[query_id, axis] * points[:, axis] for axis in range(points.shape[1])
        )
        top_ids = [
            n for n in np.argsort(-scores, kind="stable")[: k + 1] if n != query_id
        ][:k]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    return neighbours


def test_multi_index_reaches_90_percent_recall_without_probing_all_cells(
    spark, small_tasks
):
    points = random_vectors(3000).astype(float)
    vectors_df = table(spark, enumerate(points.tolist()), SCHEMA)
    index = build_index(vectors_df, sample_size=1500)
    actual = sorted(
        find_nearest_neighbours(index, vectors_df.where("vec_id % 20 = 0")).collect()
    )
    expected = brute_force_neighbours(points, 20, 20)
    assert index.cell_sizes.sum() == 3000
    assert index.probes < 0.6 * len(index.cell_sizes)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, neighbour_id, score in actual:
        assert score == np.cumsum(points[query_id] * points[neighbour_id])[-1]


def test_traverse_visits_each_cell_once_by_ascending_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    cell_distances = np.add.outer(*codebooks.distances(query)).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(cell_distances).tolist()


def test_multi_index_excludes_invalid_vectors(spark):
    vectors_df = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, SCHEMA), "score", "vector", "cell"
    )
    actual = sorted(
        find_nearest_neighbours(build_index(vectors_df), vectors_df).collect()
    )
    assert actual[:3] == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, pytest.approx(-0.5001)),
    ]
    assert [row.query_id for row in actual] == sorted([0, 1, 2, 3] * 3)


def test_block_search_matches_brute_force(spark, small_tasks):
    points = random_vectors(3000)
    vectors_df = table(spark, enumerate(points.tolist()), SCHEMA)
    actual = exact_top_k(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), block_size=7
    ).collect()
    assert sorted(actual) == brute_force_neighbours(
        np.floor(1024 * points.astype(float)), 50, 10
    )


def test_blocks_below_kth_score_are_pruned():
    weights = np.repeat(np.eye(20), 50, axis=0) * np.arange(1, 1001)[:, None]
    index = BlockIndex(np.arange(1000), weights, block_size=10)
    ids, scores = index.search(np.eye(20)[3] - np.eye(20)[9], own_id=199, k=3)
    assert (ids.tolist(), scores.tolist()) == ([198, 197, 196], [199, 198, 197])
    assert index.blocks_scored == 1


def test_block_with_upper_bound_equal_to_kth_score_is_not_pruned():
    weights = np.array([[1.0, 0], [0, 0], [1, 0], [0, 1]])
    ids, _ = BlockIndex(np.arange(4), weights, block_size=2).search(
        np.ones(2), own_id=-1, k=1
    )
    assert ids.tolist() == [0]


def test_block_search_keeps_zero_vectors_and_rounds_down(spark):
    vectors_df = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, SCHEMA), "score", "vector", "shard"
    )
    actual = sorted(exact_top_k(vectors_df, vectors_df).collect())
    expected_hits = [(1, 2**21), (2, 2**21), (4, 0), (5, 0), (3, -1024 - 2**19)]
    assert actual[:5] == [(0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)]
    assert {row.query_id for row in actual} == set(range(6))


def test_large_scores_are_exact_or_raise_overflow(spark):
    def search(component: float) -> list:
        vectors_df = table(
            spark, [(0, [component, 1.0]), (1, [component, 1.0])], SCHEMA
        )
        return exact_top_k(
            vectors_df, vectors_df.where("vec_id = 0"), scale=1
        ).collect()

    assert search(2.0**31) == [(0, 1, 1, 2**62 + 1)]
    with pytest.raises(PythonException, match="OverflowError"):
        search(2.0**32)


def test_empty_or_single_vector_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    single_df = table(spark, EDGE_CASE_ROWS[:1], SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert (
            find_nearest_neighbours(build_index(vectors_df), queries_df).collect() == []
        )
        assert exact_top_k(vectors_df, queries_df).collect() == []
