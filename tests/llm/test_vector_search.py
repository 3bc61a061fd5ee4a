"""Tests for collision-counting nearest neighbour search against brute force."""

import numpy as np
import pytest

from tests.llm.prose import with_conflicting_columns
from tests.support import assert_rows_equal, get_sample_data_dir, make_df
from tunemill.llm.collision_index import CollisionIndex
from tunemill.llm.corpus import read_table
from tunemill.llm.vector_search import embedding_neighbours, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    result, vectors: np.ndarray, query_ids, k: int = 10
) -> float:
    """Assert that scores and ranks are correct, and return recall@k."""
    rows, hits = result.orderBy("rank").collect(), 0
    assert len(rows) == k * len(query_ids)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[row.vec_id] for row in neighbours]
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:k])
        )
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark):
    data_dir = get_sample_data_dir("sf0.1")
    rows = read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    result = embedding_neighbours(spark, data_dir)
    assert (
        validate_and_compute_recall(result, vectors, range(0, len(rows), 100)) >= 0.95
    )


def test_sharded_search_handles_many_duplicate_vectors(spark, no_broadcasts):
    vectors = np.random.default_rng(1).normal(size=(900, 16)) * np.geomspace(
        100, 0.1, 16
    )
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries = vectors_df.where("vec_id < 30")
    result = nearest_neighbours(
        queries, vectors_df, shard_rows=200, block_rows=8
    ).cache()
    assert validate_and_compute_recall(result, vectors, range(30)) >= 0.95
    duplicates = result.where("query_id = 6").orderBy("rank").collect()
    assert [row.vec_id for row in duplicates] == [0, 3, *range(9, 31, 3)]
    result.unpersist()


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_search_verifies_small_fraction_of_shard(scale):
    vectors = np.random.default_rng(2).normal(size=(5000, 64)) * scale
    index = CollisionIndex(np.arange(5000), vectors, arrays=128, miss_rate=0.05)
    n_verified = hits = 0
    for query_id in range(30):
        ids, _ = index.search(vectors[query_id], query_id, k=10)
        nearest = np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11]
        n_verified = n_verified + len(ids)
        hits = hits + len(set(ids[:10]) & set(nearest))
    assert hits >= 0.95 * 300 and n_verified < 0.2 * 30 * 5000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 0.0]),
        *[(1, [1.0, 0.0])] * 2,
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [0.5, 0.0]),
        (4, [1.0]),
    ]
    vectors = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    expected = [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0)],
        *[(2, 1, 1, 2.0), (2, 2, 3, 4.0)],
        *[(3, 1, 1, 2.0), (3, 2, 2, 4.0)],
    ]
    assert_rows_equal(nearest_neighbours(vectors, vectors), expected)
    assert_rows_equal(nearest_neighbours(vectors, vectors.limit(0)), [])
    assert_rows_equal(nearest_neighbours(vectors.limit(0), vectors), [])
