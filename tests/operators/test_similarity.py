"""Tests comparing frequent itemsets, set similarity and nearest neighbours with brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_df
from tunemill.operators.baskets import Baskets
from tunemill.operators.minhash import similar_sets
from tunemill.operators.neighbours import nearest_neighbours
from tunemill.operators.pairs import match_within
from tunemill.session import temporary_settings


@pytest.mark.parametrize("tile_rows", [4, 512])
def test_frequent_itemsets_are_exact_with_large_baskets(spark, tile_rows):
    rng = Random(2)
    baskets = [
        range(16),
        range(16),
        range(8, 20),
        *(rng.sample(range(14), 5) for _ in range(25)),
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, None]
    ]
    items_df = make_df(spark, "basket int, product int", rows * 2)
    itemsets_df = Baskets(items_df, ["basket"], "product", 3, tile_rows).frequent_sets(
        2, 4
    )
    assert_rows_equal(
        itemsets_df,
        [(list(items), count) for items, count in counts.items() if count >= 3],
    )


def test_oversized_baskets_are_counted_without_pair_expansion(spark, monkeypatch):
    rng = Random(2)
    oversized_baskets = [range(150), range(160), range(130, 300)]
    baskets = [*oversized_baskets, *(rng.sample(range(300), 4) for _ in range(150))]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pair_dfs = []

    def spy_match_within(*args):
        pair_dfs.append(match_within(*args))
        return pair_dfs[-1]

    monkeypatch.setattr("tunemill.operators.baskets.match_within", spy_match_within)
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = make_df(spark, "basket int, product int", rows)
    itemsets_df = Baskets(
        items_df, ["basket"], "product", 3, tile_rows=16
    ).frequent_sets(2, 2)
    assert_rows_equal(
        itemsets_df,
        [(list(pair), count) for pair, count in counts.items() if count >= 3],
    )
    assert sum(df.count() for df in pair_dfs) < counts.total() / 20


def test_oversized_baskets_are_tiled_at_every_itemset_size(spark, monkeypatch):
    rng = Random(5)
    baskets = [range(60), range(10, 70), *(rng.sample(range(70), 7) for _ in range(25))]
    candidates = {
        s for b in baskets[2:] for n in (3, 4, 5) for s in combinations(sorted(b), n)
    }
    counts = {
        items: sum(set(items) <= set(basket) for basket in baskets)
        for items in candidates
    }
    used_tiling = []

    def spy_match_within(df, group_cols, condition, large_groups_df):
        used_tiling.append(not large_groups_df.isEmpty())
        return match_within(df, group_cols, condition, large_groups_df)

    monkeypatch.setattr("tunemill.operators.baskets.match_within", spy_match_within)
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = make_df(spark, "basket int, product int", rows)
    itemsets_df = Baskets(
        items_df, ["basket"], "product", 3, tile_rows=2
    ).frequent_sets(3, 5)
    assert_rows_equal(
        itemsets_df,
        [(list(items), count) for items, count in counts.items() if count >= 3],
    )
    assert used_tiling == [True] * 4


@pytest.mark.parametrize("tile_rows, band_width", [(5, 4), (512, 4), (512, 8)])
def test_similar_sets_have_no_false_positives_and_high_recall(
    spark, tile_rows, band_width
):
    rng = Random(3)
    sets = [set(range(12))] * 15 + [{1, 2, 3}] * 2
    for _ in range(60):
        pool = rng.sample(range(20, 5000), 30)
        sets += [{0, *pool[:19]}, {0, *pool[rng.randrange(5, 9) :][:19]}]
    expected = {
        (a, b): (len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if 2 * len(set_a & set_b) >= len(set_a | set_b) and len(set_a) >= 10
    }
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    elements_df = make_df(spark, "set_id int, element int", rows * 2)
    pairs_df = similar_sets(elements_df, 0.5, 10, tile_rows, band_width)
    actual = {
        (a, b): (overlap, similarity)
        for a, b, overlap, similarity in pairs_df.collect()
    }
    assert actual.items() <= expected.items()
    non_identical_pairs = {
        pair for pair, (_, similarity) in expected.items() if similarity < 1
    }
    assert len(expected.keys() - actual.keys()) <= 0.1 * len(non_identical_pairs)


def collect_neighbours(spark, points: np.ndarray, k: int) -> list:
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    points_df = make_df(
        spark, "id bigint, " + ", ".join(f"{axis} double" for axis in "abcde"), rows
    )
    return sorted(nearest_neighbours(points_df, "abcde", k).collect())


def test_nearest_neighbours_handle_many_duplicates_and_an_outlier(spark):
    points = np.random.default_rng(4).beta(1, 3, (4500, 5))
    points[:1500], points[-1] = points[0], 1e6
    neighbours = collect_neighbours(spark, points, 3)
    assert [row[:2] for row in neighbours] == [
        (n, rank) for n in range(4500) for rank in (1, 2, 3)
    ]
    hits = 0
    for point_id, _, neighbour_id, distance in neighbours[3 * 1500 :]:
        distances = np.linalg.norm(points - points[point_id], axis=1)
        assert neighbour_id != point_id and distance == pytest.approx(
            distances[neighbour_id]
        )
        hits += distances[neighbour_id] <= np.partition(distances, 3)[3]
    assert hits >= 0.95 * 3 * 3000
    assert all(row.distance == 0 for row in neighbours[: 3 * 1500])


def test_nearest_neighbours_are_independent_of_partition_count(spark):
    points = np.random.default_rng(6).random((2500, 5))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        three_partition_result = collect_neighbours(spark, points, 5)
    assert collect_neighbours(spark, points, 5) == three_partition_result


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_return_all_other_points_when_fewer_than_k(spark, size):
    assert len(collect_neighbours(spark, np.ones((size, 5)), 5)) == size * (size - 1)
