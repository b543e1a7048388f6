"""Tests for graph algorithms and frequent itemset mining against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from shelfledger.operators.graphs import connected_components, page_rank
from shelfledger.operators.itemsets import Baskets
from tests.support.records import values


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1100)),
        (2000, 2000),
        (3001, 3000),
        (3000, 3001),
    ]
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 1500], 1000
    ) | {3001: 3000}


def test_page_rank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (1, 3, 1), (3, 4, 5), (8, 9, 2)]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    weighted_degree = {
        node: sum(weight for a, _, weight in directed_edges if a == node)
        for node, _, _ in directed_edges
    }
    scores = dict.fromkeys(weighted_degree, 1 / 6)
    for _ in range(7):
        contributions = {
            node: sum(
                scores[b] * weight / weighted_degree[b]
                for a, b, weight in directed_edges
                if a == node
            )
            for node in scores
        }
        scores = {node: 0.15 / 6 + 0.85 * contributions[node] for node in scores}
    ranks_df = page_rank(
        spark.createDataFrame(edges, "a bigint, b bigint, weight bigint"),
        iterations=7,
        damping=0.85,
    )
    assert dict(values(ranks_df, "node", "score")) == pytest.approx(scores)


@pytest.mark.parametrize("ordinary_size", [3, 100])
def test_frequent_itemsets_match_brute_force_including_oversized_baskets(
    spark, ordinary_size
):
    rng = random.Random(5)
    transactions = [
        rng.choices(range(9), k=rng.choice([1, 2, 3, 3, 12])) for _ in range(40)
    ]
    subsets = (
        combinations(sorted(set(items)), size)
        for items in transactions
        for size in range(2, 10)
    )
    expected = {
        items: count
        for items, count in Counter(s for group in subsets for s in group).items()
        if count >= 4
    }

    basket_items = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    basket_items_df = spark.createDataFrame(basket_items, "basket int, item int")
    baskets = Baskets.of(basket_items_df, min_baskets=4, ordinary_size=ordinary_size)
    assert baskets.count == 40
    assert {
        tuple(items): count for items, count in baskets.frequent_sets().collect()
    } == expected
    pair_counts = {
        (a, b): count
        for a, b, count in values(baskets.frequent_pairs(), "a", "b", "baskets")
    }
    assert pair_counts == {
        items: count for items, count in expected.items() if len(items) == 2
    }
