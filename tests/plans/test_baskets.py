"""Test basket report thresholds against hand-calculated results."""

import pytest

from shelfledger.plans.sales.baskets import (
    basket_pairs,
    copurchase_rank,
    frequent_baskets,
)
from tests.support.records import make_order_line, make_order, values, write_sources


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    """Write 16 baskets containing variant 10: ten with variant 9, three with 30, two with 40 and one alone."""
    baskets = [(10, 9, 10)] * 10 + [(10, 30)] * 3 + [(10, 40)] * 2 + [(10,)]
    basket_items = [
        (order_id, variant_id)
        for order_id, basket in enumerate(baskets)
        for variant_id in basket
    ]
    return write_sources(
        tmp_path_factory.mktemp("sources"),
        shop_orders=[
            make_order(order_id, "2020-10-02T12:00:00Z")
            for order_id in range(len(baskets))
        ],
        order_line_items=[
            make_order_line(line_id, order_id, variant_id=variant_id)
            for line_id, (order_id, variant_id) in enumerate(basket_items)
        ],
    )


def test_basket_pairs_require_at_least_three_baskets(spark, source_dir):
    assert values(basket_pairs(spark, source_dir)) == [
        (9, 10, 10, 10, 16, 1, 1),
        (10, 30, 3, 16, 3, 3 / 16, 1),
    ]


def test_frequent_itemsets_require_ten_baskets_and_sort_ids_numerically(
    spark, source_dir
):
    assert values(frequent_baskets(spark, source_dir)) == [("9,10", 2, 10, 10 / 16)]


def test_copurchase_rank_matches_weighted_pagerank_on_star_graph(spark, source_dir):
    strong_leaf = hub = weak_leaf = 1 / 3
    for _ in range(20):
        strong_leaf, hub, weak_leaf = (
            0.05 + 0.85 * contribution
            for contribution in (hub * 10 / 13, strong_leaf + weak_leaf, hub * 3 / 13)
        )
    scores = dict(values(copurchase_rank(spark, source_dir), "variant_id", "score"))
    assert scores == pytest.approx({9: strong_leaf, 10: hub, 30: weak_leaf})
