"""Tests for assortment recommendations: variant eligibility and peer group preferences."""

import json
import random

from shelfledger.definitions import inline_dependencies
from shelfledger.models.assortment import (
    assortment_recommendations,
    recommend_uncarried_variants,
)
from tests.support.records import (
    make_order_line,
    make_listing,
    make_order,
    update,
    values,
    variant,
    write_sources,
)
from tests.support.sql import run_sql


def test_recommends_only_orderable_uncarried_variants(spark, sample_dir, tmp_path):
    recommendations_pdf = assortment_recommendations(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    ineligible_sql = """-- builds on: inventory_updates, net_order_lines, product_history
        SELECT location_id, variant_id FROM inventory_updates
        UNION SELECT sales_location_id, variant_id FROM net_order_lines
        UNION SELECT unnest((SELECT list(id) FROM locations)), variant_id
        FROM product_history WHERE is_current AND lower(supplier_status) IN ('backordered', 'discontinued')
    """
    ineligible_pairs = {
        tuple(row.values())
        for row in run_sql(inline_dependencies(ineligible_sql), sample_dir).to_pylist()
    }
    assert not ineligible_pairs & set(
        zip(
            recommendations_pdf.location_id, recommendations_pdf.variant_id, strict=True
        )
    )
    for _, shop_pdf in recommendations_pdf.sort_values("rank").groupby("location_id"):
        assert list(shop_pdf["rank"]) == list(range(1, 11))
        assert shop_pdf.expected_weekly_units.round(9).is_monotonic_decreasing
    report = json.loads(
        (tmp_path / "assortment_recommendations/report.json").read_text()
    )
    assert (
        report["model_rmse"]
        < report["popularity_only_rmse"]
        < report["chain_average_rmse"]
    )


def test_recommends_peer_group_best_seller(spark, tmp_path):
    """Odd-numbered shops sell in the morning and favour coffee; even-numbered shops sell in the evening and favour pizza."""
    variant_ids = water, coffee, pizza = 11, 12, 13
    units_sold = {(shop, water): 30 for shop in range(1, 9)}
    for shop in range(3, 9):
        units_sold |= {
            (shop, coffee): 60 if shop % 2 else 3,
            (shop, pizza): 3 if shop % 2 else 60,
        }
    sales = [
        (shop, item, 1 + i % 28)
        for (shop, item), count in units_sold.items()
        for i in range(count)
    ]
    source_dir = write_sources(
        tmp_path,
        locations=[{"id": shop, "name": f"MIA-{shop}"} for shop in range(1, 9)],
        product_variants=[variant(item) for item in variant_ids],
        product_loads=[
            make_listing("2020-10-01T09:00:00", item, micro_category=str(item))
            for item in variant_ids
        ],
        inventory_levels=[
            update("2020-09-01T12:00:00-04:00", 9, item, shop)
            for shop, item in units_sold
        ],
        shop_orders=[
            make_order(
                order_id, f"2020-10-{day:02}T{12 if shop % 2 else 23}:00:00Z", shop
            )
            for order_id, (shop, _, day) in enumerate(sales)
        ],
        order_line_items=[
            make_order_line(i, i, variant_id=item)
            for i, (_, item, _) in enumerate(sales)
        ],
    )
    recommendations_df = assortment_recommendations(
        spark, source_dir, length=1, groups=2
    )
    assert values(recommendations_df, "location_id", "variant_id") == [
        (1, coffee),
        (2, pizza),
    ]


def test_top_uncarried_variants_match_brute_force(spark):
    rng = random.Random(6)
    candidates = [
        (group, item, rng.random())
        for group in (0, 1)
        for item in rng.sample(range(30), 20)
    ]
    shops = [(shop, shop % 2) for shop in range(8)]
    carried = [
        (shop, item) for shop, _ in shops for item in rng.sample(range(30), shop * 4)
    ]
    expected = []
    for shop, group in shops:
        uncarried = sorted(
            (-score, item)
            for peer_group, item, score in candidates
            if peer_group == group and (shop, item) not in carried
        )
        expected += [
            (shop, rank, item) for rank, (_, item) in enumerate(uncarried[:3], start=1)
        ]

    recommendations_df = recommend_uncarried_variants(
        spark.createDataFrame(
            candidates, "peer_group int, variant_id bigint, appeal double"
        ),
        spark.createDataFrame(shops, "location_id bigint, peer_group int"),
        spark.createDataFrame(carried, "location_id bigint, variant_id bigint"),
        length=3,
    )
    assert values(recommendations_df, "location_id", "rank", "variant_id") == expected
