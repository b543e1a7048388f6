"""Validate sketch estimates and samples against exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from shelfledger.definitions import load_definition, inline_dependencies
from shelfledger.plans.sales.estimates import (
    approx_best_sellers,
    approx_distinct_buyers,
    find_heavy_hitter_variants,
)
from shelfledger.plans.stock.closing_reports import (
    approx_stock_quantiles,
    cycle_count_sample,
    sample_shelves_by_location,
)
from tests.support.records import values
from tests.support.sql import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def _run_exact_query(sql, source_dir):
    return run_sql(inline_dependencies(sql), source_dir).to_pandas()


def test_approx_distinct_buyers_and_variants_are_within_tolerance(spark, source_dir):
    sql = """-- builds on: net_order_lines, report_dates
        SELECT date, sales_location_id AS location_id, count(*) AS line_count,
               count(DISTINCT customer_name) AS buyers, count(DISTINCT variant_id) AS variants
        FROM report_dates JOIN net_order_lines ON local_order_date >= date - 28 AND local_order_date < date
        WHERE date >= DATE '2020-10-07' AND sales_location_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    exact_pdf = _run_exact_query(sql, source_dir)
    approx_pdf = (
        approx_distinct_buyers(spark, source_dir)
        .orderBy("date", "location_id")
        .toPandas()
    )
    exact_columns = ["date", "location_id", "line_count"]
    assert approx_pdf[exact_columns].equals(exact_pdf[exact_columns])
    for column in ("buyers", "variants"):
        assert (
            abs(approx_pdf[column] - exact_pdf[column])
            <= np.maximum(2, 0.05 * exact_pdf[column])
        ).all()


def test_best_sellers_include_all_heavy_hitters_and_exclude_rare_variants(
    spark, source_dir
):
    order_lines = run_sql(
        f"FROM ({load_definition('net_order_lines')}) WHERE sales_location_id NOTNULL",
        source_dir,
    ).to_pylist()
    shelf_counts = Counter(
        (row["sales_location_id"], row["variant_id"]) for row in order_lines
    )
    location_counts = Counter(row["sales_location_id"] for row in order_lines)
    best_sellers = approx_best_sellers(spark, source_dir).collect()
    assert {row[:2] for row in best_sellers} >= {
        shelf
        for shelf, n in shelf_counts.items()
        if n >= 0.01 * location_counts[shelf[0]]
    }
    for location_id, variant_id, location_lines, estimate in best_sellers:
        assert location_lines == location_counts[location_id]
        assert shelf_counts[location_id, variant_id] >= 0.005 * location_lines
        assert (
            abs(estimate - shelf_counts[location_id, variant_id])
            <= 0.005 * location_lines
        )


def test_best_sellers_stay_within_error_bound_when_sketch_capacity_is_exceeded(spark):
    line_number = col("id")
    variant_id = (
        when(line_number % 100 == 0, -1)
        .when(line_number % 210 == 1, -2)
        .otherwise(line_number % 30_011)
    )
    lines_df = spark.range(0, 200_000, 1, 7).withColumns(
        {"sales_location_id": lit(1), "variant_id": variant_id}
    )
    [(heavy_hitter_id, estimate)] = values(
        find_heavy_hitter_variants(lines_df), "variant_id", "estimated_lines"
    )
    assert (heavy_hitter_id, estimate) == (-1, pytest.approx(2_000, abs=1_000))


def test_stock_quantile_rank_error_is_within_half_a_percent(spark, source_dir):
    inventory_pdf = (
        run_sql(load_definition("daily_inventory"), source_dir)
        .to_pandas()
        .dropna(subset="inventory_quantity")
    )
    groups = dict(list(inventory_pdf.groupby(["date", "msa"])["inventory_quantity"]))
    quantile_rows = approx_stock_quantiles(spark, source_dir).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        levels = groups[row["date"], row["msa"]]
        assert (row["shelf_count"], row["min_quantity"], row["max_quantity"]) == (
            len(levels),
            min(levels),
            max(levels),
        )
        for column, probability in {
            "p10": 0.1,
            "p50": 0.5,
            "p90": 0.9,
            "p99": 0.99,
        }.items():
            assert (levels == row[column]).any()
            assert (
                (levels < row[column]).mean() - 0.005
                <= probability
                <= (levels <= row[column]).mean() + 0.005
            )


def test_cycle_count_samples_five_percent_per_location(spark, source_dir):
    inventory_rows = run_sql(
        f"FROM ({load_definition('daily_inventory')}) WHERE date = '2020-12-20'",
        source_dir,
    ).to_pylist()
    candidates = {
        (row["location_id"], row["variant_id"], row["inventory_quantity"])
        for row in inventory_rows
    }
    candidate_counts = Counter(location_id for location_id, _, _ in candidates)
    sample = cycle_count_sample(spark, source_dir).collect()
    assert {row[:3] for row in sample} <= candidates
    assert Counter(row["location_id"] for row in set(sample)) == {
        location_id: math.ceil(n / 20) for location_id, n in candidate_counts.items()
    }
    assert all(
        row["candidate_count"] == candidate_counts[row["location_id"]] for row in sample
    )


def test_sample_is_uniform_and_depends_on_seed_not_partitioning(spark):
    shelves_df = spark.range(20_000).selectExpr(
        "id % 2 AS location_id", "id AS variant_id", "1 AS inventory_quantity"
    )
    sampled_ids = values(
        sample_shelves_by_location(shelves_df, 20, seed=42), "variant_id"
    )
    assert sampled_ids == values(
        sample_shelves_by_location(shelves_df.repartition(3), 20, seed=42), "variant_id"
    )
    assert sampled_ids != values(
        sample_shelves_by_location(shelves_df, 20, seed=43), "variant_id"
    )
    assert np.mean(sampled_ids) / 20_000 == pytest.approx(
        0.5, abs=1.5 / math.sqrt(1_000)
    )
