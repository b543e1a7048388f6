"""Tests for name-based category imputation and time-of-day demand clustering. Product names are synthetic."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from shelfledger.definitions import load_definition, inline_dependencies
from shelfledger.functions.clock import DAY_PARTS
from shelfledger.models.assortment import assortment_recommendations
from shelfledger.models.categories import category_imputation
from shelfledger.models.censored_demand import censored_demand_model
from shelfledger.models.clustering import with_cluster
from shelfledger.models.demand_patterns import demand_pattern_clusters
from tests.support.records import TEA, make_listing, values, write_sources
from tests.support.sql import assert_same_rows, run_sql


def test_learns_categories_from_training_rows(spark, sample_dir, tmp_path):
    predictions_df = category_imputation(spark, sample_dir, str(tmp_path))
    split_sql = """-- builds on: product_history
        SELECT variant_id, if(macro_category IS NULL, 'unlabelled', if(variant_id % 5 = 0, 'test', 'train')) AS role,
               macro_category
        FROM product_history WHERE is_current
    """
    assert_same_rows(
        predictions_df.drop("predicted_category"),
        run_sql(inline_dependencies(split_sql), sample_dir),
    )
    test_pdf = predictions_df.where("role = 'test'").toPandas()
    accuracy = (test_pdf.predicted_category == test_pdf.macro_category).mean()
    assert accuracy > 0.5
    assert (
        json.loads((tmp_path / "category_imputation/report.json").read_text())[
            "accuracy"
        ]
        == accuracy
    )


def test_imputation_uses_full_names_ignores_case_and_holds_out_test_rows(
    spark, tmp_path
):
    catalog = {
        2: ("Green Tea", "Drinks"),
        3: ("Black Tea", "Drinks"),
        4: ("Rye Bread", "Bakery"),
        5: ("Soap", "Care"),
        6: ("very " * 2_000 + "fresh RYE BREAD", "0"),
        7: (None, None),
    }
    listings = [
        make_listing(
            "2020-10-01T09:00:00",
            variant_id,
            product_name=name,
            macro_category=category,
        )
        for variant_id, (name, category) in catalog.items()
    ]
    predictions_df = category_imputation(
        spark, write_sources(tmp_path, product_loads=listings)
    )
    assert values(predictions_df, "variant_id", "predicted_category")[3:] == [
        (5, "Drinks"),
        (6, "Bakery"),
        (7, "Drinks"),
    ]


def test_predicted_category_is_null_without_training_rows(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, product_loads=[make_listing("2020-10-01T09:00:00")]
    )
    assert values(category_imputation(spark, source_dir)) == [
        (TEA, "unlabelled", None, None)
    ]


def test_clusters_are_compact_and_centroids_are_saved(spark, sample_dir, tmp_path):
    clusters_pdf = demand_pattern_clusters(spark, sample_dir, str(tmp_path)).toPandas()
    shares = clusters_pdf[list(DAY_PARTS)].to_numpy()
    centroids = clusters_pdf.groupby("cluster")[list(DAY_PARTS)].mean().to_numpy()
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(clusters_pdf.cluster)) == list(range(6))
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.95
    assert ((shares - centroids[clusters_pdf.cluster]) ** 2).sum() <= 0.5 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    saved_centroids_df = spark.read.parquet(
        str(tmp_path / "demand_pattern_clusters/cluster_means")
    )
    np.testing.assert_allclose(
        saved_centroids_df.orderBy("cluster").select(*DAY_PARTS).collect(), centroids
    )


@pytest.mark.parametrize(("rows", "profiles"), [(1, 1), (9, 1), (9, 2)])
def test_assigns_one_cluster_per_profile_when_fewer_than_k(spark, rows, profiles):
    clustered_df = with_cluster(
        spark.range(rows), array(1.0 + col("id") % profiles, lit(0.5)), 6, "cluster"
    )
    assert len(set(values(clustered_df, "cluster"))) == profiles


def test_day_part_shares_match_reference_sql(spark, awkward_dir):
    day_part_expr = "hour(local_order_timestamp) // 6"
    share_exprs = ", ".join(
        f"avg(if({day_part_expr} = {i}, 1, 0)) AS {day_part}"
        for i, day_part in enumerate(DAY_PARTS)
    )
    sql = f"SELECT variant_id, count(*) AS line_count, {share_exprs} FROM ({load_definition('net_order_lines')}) GROUP BY ALL"
    expected = run_sql(f"{sql} HAVING line_count >= 20", awkward_dir)
    assert_same_rows(
        demand_pattern_clusters(spark, awkward_dir).drop("cluster"), expected
    )


@pytest.mark.parametrize(
    "job", [demand_pattern_clusters, assortment_recommendations, censored_demand_model]
)
def test_output_is_empty_without_sales(spark, tmp_path, job):
    assert job(spark, write_sources(tmp_path)).isEmpty()
