"""Tests for the demand forecast and stockout risk models: completeness, holdout accuracy and data leakage."""

import json
import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from shelfledger.definitions import inline_dependencies
from shelfledger.models.artifacts import ArtifactStore
from shelfledger.models.shelf_weeks import build_shelf_weeks
from shelfledger.models.stockout_risk import risk_of_running_out, stockout_risk_model
from shelfledger.models.weekly_demand import forecast_next_week, weekly_demand_forecast
from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.plans.planning.shelf_days import build_demand_days
from shelfledger.rules import DEFAULT_RULES
from shelfledger.sources.reader import Sources
from tests.support.records import SHOP, update, values, write_sources
from tests.support.sql import assert_same_rows, run_sql

_SHELVES_SQL = inline_dependencies("""-- builds on: location_sku_daily
    SELECT location_id, variant_id, max(inventory_quantity) FILTER (date = '2020-12-13') AS on_hand,
           cast(sum(if(date > '2020-12-13', sales_quantity, 0)) AS BIGINT) AS actual_units,
           cast(sum(if(date BETWEEN '2020-12-07' AND '2020-12-13', sales_quantity, 0)) AS BIGINT) AS naive_units,
           count(*) FILTER (date > '2020-12-13' AND inventory_quantity <= 0) > 0 AS ran_out
    FROM location_sku_daily
    GROUP BY ALL
    HAVING bool_or(date = '2020-12-13')
""")


def _assert_complete_forecasts(forecasts_df, source_dir):
    expected = run_sql(
        f"SELECT location_id, variant_id, actual_units, naive_units FROM ({_SHELVES_SQL})",
        source_dir,
    )
    assert_same_rows(forecasts_df.drop("forecast_units"), expected)
    assert all(
        0 <= units < math.inf for (units,) in values(forecasts_df, "forecast_units")
    )


def _assert_complete_risks(risks_df, source_dir):
    in_stock_sql = f"SELECT location_id, variant_id, on_hand, ran_out FROM ({_SHELVES_SQL}) WHERE on_hand > 0"
    assert_same_rows(risks_df.drop("risk"), run_sql(in_stock_sql, source_dir))
    assert all(0 <= risk <= 1 for (risk,) in values(risks_df, "risk"))


def test_forecast_beats_naive_baseline(spark, sample_dir, tmp_path):
    forecasts_df = weekly_demand_forecast(spark, sample_dir, str(tmp_path))
    _assert_complete_forecasts(forecasts_df, sample_dir)
    forecasts_pdf = forecasts_df.toPandas()
    report = json.loads((tmp_path / "weekly_demand_forecast/report.json").read_text())
    assert report["model_rmse"] == pytest.approx(
        ((forecasts_pdf.forecast_units - forecasts_pdf.actual_units) ** 2).mean() ** 0.5
    )
    assert report["model_rmse"] < 0.9 * report["naive_rmse"]
    assert PipelineModel.load(str(tmp_path / "weekly_demand_forecast/model")).stages


def test_forecast_tracks_best_seller_and_level_shift_but_ignores_bulk_purchase(spark):
    rng = np.random.default_rng(9)
    cutoff = date(2020, 12, 13)
    best_seller_id = 0
    bulk_purchase_id = 1
    level_shift_id = 2
    daily_rates = [900.0, 2.0, *rng.uniform(0.05, 0.3, 300)]
    rate_overrides = {(bulk_purchase_id, -3): 5_000} | {
        (level_shift_id, day): 70 for day in range(-6, 8)
    }
    daily_rows = [
        (
            cutoff + timedelta(days=day),
            SHOP,
            variant_id,
            5,
            rng.poisson(rate_overrides.get((variant_id, day), rate)),
        )
        for variant_id, rate in enumerate(daily_rates)
        for day in range(-69, 8)
    ]
    schema = "date date, location_id bigint, variant_id bigint, inventory_quantity bigint, sales_quantity bigint"
    weekly_df = build_shelf_weeks(spark.createDataFrame(daily_rows, schema), cutoff)
    forecasts = dict(
        values(
            forecast_next_week(weekly_df, ArtifactStore(spark, None, "trial")),
            "variant_id",
            "forecast_units",
        )
    )
    assert forecasts[best_seller_id] == pytest.approx(7 * 900, rel=0.04)
    assert forecasts[bulk_purchase_id] < 30
    assert forecasts[level_shift_id] == pytest.approx(7 * 70, rel=0.15)


def test_risk_model_ranks_actual_stockouts_higher(spark, sample_dir, tmp_path):
    risks_df = stockout_risk_model(spark, sample_dir, str(tmp_path))
    _assert_complete_risks(risks_df, sample_dir)
    risks_pdf = risks_df.toPandas()
    n_positive = risks_pdf.ran_out.sum()
    n_negative = (~risks_pdf.ran_out).sum()
    roc_auc = (
        risks_pdf.risk.rank()[risks_pdf.ran_out].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert roc_auc > 0.75
    assert json.loads((tmp_path / "stockout_risk_model/report.json").read_text())[
        "roc_area"
    ] == pytest.approx(roc_auc)
    assert PipelineModel.load(str(tmp_path / "stockout_risk_model/model")).stages


def test_predictions_are_valid_on_edge_case_data(spark, awkward_dir):
    _assert_complete_forecasts(weekly_demand_forecast(spark, awkward_dir), awkward_dir)
    _assert_complete_risks(stockout_risk_model(spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize("stocked_since", ["2020-12-12", "2020-10-01"])
def test_predicts_for_shelf_without_history_or_events(spark, tmp_path, stocked_since):
    source_dir = write_sources(
        tmp_path, inventory_levels=[update(f"{stocked_since}T12:00:00-05:00", 3)]
    )
    _assert_complete_forecasts(weekly_demand_forecast(spark, source_dir), source_dir)
    _assert_complete_risks(stockout_risk_model(spark, source_dir), source_dir)


@pytest.mark.parametrize(
    ("predict", "column"),
    [(forecast_next_week, "forecast_units"), (risk_of_running_out, "risk")],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, awkward_dir, predict, column
):
    cutoff = date(2020, 12, 13)
    daily_df = build_demand_days(Sources(spark, awkward_dir), DEFAULT_RULES)
    measure_cols = ("inventory_quantity", "sales_quantity")
    artifacts = ArtifactStore(spark, None, "trial")
    perturbed_df = daily_df.withColumns(
        {
            name: when(col("date") > cutoff, 50).otherwise(col(name))
            for name in measure_cols
        }
    )
    expected_df, actual_df = (
        predict(build_shelf_weeks(df, cutoff), artifacts)
        for df in (daily_df, perturbed_df)
    )
    assert values(expected_df, *SHELF_KEYS, column) == values(
        actual_df, *SHELF_KEYS, column
    )
