"""Tests for the censored demand model, using simulated shops with known true demand."""

import json
import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from shelfledger.definitions import load_definition
from shelfledger.models.censored_demand import (
    DemandModel,
    censored_demand_model,
    label_shelf_days,
)
from shelfledger.plans.dimensions import SHELF_KEYS
from tests.support.records import values
from tests.support.sql import assert_same_rows, run_sql

_RATES = np.array([0.5, 1.0, 2.0, 3.0])
_SUBSTITUTION = {"Water": 0.6, "Soap": 0.0}


def _simulate_aisle_days(rng, location_id, first_variant_id, category):
    """Yield daily rows for one shop and category, with higher weekend demand, low stock and random restocking."""
    stock = np.full(len(_RATES), 6)
    for day in (date(2020, 9, 1) + timedelta(days=offset) for offset in range(150)):
        demand = rng.poisson(_RATES * (1.6 if day.weekday() >= 5 else 1))
        in_stock = stock > 0
        restocked_at_noon = ~in_stock & (rng.random(len(stock)) < 0.4)
        afternoon_sales = restocked_at_noon * rng.binomial(demand, 0.5)
        diverted_units = rng.binomial(
            (demand - afternoon_sales)[~in_stock].sum(), _SUBSTITUTION[category]
        )
        substitute_demand = (
            rng.multinomial(diverted_units, _RATES * in_stock / _RATES[in_stock].sum())
            if in_stock.any()
            else 0
        )
        sales = np.minimum(demand + substitute_demand, stock) + afternoon_sales
        restocked_at_night = (stock > sales) & (rng.random(len(stock)) < 0.5)
        stock = np.where(restocked_at_noon | restocked_at_night, 6, stock - sales)
        for i in range(len(_RATES)):
            yield day, location_id, first_variant_id + i, category, stock[i], sales[
                i
            ], demand[i]


@pytest.fixture(scope="module")
def simulated(spark):
    """Return daily estimates joined to the ground-truth ``demand``, and the model fitted without that column."""
    rng = np.random.default_rng(8)
    aisles = product(range(12), enumerate(_SUBSTITUTION))
    rows = [
        row
        for location_id, (i, category) in aisles
        for row in _simulate_aisle_days(rng, location_id, 10 * i, category)
    ]
    columns = [
        "date",
        *SHELF_KEYS,
        "micro_category",
        "inventory_quantity",
        "sales_quantity",
        "demand",
    ]
    ground_truth_pdf = pd.DataFrame(rows, columns=columns)
    daily_df = label_shelf_days(
        spark.createDataFrame(ground_truth_pdf.drop(columns="demand"))
    ).cache()
    model = DemandModel.learn(daily_df)
    return (
        ground_truth_pdf.merge(
            model.estimate(daily_df).drop("sales_quantity").toPandas(),
            on=["date", *SHELF_KEYS],
        ),
        model,
    )


def test_recovers_demand_from_biased_sales(simulated):
    daily_pdf, _ = simulated
    totals_pdf = daily_pdf.groupby("variant_id")[
        ["sales_quantity", "true_demand", "demand"]
    ].sum()
    assert (totals_pdf.sales_quantity / totals_pdf.demand).min() < 0.7
    assert (totals_pdf.sales_quantity / totals_pdf.demand).max() > 1.3
    np.testing.assert_allclose(totals_pdf.true_demand, totals_pdf.demand, rtol=0.1)


def test_daily_estimates_have_lower_mse_than_sales(simulated):
    daily_pdf, _ = simulated
    assert ((daily_pdf.true_demand - daily_pdf.demand) ** 2).mean() < 0.5 * (
        (daily_pdf.sales_quantity - daily_pdf.demand) ** 2
    ).mean()


def test_learns_substitution_rate_per_category(simulated):
    _, model = simulated
    substitution_rates = [
        rate for (rate,) in values(model.substitution, "substitution")
    ]
    assert substitution_rates == pytest.approx(sorted(_SUBSTITUTION.values()), abs=0.12)


def test_model_beats_average_sales_baseline_on_holdout(spark, sample_dir, tmp_path):
    demand_df = censored_demand_model(spark, sample_dir, str(tmp_path))
    shelf_days_sql = f"SELECT date, location_id, variant_id, sales_quantity FROM ({load_definition('location_sku_daily')})"
    assert_same_rows(
        demand_df.select("date", *SHELF_KEYS, "sales_quantity"),
        run_sql(shelf_days_sql, sample_dir),
    )
    report = json.loads((tmp_path / "censored_demand_model/report.json").read_text())
    assert report["model_log_loss"] < report["average_sales_log_loss"]


def test_demand_is_finite_on_edge_case_data(spark, awkward_dir):
    demand_df = censored_demand_model(spark, awkward_dir)
    assert (
        demand_df.count()
        == run_sql(load_definition("location_sku_daily"), awkward_dir).num_rows
    )
    assert all(0 <= units < math.inf for (units,) in values(demand_df, "true_demand"))
