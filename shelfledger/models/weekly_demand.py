"""Forecast each shelf's units for next week as last week's sales plus a correction fitted across all shelves.

A slow seller's last week is mostly noise, so its longer history and its stock matter. A best seller's
last week is already a precise estimate, and older weeks are stale. Features therefore decay as the
sales rate grows, so coefficients fitted on the many slow sellers cannot distort the few fast ones.
History is also down-weighted when the last week deviates far beyond noise, so the forecast tracks level shifts.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log2, sqrt, when

from shelfledger.functions.numbers import clamp_non_negative, root_mean_square
from shelfledger.models.artifacts import ArtifactStore
from shelfledger.models.shelf_weeks import build_holdout_shelf_weeks
from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

# Weekly sales rates at which the stock features and the history features, respectively, get half weight.
_SLOW_PACE, _FAST_PACE = 5, 100
# Z-score of the last week against the long-run sales rate at which history gets half weight.
_BREAK_DEVIATIONS = 8


def demand_features() -> dict[str, Column]:
    """Return features that compare a shelf's history with its last week and flag low supply or a short history."""
    long_run_rate = col("usual_pace")
    last_week_rate = col("pace")
    z_score = (last_week_rate - long_run_rate) / sqrt(long_run_rate + 1)
    history_weight = _sales_rate_decay(_FAST_PACE) / (
        1 + (z_score / _BREAK_DEVIATIONS) ** 4
    )
    shortfall = when(
        col("on_hand").isNotNull(),
        clamp_non_negative(long_run_rate - clamp_non_negative("on_hand")),
    ).otherwise(0)
    damped_rate = long_run_rate * _sales_rate_decay(_SLOW_PACE)
    return {
        "usually_more": (long_run_rate - last_week_rate) * history_weight,
        "recently_more": (col("recent_pace") - last_week_rate) * history_weight,
        "sold_on_one_day": log2(1 + col("lone_units")),
        "selling_days": col("selling_days") * _sales_rate_decay(_SLOW_PACE),
        "slow_pace": damped_rate,
        "barely_known": damped_rate / col("days_known"),
        "out_now": damped_rate * col("is_out"),
        "out_for_long": damped_rate * col("days_idle") / 7,
        "short_in_a_shortage": shortfall
        * _sales_rate_decay(_SLOW_PACE)
        * col("chain_out_share"),
    }


def _sales_rate_decay(half_weight_rate: float) -> Column:
    return half_weight_rate / (half_weight_rate + col("usual_pace"))


def forecast_next_week(weeks: DataFrame, artifacts: ArtifactStore) -> DataFrame:
    """Train on shelf weeks before week 0 and forecast from week 0. Without training data, the correction is zero."""
    features = demand_features()
    examples_df = weeks.select(
        *SHELF_KEYS,
        *("week", "units", "pace", "next_units"),
        *(feature.alias(name) for name, feature in features.items()),
        (col("next_units") - col("pace")).alias("label"),
        # Inverse-variance weight. A week's variance has a noise component and a drift component.
        (_sales_rate_decay(1) * _sales_rate_decay(_FAST_PACE)).alias("weight"),
    )
    examples_df = materialize(examples_df)
    model = artifacts.train(
        examples_df.filter(col("week") < 0),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(weightCol="weight", regParam=1e-3, solver="normal"),
    )
    latest_df = examples_df.filter(col("week") == 0)
    predictions_df = (
        model.transform(latest_df)
        if model
        else latest_df.withColumn("prediction", lit(0.0))
    )
    return predictions_df.select(
        *SHELF_KEYS,
        col("next_units").alias("actual_units"),
        col("units").alias("naive_units"),
        F.round(clamp_non_negative(col("pace") + col("prediction")), 4).alias(
            "forecast_units"
        ),
    )


def weekly_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a model of next week's units per shop and variant, and evaluate it on the last week.

    Returns each shelf's ``forecast_units`` and ``actual_units`` for that week, with the previous week's units
    as the ``naive_units`` baseline. The report includes the RMSE of both the model and the baseline.
    """
    artifacts = ArtifactStore(spark, target, "weekly_demand_forecast")
    weekly_df = build_holdout_shelf_weeks(Sources(spark, source_dir), rules)
    forecasts_df = artifacts.store(
        "forecasts", forecast_next_week(weekly_df, artifacts)
    )
    metrics_df = forecasts_df.agg(
        count("*").alias("test_rows"),
        root_mean_square(col("forecast_units") - col("actual_units")).alias(
            "model_rmse"
        ),
        root_mean_square(col("naive_units") - col("actual_units")).alias("naive_rmse"),
    )
    artifacts.report(**metrics_df.first().asDict())
    return forecasts_df
