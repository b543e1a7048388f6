"""Predict one-week stockout probability for in-stock shelves with a logistic regression fitted across all shelves."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, log, log1p

from shelfledger.functions.numbers import clamp_non_negative
from shelfledger.models.artifacts import ArtifactStore
from shelfledger.models.shelf_weeks import build_holdout_shelf_weeks
from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources


def risk_features() -> dict[str, Column]:
    """Return features for stock relative to sales rate, stockout history and the variant's chain-wide supply."""
    stock = col("on_hand")
    sales_rate = col("usual_pace")
    return {
        "log_stock": log(stock),
        "log_pace": log1p(sales_rate),
        "log_last_week": log1p(clamp_non_negative("units")),
        "demand_share": sales_rate / (sales_rate + stock),
        "often_out": col("out_share"),
        "often_refilled": col("refill_share"),
        "chain_shortage": col("chain_out_share"),
        "chain_refills": log("chain_refill_ratio"),
    }


def risk_of_running_out(weeks: DataFrame, artifacts: ArtifactStore) -> DataFrame:
    """Train on in-stock shelf weeks before week 0 and score those of week 0. Without training data, risk is 0.5."""
    features = risk_features()
    in_stock_df = weeks.filter(col("on_hand") > 0).withColumns(
        features | {"label": col("runs_out_next").cast("double")}
    )
    in_stock_df = materialize(
        in_stock_df.select(*SHELF_KEYS, "week", "on_hand", "label", *features)
    )
    model = artifacts.train(
        in_stock_df.filter(col("week") < 0),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(family="binomial", regParam=1e-3),
    )
    risk = (
        _predicted_probability(model.stages[-1], list(features)) if model else lit(0.5)
    )
    latest_df = in_stock_df.filter(col("week") == 0)
    return latest_df.select(
        *SHELF_KEYS,
        "on_hand",
        (col("label") == 1).alias("ran_out"),
        F.round(risk, 6).alias("risk")
    )


def _predicted_probability(
    model: LogisticRegressionModel, feature_cols: list[str]
) -> Column:
    """Return the prediction as a column expression, since ``transform`` would serialize the session to the tasks."""
    terms = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, feature_cols, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def stockout_risk_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a model of one-week stockout risk per shop and variant, and evaluate it on the last week.

    Returns the predicted ``risk`` and the actual ``ran_out`` outcome for each shelf that was in stock a week
    before the planning date. The report includes the ROC AUC and the Brier score.
    """
    artifacts = ArtifactStore(spark, target, "stockout_risk_model")
    weekly_df = build_holdout_shelf_weeks(Sources(spark, source_dir), rules)
    risks_df = artifacts.store("risks", risk_of_running_out(weekly_df, artifacts))
    labelled_df = risks_df.withColumn("label", col("ran_out").cast("double"))
    metrics = labelled_df.agg(
        count("*").alias("test_rows"),
        count_if("ran_out").alias("ran_out"),
        avg((col("risk") - col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = 0 < metrics["ran_out"] < metrics["test_rows"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    artifacts.report(
        **metrics.asDict(),
        roc_area=evaluator.evaluate(labelled_df) if has_both_classes else None
    )
    return risks_df
