"""Intermittent demand forecasting with Croston's method."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, row_number, when

from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.plans.sales.lines import filter_sales_with_location, get_sold_lines
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources


def croston_forecast(lines: DataFrame, smoothing: float) -> DataFrame:
    """Forecast daily demand from smoothed demand sizes and intervals, for shelves with at least two demand days.

    Exponential smoothing is computed in closed form, as a sum in which each weight decays with the
    number of later observations, so no recursion is needed.
    """
    date_window = Window.partitionBy(*SHELF_KEYS).orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_demand = (
        filter_sales_with_location(lines)
        .filter(col("sales_quantity") > 0)
        .groupBy(*SHELF_KEYS, col("local_order_date").alias("date"))
        .agg(F.sum("sales_quantity").alias("size"))
        .withColumns(
            {
                "gap": datediff("date", lag("date").over(date_window)),
                "place": row_number().over(date_window),
                "demand_days": count("*").over(full_window),
            }
        )
    )

    def smooth(col_name: str, first_row: int) -> Column:
        base_weight = when(col("place") == first_row, 1.0).otherwise(smoothing)
        return F.sum(
            col(col_name)
            * base_weight
            * F.pow(1 - smoothing, col("demand_days") - col("place"))
        )

    return (
        daily_demand.filter(col("demand_days") >= 2)
        .groupBy(*SHELF_KEYS, "demand_days")
        .agg(
            F.max("date").alias("last_demand_date"),
            smooth("size", first_row=1).alias("smoothed_size"),
            smooth("gap", first_row=2).alias("smoothed_gap"),
        )
        .withColumn("daily_forecast", col("smoothed_size") / col("smoothed_gap"))
    )


def intermittent_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    smoothing: float = 0.1,
) -> DataFrame:
    """Forecast daily demand for products with intermittent sales using Croston's method."""
    return croston_forecast(
        get_sold_lines(Sources(spark, source_dir), rules), smoothing
    )
