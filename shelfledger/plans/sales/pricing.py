"""Price history, promotion uplift and price elasticity, based on the prices customers paid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    lead,
    log,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    when,
)

from shelfledger.functions.clock import week_start
from shelfledger.functions.numbers import safe_divide
from shelfledger.operators.periods import is_run_start
from shelfledger.plans.catalog.history import (
    get_current_versions,
    build_version_history,
    with_version_attributes,
)
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.sales.lines import get_net_sales_lines, get_sold_lines
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources


def build_price_periods(lines: DataFrame, *sum_columns: str) -> DataFrame:
    """Collapse each variant's consecutive selling days with the same daily price into periods.

    The daily price is the most frequent positive price on that day's lines, with ties going to the higher price.
    Days without sales do not end a period. ``sum_columns`` are summed per period along with the units.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("units", *sum_columns)]
    daily_prices = (
        lines.filter(col("sku_price") > 0)
        .withColumn("units", col("sales_quantity"))
        .groupBy(
            "variant_id",
            col("local_order_date").alias("date"),
            col("sku_price").alias("price"),
        )
        .agg(count("*").alias("lines"), *sum_exprs)
        .groupBy("variant_id", "date")
        .agg(F.max(struct("lines", "price"))["price"].alias("price"), *sum_exprs)
    )
    variant_window = Window.partitionBy("variant_id")
    periods = (
        daily_prices.withColumn(
            "changed_on", when(is_run_start(["variant_id"], ["price"]), col("date"))
        )
        .withColumn(
            "first_date", F.max("changed_on").over(variant_window.orderBy("date"))
        )
        .groupBy("variant_id", "first_date", "price")
        .agg(
            F.max("date").alias("last_date"),
            count("*").alias("selling_days"),
            *sum_exprs,
        )
    )
    previous_price = (
        lag("price").over(variant_window.orderBy("first_date")).alias("previous_price")
    )
    period_columns = ("variant_id", "first_date", "last_date", "selling_days", "price")
    return periods.select(*period_columns, previous_price, "units", *sum_columns)


def with_margin(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``margin`` (net of discounts, refunds and cost) and ``costed_units``; both are null if cost is unknown."""
    margin = col("net_sales") - col("unit_cost") * col("net_quantity")
    lines_with_cost = with_version_attributes(
        lines, versions, "local_order_date", "unit_cost"
    )
    return lines_with_cost.withColumns(
        {
            "margin": margin,
            "costed_units": when(margin.isNotNull(), col("sales_quantity")),
        }
    )


def find_temporary_price_cuts(periods: DataFrame) -> DataFrame:
    """Find periods priced below both adjacent periods, and compare their sales rate and margin with the previous one.

    A period lasts until the next begins. ``margin_error`` is the standard error of ``extra_margin``, assuming
    Poisson-distributed unit counts. One unit is added to each period to keep the estimate conservative.
    """
    variant_window = Window.partitionBy("variant_id").orderBy("first_date")
    price, regular_price, units, duration_ratio = (
        col(name) for name in ("price", "previous_price", "units", "scale")
    )
    unit_margin = safe_divide(col("margin"), col("costed_units"))
    regular_margin = col("regular_margin")
    periods_with_baseline = periods.withColumn(
        "days", datediff(lead("first_date").over(variant_window), "first_date")
    ).withColumns(
        {
            "next_price": lead(price).over(variant_window),
            "earlier_units": lag(units).over(variant_window),
            "regular_margin": lag(unit_margin).over(variant_window),
            "scale": col("days") / lag("days").over(variant_window),
        }
    )
    expected_units = col("earlier_units") * duration_ratio
    extra_margin = units * unit_margin - expected_units * regular_margin
    std_error = sqrt(
        (F.abs(units) + 1) * unit_margin**2
        + (F.abs("earlier_units") + 1) * (duration_ratio * regular_margin) ** 2
    )
    outcome = (
        when(extra_margin > 2 * std_error, "pays")
        .when(extra_margin < -2 * std_error, "loses")
        .otherwise("unclear")
    )
    return periods_with_baseline.filter(
        (price < regular_price) & (price < col("next_price"))
    ).select(
        *(
            "variant_id",
            "first_date",
            "days",
            regular_price.alias("regular_price"),
            price,
            units,
        ),
        expected_units.alias("expected_units"),
        (units * price - expected_units * regular_price).alias("extra_revenue"),
        extra_margin.alias("extra_margin"),
        std_error.alias("margin_error"),
        outcome.alias("outcome"),
    )


def estimate_elasticity_by_category(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Estimate price elasticity per macro category by regressing log weekly units on log weekly maximum price.

    Each variant is centred on its own means (fixed effects), so only within-variant price changes
    affect the slope. Variants whose price never changed are excluded.
    """
    weekly_observations = (
        lines.filter((col("sku_price") > 0) & (col("sales_quantity") > 0))
        .groupBy("variant_id", week_start(col("local_order_date")))
        .agg(
            log(F.max("sku_price")).alias("x"), log(F.sum("sales_quantity")).alias("y")
        )
    )
    moments = weekly_observations.groupBy("variant_id").agg(
        count("*").alias("weeks"),
        (F.min("x") < F.max("x")).alias("price_changed"),
        regr_sxy("y", "x").alias("sxy"),
        regr_sxx("y", "x").alias("sxx"),
    )
    return (
        moments.filter("price_changed")
        .join(variants, "variant_id", "left")
        .groupBy("macro_category")
        .agg(
            count("*").alias("variant_count"),
            F.sum("weeks").alias("observations"),
            safe_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )


def price_history(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive each variant's shelf price periods from the prices actually paid."""
    return build_price_periods(get_sold_lines(Sources(spark, source_dir), rules))


def promotion_uplift(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the incremental revenue and margin of each temporary price cut, to identify profitable promotions.

    ``outcome`` is 'pays' or 'loses' if the extra margin is more than two standard errors from zero, else 'unclear'.
    """
    sources = Sources(spark, source_dir)
    lines = with_margin(
        get_net_sales_lines(sources, rules),
        build_version_history(build_daily_catalog(sources, rules)),
    )
    return find_temporary_price_cuts(
        build_price_periods(lines, "margin", "costed_units")
    )


def price_elasticity(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the price elasticity of weekly demand for each category."""
    sources = Sources(spark, source_dir)
    lines = get_sold_lines(sources, rules).filter(
        col("local_order_date").between(*rules.whole_weeks)
    )
    return estimate_elasticity_by_category(
        lines, get_current_versions(build_daily_catalog(sources, rules))
    )
