"""Sales reports per variant, category and vendor."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, lit, sqrt, when

from shelfledger.functions.clock import month_start, week_start
from shelfledger.functions.labels import case_when, normalize_text
from shelfledger.functions.money import AMOUNT_TYPE, truncate_to_cents
from shelfledger.functions.numbers import safe_divide, total
from shelfledger.operators.ordering import with_global_row_number
from shelfledger.plans.catalog.history import (
    build_version_history,
    with_version_attributes,
)
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.sales.lines import (
    get_net_sales_lines,
    get_lines_with_refunds,
    get_sold_lines,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

# Exclusive upper bounds on the cumulative revenue share of higher-ranked variants. First match applies; default is C.
_REVENUE_CLASSES = {"A": Decimal("0.8"), "B": Decimal("0.95")}
# Inclusive upper bounds on a variant's coefficient of variation. First match applies; default is Z.
_VARIABILITY_CLASSES = {"X": 0.5, "Y": 1.0}


def classify_variants(
    lines: DataFrame, first_monday: date, last_sunday: date
) -> DataFrame:
    """Classify variants sold in the given full weeks by revenue (ABC) and demand variability (XYZ)."""
    variants = _compute_weekly_variability(lines, first_monday, last_sunday)
    ranked = with_global_row_number(
        variants, [desc("revenue"), "variant_id"], "revenue_rank", {"before": "revenue"}
    )
    preceding_revenue = col("before")
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    rounded_cv = F.round("variation", 6)
    abc = case_when(
        (
            (preceding_revenue < total_revenue * limit, name)
            for name, limit in _REVENUE_CLASSES.items()
        ),
        "C",
    )
    xyz = case_when(
        ((rounded_cv <= limit, name) for name, limit in _VARIABILITY_CLASSES.items()),
        "Z",
    )
    return ranked.select(
        "variant_id",
        col("revenue").cast(AMOUNT_TYPE),
        "units",
        "revenue_rank",
        safe_divide(preceding_revenue, total_revenue).alias("share_before"),
        abc.alias("abc"),
        "variation",
        xyz.alias("xyz"),
    )


def _compute_weekly_variability(
    lines: DataFrame, first_monday: date, last_sunday: date
) -> DataFrame:
    """Compute revenue, units and the coefficient of variation of weekly units per variant.

    Weeks without sales count as 0.
    """
    num_weeks = ((last_sunday - first_monday).days + 1) // 7
    weekly_sales = (
        lines.filter(col("local_order_date").between(first_monday, last_sunday))
        .groupBy("variant_id", week_start(col("local_order_date")))
        .agg(
            F.sum("gross_sales").alias("revenue"),
            F.sum("sales_quantity").alias("units"),
        )
    )
    units = col("units").cast("decimal(18,0)")
    variants = weekly_sales.groupBy("variant_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum(units * units).alias("squares"),
    )
    variation = safe_divide(sqrt(num_weeks * col("squares") - units * units), units)
    return variants.filter((col("revenue") > 0) & (units > 0)).select(
        "variant_id", "revenue", "units", variation.alias("variation")
    )


def compute_margins_by_category(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Roll up sales, cost and margin by month, macro category and micro category, including a grand total.

    Cost and margin cover only the lines that have both net sales and a unit cost.
    """
    keys = ("month_start", "macro_category", "micro_category")
    enriched = with_version_attributes(
        lines,
        versions,
        "local_order_date",
        "macro_category",
        "micro_category",
        "unit_cost",
    )
    cost = when(
        col("net_sales").isNotNull(),
        truncate_to_cents(col("unit_cost") * col("net_quantity")),
    )
    micro_totals = (
        enriched.withColumns(
            {"month_start": month_start(col("local_order_date")), "cost": cost}
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("line_count"),
            F.sum("net_quantity").alias("net_units"),
            F.sum("net_sales").alias("net_sales"),
            count("cost").alias("costed_lines"),
            F.sum("cost").alias("total_cost"),
            F.sum(col("net_sales") - col("cost")).alias("gross_margin"),
        )
    )
    agg_exprs = [
        total(name).cast("bigint" if data_type == "bigint" else AMOUNT_TYPE).alias(name)
        for name, data_type in micro_totals.drop(*keys).dtypes
    ]
    level = when(grouping("macro_category") == 1, "month").when(
        grouping("micro_category") == 1, "macro"
    )
    subtotals = micro_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.otherwise("micro").alias("level"), *agg_exprs
    )
    # Aggregate separately because a grouping set would produce no grand total row for empty input.
    grand_total = micro_totals.agg(lit("total").alias("level"), *agg_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *micro_totals.columns
    )


def aggregate_refunds_by_vendor(lines: DataFrame) -> DataFrame:
    """Aggregate refunds by month of sale and vendor, ignoring case and surrounding spaces in vendor names."""
    return (
        lines.groupBy(
            month_start(col("local_order_date")).alias("month_start"),
            normalize_text(col("vendor")).alias("vendor"),
        )
        .agg(
            count("*").alias("line_count"),
            count_if(col("refund_quantity") > 0).alias("refunded_lines"),
            count_if(col("refund_quantity") > col("sales_quantity")).alias(
                "over_refunded_lines"
            ),
            F.sum("sales_quantity").alias("units_sold"),
            F.sum("refund_quantity").alias("units_refunded"),
            F.sum("refunds").cast(AMOUNT_TYPE).alias("refunds"),
        )
        .withColumn(
            "refund_rate", safe_divide(col("units_refunded"), col("units_sold"))
        )
    )


def abc_xyz_classes(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify variants by revenue share and weekly demand variability to guide stocking policy."""
    return classify_variants(
        get_sold_lines(Sources(spark, source_dir), rules), *rules.whole_weeks
    )


def category_margin_rollup(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report net sales, cost and margin by month and category, with subtotals and a grand total."""
    sources = Sources(spark, source_dir)
    return compute_margins_by_category(
        get_net_sales_lines(sources, rules),
        build_version_history(build_daily_catalog(sources, rules)),
    )


def vendor_refund_rates(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report monthly refund rates per vendor to identify product quality problems."""
    return aggregate_refunds_by_vendor(
        get_lines_with_refunds(Sources(spark, source_dir), rules)
    )
