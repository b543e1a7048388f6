"""Sales reports per location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    hour,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from shelfledger.functions.clock import WEEKDAYS, week_start
from shelfledger.functions.money import AMOUNT_TYPE
from shelfledger.functions.numbers import (
    zero_if_null,
    safe_divide,
    total,
    integer_divide,
)
from shelfledger.operators.joins import join_aggregate
from shelfledger.plans.dimensions import get_location_codes
from shelfledger.plans.sales.lines import (
    filter_sales_with_location,
    get_net_sales_lines,
    get_lines_with_refunds,
    get_sold_lines,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

_RANKING_KEYS = ("week_start", "location_id")


def rank_weekly_top_variants(lines: DataFrame, length: int) -> DataFrame:
    """Return the top ``length`` variants by net units per location and week, breaking ties by lowest id.

    Each task keeps only its local top N variants, so the full ranking is never sorted.
    """
    weekly_units = materialize(
        filter_sales_with_location(lines)
        .groupBy(
            week_start(col("local_order_date")).alias("week_start"),
            "location_id",
            "variant_id",
        )
        .agg(F.sum("net_quantity").alias("net_units"))
        .filter(col("net_units") > 0)
    )
    rank_window = Window.partitionBy(*_RANKING_KEYS).orderBy(
        desc("net_units"), "variant_id"
    )
    ranked = weekly_units.withColumn("sales_rank", row_number().over(rank_window))
    top_variants = materialize(ranked.filter(col("sales_rank") <= length))
    location_totals = weekly_units.groupBy(*_RANKING_KEYS).agg(
        F.sum("net_units").alias("chart_units")
    )
    return (
        top_variants.join(location_totals, list(_RANKING_KEYS))
        .join(
            _compute_previous_week_ranks(top_variants, weekly_units),
            [*_RANKING_KEYS, "variant_id"],
            "left",
        )
        .select(
            *_RANKING_KEYS,
            "sales_rank",
            "variant_id",
            "net_units",
            safe_divide(col("net_units"), col("chart_units")).alias("unit_share"),
            "previous_rank",
        )
    )


def _compute_previous_week_ranks(
    top_variants: DataFrame, weekly_units: DataFrame
) -> DataFrame:
    """Compute each top variant's previous-week rank, even outside the top N, by counting variants at or above it."""
    lookup_keys = top_variants.select(
        date_sub("week_start", 7).alias("week_start"), "location_id", "variant_id"
    )
    previous_units = weekly_units.join(
        lookup_keys, lookup_keys.columns, "left_semi"
    ).toDF(*_RANKING_KEYS, "own_id", "own_units")
    ranks_at_or_above = struct(-col("net_units"), "variant_id") <= struct(
        -col("own_units"), "own_id"
    )
    return (
        join_aggregate(
            weekly_units, previous_units, _RANKING_KEYS, where=ranks_at_or_above
        )
        .groupBy(
            date_add("week_start", 7).alias("week_start"),
            "location_id",
            col("own_id").alias("variant_id"),
        )
        .agg(count("*").cast("int").alias("previous_rank"))
    )


def pivot_units_by_hour_and_weekday(lines: DataFrame) -> DataFrame:
    """Pivot units sold into 24 hourly rows per sales location, with one column per weekday."""
    weekday_columns = [name.lower() for name in WEEKDAYS]
    units_by_hour_of_week = lines.groupBy(
        "sales_location_id",
        (weekday("local_order_date") * 24 + hour("local_order_timestamp")).alias(
            "cell"
        ),
    ).agg(F.sum("sales_quantity").alias("units"))
    location_profiles = units_by_hour_of_week.groupBy("sales_location_id").agg(
        map_from_entries(collect_list(struct("cell", "units"))).alias("by_cell"),
        F.sum("units").alias("location_units"),
    )
    pivoted = location_profiles.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    ).withColumns(
        {
            name: zero_if_null(
                try_element_at("by_cell", day_index * 24 + col("hour_of_day"))
            )
            for day_index, name in enumerate(weekday_columns)
        }
    )
    units = sum(col(name) for name in weekday_columns)
    share = safe_divide(units, col("location_units"))
    return pivoted.select(
        "sales_location_id",
        "hour_of_day",
        *weekday_columns,
        units.alias("units"),
        share.alias("hour_share"),
    )


def aggregate_weekly_totals(lines: DataFrame, location_codes: DataFrame) -> DataFrame:
    """Aggregate sales per location and week, with net sales growth where the previous week's were positive."""
    weekly_totals = lines.groupBy(
        week_start(col("local_order_date")).alias("week_start"), "sales_location_id"
    ).agg(
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_name").alias("buyer_count"),
        count_distinct("variant_id").alias("variant_count"),
        total("net_quantity").alias("net_units"),
        total("discounts").cast(AMOUNT_TYPE).alias("discounts"),
        total("net_sales").cast(AMOUNT_TYPE).alias("net_sales"),
    )
    previous_week_window = (
        Window.partitionBy("sales_location_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_sales = F.max("net_sales").over(previous_week_window)
    growth = when(
        previous_sales > 0,
        safe_divide(col("net_sales") - previous_sales, previous_sales),
    )
    keys = weekly_totals.columns[:2]
    measures = weekly_totals.columns[2:]
    return weekly_totals.join(location_codes, "sales_location_id", "left").select(
        *keys, "location_code", *measures, growth.alias("sales_growth")
    )


def allocate_unlocated_units(lines: DataFrame) -> DataFrame:
    """Allocate each variant's weekly unlocated units to the locations that sold it, by the largest remainder method.

    If no location sold the variant that week, the units stay on a row with a null location.
    """
    weekly_units = (
        lines.filter(col("sales_quantity") > 0)
        .groupBy(
            week_start(col("local_order_date")).alias("week_start"),
            "variant_id",
            col("sales_location_id").alias("location_id"),
        )
        .agg(F.sum("sales_quantity").alias("units"))
    )
    variant_week_window = Window.partitionBy("variant_id", "week_start")
    has_location = col("location_id").isNotNull()
    allocation_targets = weekly_units.withColumns(
        {
            "to_spread": F.sum(when(~has_location, col("units"))).over(
                variant_week_window
            ),
            "all_located": F.sum(when(has_location, col("units"))).over(
                variant_week_window
            ),
        }
    ).filter(
        col("to_spread").isNotNull() & (has_location | col("all_located").isNull())
    )

    numerator = col("to_spread").cast("decimal(19,0)") * col("units")
    denominator = coalesce("all_located", "units")
    shares = allocation_targets.withColumns(
        {
            "share": integer_divide(numerator, denominator),
            "remainder": numerator % denominator,
        }
    )
    unallocated_units = col("to_spread") - F.sum("share").over(variant_week_window)
    gets_extra_unit = (
        row_number().over(variant_week_window.orderBy(desc("remainder"), "location_id"))
        <= unallocated_units
    )
    return shares.select(
        "week_start",
        "variant_id",
        "location_id",
        when(has_location, col("units")).otherwise(0).alias("located_units"),
        (col("share") + gets_extra_unit.cast("int")).alias("allocated_units"),
    ).filter(col("allocated_units") > 0)


def top_sellers_weekly(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES, length: int = 10
) -> DataFrame:
    """Report each location's best-selling variants per week, with their rank in the previous week."""
    return rank_weekly_top_variants(
        get_lines_with_refunds(Sources(spark, source_dir), rules), length
    )


def hourly_demand_profile(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report units sold by hour of day and weekday at each location, for scheduling restocking visits."""
    return pivot_units_by_hour_and_weekday(
        get_sold_lines(Sources(spark, source_dir), rules)
    )


def location_weekly_summary(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report weekly orders, buyers, units and net sales per location, with week-over-week growth."""
    sources = Sources(spark, source_dir)
    return aggregate_weekly_totals(
        get_net_sales_lines(sources, rules),
        get_location_codes(sources, "sales_location_id"),
    )


def allocate_unlocated_sales(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate sales with no location to known locations in whole units, so demand is not understated."""
    return allocate_unlocated_units(get_sold_lines(Sources(spark, source_dir), rules))
