"""Closing stock reports: stockout episodes, stock level distributions and cycle count samples."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lag,
    lead,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
)

from shelfledger.functions.numbers import ceil_divide
from shelfledger.operators.periods import Calendar
from shelfledger.operators.quantiles import build_histogram, with_percentiles
from shelfledger.operators.sliced import with_running_total
from shelfledger.plans.dimensions import SHELF_KEYS, build_report_calendar
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

_PERCENTILES = {"p10": 10, "p50": 50, "p90": 90, "p99": 99}
# Number of leading sample hash bits used to split each location's rows into slices for ranking.
_SAMPLE_HASH_SLICE_BITS = 8


def find_stockout_runs(daily_stock: DataFrame) -> DataFrame:
    """Find each maximal run of consecutive days on which a shelf's closing stock was zero or negative.

    A missing day or a null quantity ends a run. ``next_quantity`` is the closing
    stock on the day after the run.
    """
    shelf_window = Window.partitionBy(*SHELF_KEYS).orderBy("date")
    row_date = col("date")

    def get_quantity_at_offset(offset_days: int) -> Column:
        is_expected_date = lead(row_date, offset_days).over(shelf_window) == date_add(
            row_date, offset_days
        )
        return when(
            is_expected_date, lead("inventory_quantity", offset_days).over(shelf_window)
        )

    adjacent_quantities = {
        "last_quantity": get_quantity_at_offset(-1),
        "next_quantity": get_quantity_at_offset(1),
    }
    starts_run, ends_run = (
        coalesce(col(name) > 0, lit(True)) for name in adjacent_quantities
    )
    run_boundaries = daily_stock.withColumns(adjacent_quantities).filter(
        (col("inventory_quantity") <= 0) & (starts_run | ends_run)
    )
    start_date = when(starts_run, row_date).otherwise(lag(row_date).over(shelf_window))
    return (
        run_boundaries.withColumn("start_date", start_date)
        .filter(ends_run)
        .select(
            *SHELF_KEYS,
            "start_date",
            row_date.alias("end_date"),
            (datediff(row_date, "start_date") + 1).cast("bigint").alias("days_out"),
            "next_quantity",
        )
    )


def compute_quantity_distribution(periods: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the minimum, maximum and percentiles of non-null quantities per day and market area.

    Quantities have low cardinality, so a histogram is cheaper than a quantile sketch and gives exact results.
    """
    keys = ("date", "msa")
    quantity_column = "inventory_quantity"
    period_histogram = build_histogram(
        periods.dropna(subset=quantity_column),
        ["msa", "start_date", "end_date"],
        quantity_column,
    )
    daily_histogram = (
        calendar.expand(period_histogram)
        .groupBy(*keys, quantity_column)
        .agg(F.sum("frequency").alias("frequency"))
    )
    return (
        with_percentiles(daily_histogram, keys, quantity_column, **_PERCENTILES)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("shelf_count"),
            F.min(quantity_column).alias("min_quantity"),
            F.max(quantity_column).alias("max_quantity"),
            *(F.max(name).alias(name) for name in _PERCENTILES),
        )
    )


def sample_shelves_by_location(
    candidates: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly one in ``one_in`` of each location's shelves, rounding the sample size up.

    Shelves are ranked by a hash of the seed and their keys, and the lowest hashes are selected, so the
    sample does not depend on row order or partitioning.
    """
    sample_hash = xxhash64(lit(seed), *SHELF_KEYS)
    hash_slice = shiftright(sample_hash, 64 - _SAMPLE_HASH_SLICE_BITS)
    ranked = with_running_total(
        candidates, ["location_id"], hash_slice, [sample_hash, "variant_id"], lit(1)
    )
    sample_count = ceil_divide(col("group_total"), one_in)
    return ranked.filter(col("running_total") <= sample_count).select(
        *SHELF_KEYS,
        "inventory_quantity",
        col("group_total").alias("candidate_count"),
        sample_count.alias("sample_count"),
    )


def stockout_episodes(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each run of consecutive out-of-stock days per shop and variant, and whether it is ongoing."""
    sources = Sources(spark, source_dir)
    calendar = build_report_calendar(sources, rules)
    periods = materialize(build_stock_periods(sources, rules))
    latest_date = calendar.expand(periods).agg(F.max("date")).scalar()
    # Truncate non-stockout periods to their first day, the only one that can directly follow a stockout.
    truncated_end_date = when(
        col("inventory_quantity") <= 0, col("end_date")
    ).otherwise(col("start_date"))
    daily_stock = calendar.expand(
        periods.withColumn("end_date", least("end_date", truncated_end_date))
    )
    return find_stockout_runs(daily_stock).withColumn(
        "ongoing", col("end_date") == latest_date
    )


def approx_stock_quantiles(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the minimum, maximum and percentiles of closing stock levels per day and market area."""
    sources = Sources(spark, source_dir)
    return compute_quantity_distribution(
        build_stock_periods(sources, rules), build_report_calendar(sources, rules)
    )


def cycle_count_sample(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    one_in: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Select a reproducible random sample of the variants at each shop for manual cycle counts."""
    sources = Sources(spark, source_dir)
    planning_calendar = build_report_calendar(sources, rules).between(
        rules.planning_date, rules.planning_date
    )
    candidates = planning_calendar.expand(
        build_stock_periods(sources, rules, within=planning_calendar)
    ).select(*SHELF_KEYS, "inventory_quantity")
    return sample_shelves_by_location(candidates, one_in, seed)
