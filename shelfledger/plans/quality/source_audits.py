"""Audits of the consistency and timeliness of ingested source data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from shelfledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_hours,
    seconds_between,
    stock_local_time,
    utc_instant,
    wall_clock,
)
from shelfledger.functions.labels import (
    normalize_name,
    customer_name,
    case_when,
    selling_location,
)
from shelfledger.functions.numbers import zero_if_null
from shelfledger.operators.quantiles import build_histogram, with_percentiles
from shelfledger.operators.rows import parse_and_filter, with_parsed
from shelfledger.plans.catalog.snapshot import is_real_variant
from shelfledger.plans.dimensions import get_report_days
from shelfledger.plans.stock.movements import STOCKED_ITEM_KEYS
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

_TIMESTAMP_STRING_COLUMNS = {
    "inventory_levels": "updated_at",
    "shop_orders": "created_at",
}


def audit_loads(loads: DataFrame, report_days: DataFrame, rules: Rules) -> DataFrame:
    """Count each report day's loads and the non-placeholder variants its latest load keeps, drops or duplicates."""
    dated_loads = loads.withColumn("date", col("load_date").cast("date"))
    load_times = dated_loads.groupBy("date").agg(
        count_distinct("load_date").alias("load_count"),
        F.max("load_date").alias("last_load"),
    )
    # load_times has one row per day, so it is safe to broadcast at any data volume.
    variant_counts = (
        dated_loads.filter(is_real_variant(rules))
        .join(broadcast(load_times), "date")
        .groupBy("variant_id", "date")
        .agg(count_if(col("load_date") == col("last_load")).alias("in_last_load"))
        .groupBy("date")
        .agg(
            count("*").alias("variants_seen"),
            count_if(col("in_last_load") > 0).alias("variants_kept"),
            count_if(col("in_last_load") == 0).alias("variants_lost"),
            count_if(col("in_last_load") > 1).alias("variants_repeated"),
        )
    )
    return (
        report_days.join(load_times, "date", "left")
        .join(variant_counts, "date", "left")
        .fillna(0)
    )


def find_invalid_current_flags(inventory_levels: DataFrame) -> DataFrame:
    """Return stocked items whose current flag is missing, set at multiple timestamps or not on the latest one."""
    flagged_at = when(col("current_indicator"), col("instant"))
    flag_summary = (
        parse_and_filter(inventory_levels, "instant", utc_instant(col("updated_at")))
        .groupBy(*STOCKED_ITEM_KEYS, flagged_at.alias("flagged_at"))
        .agg(F.max("instant").alias("latest_at"))
        .groupBy(*STOCKED_ITEM_KEYS)
        .agg(
            F.max("latest_at").alias("latest_at"),
            F.max("flagged_at").alias("flagged_at"),
            count("flagged_at").alias("flagged_instants"),
        )
    )
    problem = (
        when(col("flagged_instants") == 0, "missing")
        .when(col("flagged_instants") > 1, "several")
        .when(col("flagged_at") < col("latest_at"), "stale")
    )
    return flag_summary.withColumn("problem", problem).filter(
        col("problem").isNotNull()
    )


def get_timestamped_events(sources: Sources) -> DataFrame:
    """Union stock updates and orders whose ``time_text`` parses to an unambiguous ``instant``, tagged by ``source``."""
    stock, orders = (
        sources.table(name).select(
            lit(name).alias("source"), col(column).alias("time_text"), "_sdc_batched_at"
        )
        for name, column in _TIMESTAMP_STRING_COLUMNS.items()
    )
    return parse_and_filter(
        stock.union(orders), "instant", utc_instant(col("time_text"))
    )


def compute_ingestion_delays(events: DataFrame) -> DataFrame:
    """Summarize the delay from event time to ingestion, in whole seconds, per source and arrival date."""
    keys = ("source", "arrival_date")
    ingested_at = col("_sdc_batched_at")
    delays = events.withColumns(
        {
            "arrival_date": ingested_at.cast("date"),
            "delay": seconds_between(col("instant"), ingested_at),
        }
    )

    def count_delays_over(seconds: int) -> Column:
        return zero_if_null(F.sum(when(col("delay") > seconds, col("frequency"))))

    return (
        with_percentiles(
            build_histogram(delays, keys, "delay"), keys, "delay", p99_delay=99
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("row_count"),
            count_delays_over(SECONDS_PER_HOUR).alias("over_hour"),
            count_delays_over(SECONDS_PER_DAY).alias("over_day"),
            F.max("p99_delay").alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def count_misdated_rows(events: DataFrame, rules: Rules) -> DataFrame:
    """Count rows dated before or after their actual local date, per source and pipeline-assigned date."""
    time_text = col("time_text")
    job_time = when(
        col("source") == "inventory_levels", stock_local_time(time_text)
    ).otherwise(add_hours(wall_clock(time_text), rules.local_shift_hours))
    actual_local_time = convert_timezone(
        lit("UTC"), lit(rules.business_zone), "instant"
    )
    return (
        parse_and_filter(events, "job_date", job_time.cast("date"))
        .withColumn("days_off", datediff("job_date", actual_local_time.cast("date")))
        .groupBy("source", "job_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("days_off") < 0).alias("dated_early"),
            count_if(col("days_off") > 0).alias("dated_late"),
        )
    )


def find_misspelt_house_accounts(orders: DataFrame, rules: Rules) -> DataFrame:
    """Count non-cancelled orders per customer name that differs from a house account only in case or whitespace."""
    name = col("customer_name")
    account_cases = (
        (col("comparable") == normalize_name(lit(account)), account)
        for account in rules.house_accounts
    )
    return (
        orders.filter(col("cancelled_at").isNull())
        .withColumn("customer_name", customer_name())
        .filter(~name.isin(list(rules.house_accounts)))
        .transform(with_parsed, "comparable", normalize_name(name))
        .withColumn(
            "house_account",
            case_when(account_cases, otherwise=lit(None).cast("string")),
        )
        .filter(col("house_account").isNotNull())
        .withColumn(
            "shop_id", selling_location(col("house_account"), col("location_id"), rules)
        )
        .groupBy("customer_name", "house_account", "shop_id")
        .agg(
            count("*").alias("order_count"),
            count_if(col("location_id").isNull()).alias("unlocated_orders"),
            count_if(col("location_id") != col("shop_id")).alias("misplaced_orders"),
        )
    )


def catalog_load_audit(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check each report date for a missing or incomplete catalog load and for duplicate variants."""
    sources = Sources(spark, source_dir)
    return audit_loads(sources.product_loads, get_report_days(sources, rules), rules)


def current_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report location-item pairs whose current-stock flag is missing, stale or set on multiple updates."""
    return find_invalid_current_flags(Sources(spark, source_dir).inventory_levels)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile ingestion delays of stock updates and orders to size the lookback window for incremental runs."""
    return compute_ingestion_delays(get_timestamped_events(Sources(spark, source_dir)))


def local_date_audit(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count stock updates and orders that the pipeline's hour offsets assign to the wrong business date."""
    return count_misdated_rows(
        get_timestamped_events(Sources(spark, source_dir)), rules
    )


def house_account_near_misses(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report customer names that nearly match a house account, leaving their orders unattributed to its shop."""
    return find_misspelt_house_accounts(Sources(spark, source_dir).shop_orders, rules)
