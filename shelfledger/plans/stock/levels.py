"""Closing stock per day, shop and variant."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, least, lit, unix_date

from shelfledger.functions.clock import MAX_OFFSET_HOURS, SECONDS_PER_DAY, weekday_name
from shelfledger.functions.labels import market_area
from shelfledger.functions.numbers import to_exact_decimal
from shelfledger.functions.packing import PackedKeyCodec
from shelfledger.operators.periods import Calendar
from shelfledger.operators.tasks import KeyLoad
from shelfledger.plans.dimensions import SHELF_KEYS, build_report_calendar
from shelfledger.plans.stock.updates import (
    HISTORY_KEYS,
    TIEBREAK_COLUMNS,
    enrich_and_filter_updates,
    is_shop_update,
    prune_stock_log,
    with_validity_bounds,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources

# Packed sort key that orders a shelf's updates within a day.
_RECENCY_PACKING = PackedKeyCodec(
    second=range(SECONDS_PER_DAY),
    inventory_quantity=range(-(2**31), 2**31),
    current_inventory_indicator=range(2),
    hours_behind=range(-MAX_OFFSET_HOURS, MAX_OFFSET_HOURS + 1),
)
_UPDATE_KEYS = ("inventory_item_id", "location_id", "updated_at")


def get_closing_updates(
    sources: Sources,
    rules: Rules,
    described: bool = False,
    within: Calendar | None = None,
) -> DataFrame:
    """Return the candidate closing updates: the latest per shelf and day, for shops only.

    The log is aggregated before any joins. Updates with the timestamp of a known invalid entry are
    grouped separately, so the preceding update is still available once that entry is filtered out.
    This leaves about one update per item, location and day, so the result is partitioned by item.
    Outside the ``within`` calendar, each shelf keeps only its latest update before it and its latest after it.
    """
    local_timestamp = col("local_timestamp")
    midnight = col("day").cast("timestamp_ntz")
    packed_updates = (
        prune_stock_log(sources, rules)
        .filter(local_timestamp.isNotNull())
        .withColumn("day", local_timestamp.cast("date"))
        .withColumn("second", (local_timestamp - midnight).cast("bigint"))
        .select(*_UPDATE_KEYS, "day", _RECENCY_PACKING.pack().alias("latest"))
    )
    closing_updates = (
        _get_latest_updates_by_item(
            packed_updates,
            within,
            KeyLoad.of(sources.inventory_levels, "inventory_item_id"),
        )
        .withColumns(_RECENCY_PACKING.unpack("latest"))
        .withColumn("local_timestamp", midnight + col("second").cast("interval second"))
        .withColumn(
            "current_inventory_indicator", col("current_inventory_indicator") == 1
        )
        .drop("day", "second", "latest")
    )
    return (
        enrich_and_filter_updates(closing_updates, sources, rules, described)
        .filter(is_shop_update(rules))
        .drop("updated_at")
    )


def _get_latest_updates_by_item(
    updates: DataFrame, within: Calendar | None, key_load: KeyLoad | None
) -> DataFrame:
    """Return the latest daily updates, partitioned by item.

    Most updates are unique per shelf and day, so map-side aggregation of a large log would hold nearly all of a
    task's input in memory. Large logs are aggregated after the shuffle, and only skewed items are pre-aggregated.
    """
    partition_key = "inventory_item_id"
    if key_load is None or within is not None:
        num_tasks = (
            key_load.tasks
            if key_load
            else updates.sparkSession.sparkContext.defaultParallelism
        )
        return _get_latest_daily_updates(updates, within).repartition(
            num_tasks, partition_key
        )
    if key_load.crowded:
        is_skewed = key_load.parts(partition_key) > 1
        updates = updates.filter(~is_skewed).unionByName(
            _get_latest_daily_updates(updates.filter(is_skewed))
        )
    return _get_latest_daily_updates(updates.repartition(key_load.tasks, partition_key))


def _get_latest_daily_updates(
    updates: DataFrame, within: Calendar | None = None
) -> DataFrame:
    if within is None:
        return updates.groupBy(*_UPDATE_KEYS, "day").agg(
            F.max("latest").alias("latest")
        )
    one_day = timedelta(days=1)
    clamped_day = greatest(
        least("day", lit(within.last + one_day)), lit(within.first - one_day)
    )
    # Use a numeric sort key, because a struct would rule out hash aggregation.
    day_sort_key = to_exact_decimal(unix_date("day")) * lit(Decimal(2**64))
    latest = (F.max(day_sort_key + col("latest")) - F.max(day_sort_key)).cast("bigint")
    grouped = updates.groupBy(*_UPDATE_KEYS, clamped_day.alias("stretch"))
    return grouped.agg(F.max("day").alias("day"), latest.alias("latest")).drop(
        "stretch"
    )


def build_stock_periods(
    sources: Sources,
    rules: Rules,
    described: bool = False,
    within: Calendar | None = None,
) -> DataFrame:
    """Build periods of constant closing stock per shop and variant. Periods with the same history key never overlap.

    If ``within`` is given, the periods are valid only for its dates, and little of the remaining log is shuffled.
    """
    # Each variant maps to one item. Including the item id lets the window reuse the join's partitioning.
    history_window = Window.partitionBy("inventory_item_id", *HISTORY_KEYS).orderBy(
        "local_timestamp", *TIEBREAK_COLUMNS
    )
    updates = get_closing_updates(sources, rules, described, within)
    updates_with_end_time = updates.withColumn(
        "replaced_at", lead("local_timestamp").over(history_window)
    )
    return with_validity_bounds(
        updates_with_end_time, col("replaced_at"), rules
    ).select(
        "location_code",
        market_area(col("location_code"), rules).alias("msa"),
        *SHELF_KEYS,
        *(("product_type", "product_title") if described else ()),
        "inventory_quantity",
        "current_inventory_indicator",
        "start_date",
        "end_date",
    )


def first_day_to_refresh(
    table: StoredTable, previous_as_of: datetime, rules: Rules
) -> date:
    """Return the first date that a later ``as_of`` may change in a daily table built as of ``previous_as_of``.

    This is the earlier of the first missing date and the first on which an open-ended stock level may have expired.
    """
    last_stable_date = (previous_as_of - timedelta(hours=MAX_OFFSET_HOURS)).date()
    last_stored_date = table.greatest("date")
    return (
        min(last_stored_date, last_stable_date) + timedelta(days=1)
        if last_stored_date
        else rules.report_start
    )


def daily_inventory(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report daily closing stock per shop and variant, forward-filled between updates."""
    sources = Sources(spark, source_dir)
    daily_stock = build_report_calendar(sources, rules).expand(
        build_stock_periods(sources, rules, described=True)
    )
    return daily_stock.select(
        "date",
        weekday_name(col("date")).alias("day_of_week"),
        *daily_stock.drop("date").columns,
    )
