"""Streaming job that maintains daily closing stock.

The job's state holds the last update per history key and day. The daily table is derived entirely
from that state, so the days affected by a batch are simply recomputed from it.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead

from shelfledger.functions.labels import market_area
from shelfledger.operators.periods import Calendar
from shelfledger.plans.dimensions import build_report_calendar
from shelfledger.plans.stock.levels import get_closing_updates, first_day_to_refresh
from shelfledger.plans.stock.updates import (
    HISTORY_KEYS,
    TIEBREAK_COLUMNS,
    with_validity_bounds,
)
from shelfledger.rules import DEFAULT_RULES, Rules, parse_run_as_of
from shelfledger.scratch import materialize
from shelfledger.sinks.layouts import (
    TableSpec,
    by_day,
    by_week,
    day_partitions_between,
    week_partition,
)
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources
from shelfledger.streaming.restating import Reopened
from shelfledger.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

CLOSING_STOCK = TableSpec(
    "closing_stock",
    "date date, location_code string, variant_id bigint, location_id bigint, msa string, inventory_quantity bigint",
    by_day("date"),
)
_CLOSING_UPDATES = TableSpec(
    "closing_updates",
    """
    variant_id bigint, location_code string, local_timestamp timestamp_ntz, inventory_quantity bigint,
    location_id bigint, current_inventory_indicator boolean, hours_behind bigint, replaced_on date
    """,
    by_week("replaced_on"),
)


def merge_closing_updates(
    stored_updates: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Keep the latest stored or new update per history key and day, with the next one's date as ``replaced_on``."""
    day = col("local_timestamp").cast("date")
    history_window = Window.partitionBy(*HISTORY_KEYS).orderBy(
        "local_timestamp", *TIEBREAK_COLUMNS
    )
    updates = stored_updates.select(*new_updates.columns).unionByName(new_updates)
    return updates.withColumn("replaced_on", lead(day).over(history_window)).filter(
        ~day.eqNullSafe(col("replaced_on"))
    )


def _build_stock_periods(
    state_table: StoredTable, first_week: str, rules: Rules
) -> DataFrame:
    stored_updates = state_table.read(state_table.partitions(starting_at=first_week))
    periods = with_validity_bounds(
        stored_updates, col("replaced_on").cast("timestamp_ntz"), rules
    )
    return periods.withColumn("msa", market_area(col("location_code"), rules))


def _get_provisional_days(
    table: StoredTable, calendar: Calendar, rules: Rules
) -> list[str]:
    """Return the recent day partitions that a later ``as_of`` or a longer calendar can change without new updates."""
    runs = table.resume()
    first_day = (
        first_day_to_refresh(table, parse_run_as_of(runs[-1]), rules)
        if runs
        else calendar.first
    )
    return day_partitions_between(first_day, calendar.last)


def _recompute_partitions(
    table: StoredTable,
    days: list[str],
    state_table: StoredTable,
    calendar: Calendar,
    rules: Rules,
) -> None:
    if days:
        first_day = date.fromisoformat(days[0])
        daily_stock = calendar.between(first_day).expand(
            _build_stock_periods(state_table, week_partition(first_day), rules)
        )
        table.replace_partitions(daily_stock, days, step=rules.run_name)


def stream_daily_inventory(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain closing_stock from streaming updates, recomputing the days affected by late data.

    Levels are forward-filled to ``rules.as_of``, even if no update has arrived. For a long-running
    stream, set it far in the future and let the calendar table determine the last day.
    """
    job = StreamJob(spark, target, CLOSING_STOCK.name, pace)
    state_table = job.memory_table(_CLOSING_UPDATES)
    table = job.result_table(CLOSING_STOCK)

    def refresh_partitions(affected_days: Collection[str] = ()) -> None:
        calendar = build_report_calendar(Sources(spark, source_dir), rules)
        _recompute_partitions(
            table,
            sorted({*affected_days, *_get_provisional_days(table, calendar, rules)}),
            state_table,
            calendar,
            rules,
        )

    def refresh_if_stale() -> None:
        last_day = build_report_calendar(
            Sources(spark, source_dir), rules
        ).last.isoformat()
        if state_table.resume() and (
            table.resume()[-1:] != [rules.run_name]
            or last_day not in table.partitions()
        ):
            refresh_partitions()

    def apply_batch(batch: int, levels: DataFrame) -> None:
        # Reload the sources on each batch to pick up new variants, locations and dates.
        sources = Sources(spark, source_dir, inventory_levels=levels)
        new_updates = materialize(
            get_closing_updates(sources, rules).select(
                *HISTORY_KEYS, "local_timestamp", *TIEBREAK_COLUMNS
            )
        )
        if new_updates.isEmpty():
            refresh_if_stale()
            return
        affected = Reopened.by(
            new_updates, HISTORY_KEYS, col("local_timestamp").cast("date")
        )
        affected.restate(
            state_table,
            "replaced_on",
            batch,
            lambda stored_updates: merge_closing_updates(stored_updates, new_updates),
        )

        recent_periods = _build_stock_periods(state_table, affected.first_week, rules)
        new_periods = recent_periods.join(
            new_updates, [*HISTORY_KEYS, "local_timestamp"], "left_semi"
        )
        refresh_partitions(
            CLOSING_STOCK.partitioning.values_in(
                build_report_calendar(sources, rules).expand(new_periods)
            )
        )

    job.run(
        apply_batch,
        Sources(spark, source_dir).stream("inventory_levels", pace.read_options),
    )
    refresh_if_stale()
    return table.read()
