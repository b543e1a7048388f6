"""Inventory updates in the dashboard's schema, and the validity interval of each inventory level.

A *history* is all updates for one variant and location name, so location ids with the same name share a history.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    when,
)

from shelfledger.functions.clock import (
    add_hours,
    hour_start,
    offset_hours,
    stock_local_time,
    timestamp_literal,
    week_start,
)
from shelfledger.operators.rows import replicate_rows, with_parsed
from shelfledger.operators.sliced import with_lead_lag
from shelfledger.operators.tasks import is_frequent, num_tasks_for_tables
from shelfledger.plans.dimensions import (
    get_location_codes,
    get_stocked_variants,
    with_product,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

HISTORY_KEYS = ("variant_id", "location_code")
# Break ties between a history's updates with the same local timestamp; the highest values count as the latest.
TIEBREAK_COLUMNS = (
    "inventory_quantity",
    "location_id",
    "current_inventory_indicator",
    "hours_behind",
)

_LEVEL_COLUMNS = (
    "location_code",
    "location_id",
    "variant_id",
    "product_type",
    "product_title",
    "inventory_quantity",
)
_BOUND_COLUMNS = ("start_timestamp", "end_timestamp", "start_date", "end_date")
_INTERVAL_COLUMNS = (*_LEVEL_COLUMNS, *_BOUND_COLUMNS, "current_inventory_indicator")


def stock_log(sources: Sources) -> DataFrame:
    """Return the raw updates with the dashboard's column names. ``local_timestamp`` is null if parsing fails."""
    updated_at = col("updated_at")
    return with_parsed(
        sources.inventory_levels, "local_timestamp", stock_local_time(updated_at)
    ).select(
        "inventory_item_id",
        "location_id",
        "updated_at",
        "local_timestamp",
        when(col("local_timestamp").isNotNull(), -offset_hours(updated_at)).alias(
            "hours_behind"
        ),
        col("available").cast("bigint").alias("inventory_quantity"),
        col("current_indicator").alias("current_inventory_indicator"),
    )


def prune_stock_log(sources: Sources, rules: Rules) -> DataFrame:
    """Blank out ``updated_at``, except where ``enrich_and_filter_updates`` needs it to match known bad updates."""
    updated_at = col("updated_at")
    is_prunable = ~updated_at.isin(
        [bad_update.updated_at for bad_update in rules.wrong_entries]
    )
    return stock_log(sources).withColumn(
        "updated_at", when(is_prunable, " ").otherwise(updated_at)
    )


def enrich_and_filter_updates(
    updates_df: DataFrame, sources: Sources, rules: Rules, described: bool = False
) -> DataFrame:
    """Left join the variant and location name, and filter out known bad updates.

    An update is kept only if it definitely differs from every bad update, so one with a null
    location that matches on the other fields is also dropped. ``described`` adds the product type
    and title in the same join as the variant.
    """
    variants_df = (
        with_product(get_stocked_variants(sources), sources)
        if described
        else get_stocked_variants(sources)
    )
    mismatch_conditions = (
        (col("location_code") != bad_update.location_code)
        | (col("variant_id") != bad_update.variant_id)
        | (col("updated_at") != bad_update.updated_at)
        for bad_update in rules.wrong_entries
    )
    return (
        updates_df.join(variants_df, "inventory_item_id", "left")
        .join(get_location_codes(sources), "location_id", "left")
        .filter(reduce(and_, mismatch_conditions, lit(True)))
    )


def is_shop_update(rules: Rules) -> Column:
    """Return a predicate matching enriched updates with a known variant and a known shop location."""
    location_code = col("location_code")
    return (
        col("variant_id").isNotNull()
        & location_code.isNotNull()
        & ~location_code.isin(*rules.excluded_locations)
    )


def with_validity_bounds(
    updates_df: DataFrame, replaced_at: Column, rules: Rules
) -> DataFrame:
    """Add the start and end timestamps and dates of each update's validity interval.

    Dates track end-of-day levels, so ``end_date`` is the day before the update is superseded, and
    precedes ``start_date`` if that happens on the same day. If ``replaced_at`` is null, the interval
    ends at ``rules.as_of``, converted to local time with the update's own UTC offset.
    """
    local_as_of = add_hours(timestamp_literal(rules.as_of), -col("hours_behind"))
    return updates_df.withColumns(
        {
            "start_timestamp": col("local_timestamp"),
            "end_timestamp": coalesce(replaced_at, local_as_of),
            "start_date": col("local_timestamp").cast("date"),
            "end_date": coalesce(
                date_sub(replaced_at.cast("date"), 1), local_as_of.cast("date")
            ),
        }
    )


def build_level_intervals(sources: Sources, rules: Rules) -> DataFrame:
    """Build one interval per update, including duplicates. Updates with a null local timestamp get null bounds.

    Only one copy of a duplicated update needs to look up the next update. The other copies are
    superseded immediately, so they skip the sort and the joins, as do updates with a null timestamp.
    """
    local_ts = col("local_timestamp")
    deduped_df = materialize(_deduplicate_updates(sources, rules))
    timestamped_df = deduped_df.filter(local_ts.isNotNull())
    # All deleted variants at a location share one history, so slice it much more finely to limit skew.
    time_slice = when(col("variant_id").isNull(), hour_start(local_ts)).otherwise(
        week_start(local_ts).cast("timestamp_ntz")
    )
    sequenced_df = with_lead_lag(
        timestamped_df,
        HISTORY_KEYS,
        "local_timestamp",
        "replaced_at",
        ties=TIEBREAK_COLUMNS,
        slice_of=time_slice,
    )
    passthrough_df = replicate_rows(
        with_product(deduped_df, sources),
        col("copies") - local_ts.isNotNull().cast("int"),
    )
    updates_df = with_product(sequenced_df, sources).unionByName(
        passthrough_df.withColumn("replaced_at", local_ts)
    )
    return with_validity_bounds(updates_df, col("replaced_at"), rules)


def build_closing_intervals(sources: Sources, rules: Rules) -> DataFrame:
    """Build the distinct shop intervals that start at the latest update timestamp per history and day."""
    local_ts = col("local_timestamp")
    last_daily_df = _get_last_daily_updates(sources, rules)
    history_window = Window.partitionBy(*HISTORY_KEYS).orderBy(
        local_ts, *TIEBREAK_COLUMNS
    )
    tied_with_next = lead(local_ts).over(history_window) == local_ts
    next_update_ts = when(tied_with_next, local_ts).otherwise(
        lead("day_began_at").over(history_window)
    )
    end_timestamps = when(col("copies") > 1, array("successor", local_ts)).otherwise(
        array("successor")
    )
    sequenced_df = last_daily_df.withColumn("successor", next_update_ts).withColumn(
        "replaced_at", explode(end_timestamps)
    )
    intervals_df = with_validity_bounds(sequenced_df, col("replaced_at"), rules)
    return (
        intervals_df.select(
            *HISTORY_KEYS, "product_id", *TIEBREAK_COLUMNS, *_BOUND_COLUMNS
        )
        .drop("hours_behind")
        .distinct()
    )


def _get_last_daily_updates(sources: Sources, rules: Rules) -> DataFrame:
    """Return distinct shop updates at each day's latest timestamp, with ``day_began_at``, partitioned by history.

    Most updates are the only one that day, so they are shuffled just twice: by item and by history.
    Hot items would skew those shuffles, so their updates are first reduced across many tasks.
    """
    local_ts = col("local_timestamp")
    log_df = sources.inventory_levels
    # Double the task count, since each task holds its updates twice: in two aggregations or two sorts.
    tasks = 2 * num_tasks_for_tables(log_df)
    is_hot_item = is_frequent(log_df, "inventory_item_id", tasks)

    def get_timestamped_shop_updates(
        predicate: Column, num_item_partitions: int | None = None
    ) -> DataFrame:
        deduped_df = _deduplicate_updates(
            sources.with_tables(inventory_levels=log_df.filter(predicate)),
            rules,
            num_item_partitions,
        )
        return deduped_df.filter(is_shop_update(rules) & local_ts.isNotNull())

    hot_updates_df = _get_last_daily_updates_skewed(
        materialize(get_timestamped_shop_updates(is_hot_item)), tasks
    )
    updates_df = (
        get_timestamped_shop_updates(~is_hot_item, tasks)
        .unionByName(hot_updates_df, allowMissingColumns=True)
        .repartition(tasks, *HISTORY_KEYS)
    )
    day_window = Window.partitionBy(*HISTORY_KEYS, "day")
    first_ts = F.min(coalesce("day_began_at", local_ts)).over(day_window)
    last_ts = F.max(local_ts).over(day_window)
    return (
        updates_df.withColumn("day", local_ts.cast("date"))
        .withColumns({"day_began_at": first_ts, "day_ended_at": last_ts})
        .filter(local_ts == col("day_ended_at"))
    )


def _get_last_daily_updates_skewed(updates_df: DataFrame, tasks: int) -> DataFrame:
    """Filter materialized updates to each day's latest timestamp, and add ``day_began_at``.

    Avoids shuffling an entire history or day to a single task.
    """
    local_ts = col("local_timestamp")
    join_keys = [*HISTORY_KEYS, "local_timestamp"]
    daily_bounds_df = updates_df.groupBy(
        *HISTORY_KEYS, local_ts.cast("date").alias("day")
    ).agg(
        F.min(local_ts).alias("day_began_at"), F.max(local_ts).alias("local_timestamp")
    )
    return updates_df.repartition(tasks, *join_keys).join(
        daily_bounds_df.drop("day"), join_keys
    )


def _deduplicate_updates(
    sources: Sources, rules: Rules, num_item_partitions: int | None = None
) -> DataFrame:
    """Return deduplicated, enriched updates with their occurrence count in ``copies``.

    With ``num_item_partitions``, the aggregation and the join share one shuffle by item, so the input
    must not contain hot items.
    """
    log_df = prune_stock_log(sources, rules)
    if num_item_partitions:
        log_df = log_df.repartition(num_item_partitions, "inventory_item_id")
    counts_df = log_df.groupBy(*log_df.columns).agg(count("*").alias("copies"))
    return enrich_and_filter_updates(counts_df, sources, rules).drop(
        "inventory_item_id", "updated_at"
    )


def inventory_updates(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all stock updates with local timestamp, variant, product and location, excluding known bad updates."""
    sources = Sources(spark, source_dir)
    updates_df = enrich_and_filter_updates(
        stock_log(sources), sources, rules, described=True
    )
    return updates_df.select(
        "updated_at", "local_timestamp", *_LEVEL_COLUMNS, "current_inventory_indicator"
    )


def inventory_intervals(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the validity interval of each stock update."""
    return build_level_intervals(Sources(spark, source_dir), rules).select(
        *_INTERVAL_COLUMNS
    )


def inventory_last_per_day(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the interval of each day's last stock update per shop and variant, keeping all distinct ties."""
    sources = Sources(spark, source_dir)
    return with_product(build_closing_intervals(sources, rules), sources).select(
        *_INTERVAL_COLUMNS
    )
