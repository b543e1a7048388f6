"""Incremental sales aggregates from separate streams of orders, lines and refunds.

A line is counted once both it and its order have arrived, and a refund once its line and order have
arrived too. The aggregates are additive, so each batch just adds its partial sums.
"""

from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when

from shelfledger.functions.clock import hour_start
from shelfledger.functions.numbers import total
from shelfledger.operators.tasks import num_tasks_for_rows, num_tasks_for_tables
from shelfledger.plans.dimensions import SHELF_KEYS, get_report_days
from shelfledger.plans.sales.lines import (
    filter_valid_orders,
    filter_sales_with_location,
    with_gross_sales,
    get_variant_lines,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sinks.layouts import TableSpec, by_day
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources
from shelfledger.streaming.matching import (
    deduplicate_across_batches,
    join_across_batches,
)
from shelfledger.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

HOURLY_SALES = TableSpec(
    "hourly_sales",
    """
    hour_start timestamp_ntz, sales_location_id bigint, variant_id bigint, line_count bigint, units bigint,
    gross_sales decimal(38,2)
    """,
    by_day("hour_start"),
    key=("hour_start", "sales_location_id", "variant_id"),
)
TRAILING_SALES = TableSpec(
    "trailing_sales",
    "date date, location_id bigint, variant_id bigint, net_3_days bigint, net_7_days bigint",
    by_day("date"),
    key=("date", *SHELF_KEYS),
)
_SHORT_DAYS, _LONG_DAYS = 3, 7


def compute_trailing_contributions(sales: DataFrame, num_partitions: int) -> DataFrame:
    """Compute what daily net ``units`` add to the trailing sums of later dates, per location and variant."""
    day_offset = explode(sequence(lit(1), lit(_LONG_DAYS)))
    daily_sales = sales.groupBy(*SHELF_KEYS, "local_order_date").agg(
        total("units").alias("units")
    )
    # Repartition by location and variant first, so the 7x exploded rows are aggregated without a shuffle.
    return (
        daily_sales.repartition(num_partitions, *SHELF_KEYS)
        .withColumn("days_later", day_offset)
        .groupBy(date_add("local_order_date", "days_later").alias("date"), *SHELF_KEYS)
        .agg(
            total(when(col("days_later") <= _SHORT_DAYS, col("units"))).alias(
                "net_3_days"
            ),
            total("units").alias("net_7_days"),
        )
    )


def _sum_by_key(layout: TableSpec, parts: DataFrame) -> DataFrame:
    sums = (
        total(name).alias(name)
        for name in layout.schema.names
        if name not in layout.key
    )
    return parts.groupBy(*layout.key).agg(*sums)


def _sum_trailing_sales(parts: DataFrame) -> DataFrame:
    """Sum by key without map-side aggregation, since each key has at most one stored row and one new row."""
    return _sum_by_key(
        TRAILING_SALES,
        parts.repartition(num_tasks_for_tables(parts), *TRAILING_SALES.key),
    )


def stream_hourly_sales(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain hourly_sales: line count, units and gross sales per local hour, location and variant."""
    job = StreamJob(spark, target, HOURLY_SALES.name, pace)
    sources = Sources(spark, source_dir)
    table = job.result_table(HOURLY_SALES)

    def apply_batch(batch: int, orders: DataFrame, lines: DataFrame) -> None:
        sold_lines = join_across_batches(
            f"{job.memory}/lines", batch, lines, orders, "order_id"
        )
        sum_hourly_sales = partial(_sum_by_key, HOURLY_SALES)
        table.fold(
            str(batch),
            sum_hourly_sales(sold_lines.withColumn("line_count", lit(1))),
            sum_hourly_sales,
        )

    job.run(
        apply_batch,
        filter_valid_orders(
            sources.stream("shop_orders", pace.read_options), rules
        ).select(
            "order_id",
            "sales_location_id",
            hour_start(col("local_order_timestamp")).alias("hour_start"),
        ),
        with_gross_sales(
            get_variant_lines(sources.stream("order_line_items", pace.read_options))
        ).select(
            "order_id",
            "variant_id",
            col("sales_quantity").alias("units"),
            "gross_sales",
        ),
    )
    return table.read()


def stream_trailing_sales(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain trailing_sales: net units per location and variant over the three and seven days before each date.

    A refund, however late, reduces the sums that include the original sale. Only report dates at least a week
    after the report start are published. Sums for other dates stay in the state table until the calendar lists them.
    """
    job = StreamJob(spark, target, TRAILING_SALES.name, pace)
    sources = Sources(spark, source_dir)
    state_table = job.memory_table(TRAILING_SALES)
    table = job.result_table(TRAILING_SALES)

    def publish_partitions(changed_days: Collection[str] = ()) -> None:
        # Reload the calendar on each call to pick up new dates.
        dates = get_report_days(Sources(spark, source_dir), rules)
        dates = dates.filter(
            col("date") >= rules.report_start + timedelta(days=_LONG_DAYS)
        )
        stale_days = {
            *changed_days,
            *set(state_table.partitions()) - set(table.partitions()),
        }
        if days_to_publish := stale_days.intersection(
            TRAILING_SALES.partitioning.values_in(dates)
        ):
            table.replace_partitions(state_table.read(days_to_publish), days_to_publish)

    def apply_batch(
        batch: int, orders: DataFrame, lines: DataFrame, refunds: DataFrame
    ) -> None:
        sold_lines = join_across_batches(
            f"{job.memory}/lines", batch, lines, orders, "order_id"
        ).drop("order_id")
        refunds = materialize(
            deduplicate_across_batches(
                f"{job.memory}/refund_ids", batch, refunds, "id"
            ).drop("id")
        )
        matched_refunds = join_across_batches(
            f"{job.memory}/refunds", batch, refunds, sold_lines.drop("units"), "line_id"
        )
        sales = sold_lines.unionByName(matched_refunds)
        contributions = materialize(
            compute_trailing_contributions(
                sales, num_tasks_for_rows(spark, sales.count() * _LONG_DAYS)
            )
        )
        state_table.fold(str(batch), contributions, _sum_trailing_sales)
        publish_partitions(TRAILING_SALES.partitioning.values_in(contributions))

    job.run(
        apply_batch,
        filter_sales_with_location(
            filter_valid_orders(sources.stream("shop_orders", pace.read_options), rules)
        ).select("order_id", "location_id", "local_order_date"),
        get_variant_lines(sources.stream("order_line_items", pace.read_options)).select(
            "order_id",
            "line_id",
            "variant_id",
            col("quantity").cast("bigint").alias("units"),
        ),
        sources.stream("refund_line_items", pace.read_options).select(
            "id",
            col("line_item_id").alias("line_id"),
            (-col("quantity").cast("bigint")).alias("units"),
        ),
    )
    publish_partitions()
    return table.read()
