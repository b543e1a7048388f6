"""Streaming job that matches refunds to their order lines."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfledger.operators.joins import broadcast_if_small
from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.sinks.layouts import TableSpec, by_week, week_partition
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources
from shelfledger.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

# A refund and its line match if they arrived at most this far apart, in either order.
_RETURN_PERIOD = timedelta(days=30)

REFUND_MATCHES = TableSpec(
    "refund_matches",
    """
    refund_id bigint, line_id bigint, refund_quantity bigint, order_id bigint, variant_id bigint,
    line_quantity bigint, status string, refund_arrived_at timestamp_ntz
    """,
    by_week("refund_arrived_at"),
    key=("refund_id",),
)
_REFUND_COLUMNS = ("refund_id", "line_id", "refund_quantity", "refund_arrived_at")
_LINE_COLUMNS = """
    sold_line_id bigint, order_id bigint, variant_id bigint, line_quantity int, line_arrived_at timestamp_ntz
"""
_LINE_PARTITIONING = by_week("line_arrived_at")


def match_refunds(refunds: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Join refunds to their order lines within the return period and add a match ``status``."""
    arrival_gap = F.abs(col("refund_arrived_at") - col("line_arrived_at"))
    status = (
        when(col("sold_line_id").isNull(), "unmatched")
        .when(col("refund_quantity") > col("line_quantity"), "over_refund")
        .otherwise("matched")
    )
    is_same_line = col("line_id") == col("sold_line_id")
    return (
        refunds.select(*_REFUND_COLUMNS)
        .join(lines, is_same_line & (arrival_gap <= _RETURN_PERIOD), how)
        .withColumn("status", status)
    )


def _deduplicate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one row per refund, preferring a matched row over an unmatched one."""
    best_match = F.max(
        struct("order_id", "variant_id", "line_quantity", "status")
    ).alias("best")
    return (
        outcomes.groupBy(*_REFUND_COLUMNS)
        .agg(best_match)
        .select(*_REFUND_COLUMNS, "best.*")
    )


def _get_weeks_in_return_period(weeks: Iterable[str]) -> set[str]:
    """Return the week partitions within the return period of any timestamp in ``weeks``."""
    day_offsets = range(-_RETURN_PERIOD.days, _RETURN_PERIOD.days + 7)
    return {
        week_partition(date.fromisoformat(week_start) + timedelta(days=offset))
        for week_start in weeks
        for offset in day_offsets
    }


def _apply_batch(
    table: StoredTable,
    sold: AppendOnlyTable,
    batch: int,
    refunds: DataFrame,
    lines: DataFrame,
) -> None:
    """Match new refunds against all lines, and previously unmatched refunds against new lines.

    Unless the batch is too large to broadcast, only the stored lines that its refunds reference are shuffled.
    """
    sold.append(batch, lines)
    candidate_lines = sold.read(
        _get_weeks_in_return_period(table.layout.partitioning.values_in(refunds))
    )
    refunded_line_ids = broadcast_if_small(
        refunds.select(col("line_id").alias("sold_line_id"))
    )
    outcomes = match_refunds(
        refunds.distinct(),
        candidate_lines.join(refunded_line_ids, "sold_line_id", "left_semi"),
        "left",
    )
    if table.resume():
        candidate_refunds = table.read(
            _get_weeks_in_return_period(_LINE_PARTITIONING.values_in(lines))
        )
        unmatched_refunds = candidate_refunds.filter(col("status") == "unmatched")
        outcomes = outcomes.unionByName(
            match_refunds(unmatched_refunds, lines, "inner")
        )
    table.fold(str(batch), outcomes, _deduplicate_outcomes)


def stream_refund_matching(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Upsert each refund into refund_matches, matched to its order line or flagged for review.

    A refund without a matching line is written as 'unmatched' immediately, and updated if the line arrives later.
    """
    job = StreamJob(spark, target, REFUND_MATCHES.name, pace)
    sources = Sources(spark, source_dir)
    table = job.result_table(REFUND_MATCHES)
    line_table = AppendOnlyTable(
        spark, f"{job.memory}/lines", _LINE_COLUMNS, _LINE_PARTITIONING
    )
    refunds = sources.stream("refund_line_items", pace.read_options).select(
        col("id").alias("refund_id"),
        col("line_item_id").alias("line_id"),
        col("quantity").alias("refund_quantity"),
        col("_sdc_batched_at").alias("refund_arrived_at"),
    )
    lines = sources.stream("order_line_items", pace.read_options).select(
        col("id").alias("sold_line_id"),
        col("_sdc_source_key_id").alias("order_id"),
        "variant_id",
        col("quantity").alias("line_quantity"),
        col("_sdc_batched_at").alias("line_arrived_at"),
    )
    job.run(partial(_apply_batch, table, line_table), refunds, lines)
    return table.read().drop("refund_arrived_at")
