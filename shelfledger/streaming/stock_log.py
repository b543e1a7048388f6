"""Streaming ingestion of stock updates into a deduplicated log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.functions.clock import utc_instant
from shelfledger.operators.joins import broadcast_if_small, join_aggregate
from shelfledger.scratch import materialize
from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.sinks.layouts import by_week
from shelfledger.sources.reader import Sources
from shelfledger.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

# Deduplication key: rows that match on these columns are the same update.
_UPDATE_COLUMNS = ("inventory_item_id", "location_id", "updated_at", "available")
_COLUMNS = "inventory_item_id bigint, location_id bigint, updated_at string, available int, read_at timestamp_ntz"
_WEEKLY_PARTITIONING = by_week("read_at")


def append_new_updates(
    table: AppendOnlyTable, batch: int, deliveries: DataFrame
) -> None:
    """Append updates not yet in the table. Duplicates share a timestamp, so only the batch's weeks are scanned.

    Small batches are broadcast to avoid shuffling the stored rows.
    """
    updates = deliveries.distinct().withColumn(
        "read_at", utc_instant(col("updated_at"))
    )
    if batch > 0:
        updates = materialize(updates)
        stored_updates = table.read(
            _WEEKLY_PARTITIONING.values_in(updates), before=batch
        ).select(*_UPDATE_COLUMNS)
        duplicates = join_aggregate(
            stored_updates,
            broadcast_if_small(updates.select(*_UPDATE_COLUMNS)),
            _UPDATE_COLUMNS,
            "left_semi",
        )
        updates = join_aggregate(updates, duplicates, _UPDATE_COLUMNS, "left_anti")
    table.append(batch, updates)


def stream_stock_log_ingest(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Ingest each stock update into stock_log exactly once, regardless of duplicate or late delivery."""
    job = StreamJob(spark, target, "stock_log", pace)
    table = AppendOnlyTable(
        spark, f"{job.target}/stock_log", _COLUMNS, _WEEKLY_PARTITIONING
    )
    deliveries = Sources(spark, source_dir).stream(
        "inventory_levels", pace.read_options
    )
    job.run(partial(append_new_updates, table), deliveries.select(*_UPDATE_COLUMNS))
    return table.read()
