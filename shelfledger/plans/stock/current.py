"""Current stock per location and item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfledger.plans.stock.movements import STOCKED_ITEM_KEYS, filter_valid_updates
from shelfledger.scratch import materialize, resolve_output_dir
from shelfledger.sinks.layouts import TableSpec, Partitioning, by_month
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources

CURRENT_STOCK = TableSpec(
    "current_stock",
    """
    location_id bigint, inventory_item_id bigint, read_at timestamp_ntz, quantity bigint,
    first_arrived_at timestamp_ntz
    """,
    Partitioning("bucket", "pmod(hash(inventory_item_id), 32)"),
    key=STOCKED_ITEM_KEYS,
)
_ARRIVAL_MONTH = by_month("_sdc_batched_at")


def newest_readings(readings: DataFrame, *within: str) -> DataFrame:
    """Return the latest reading per stocked item, breaking ties by highest quantity, then earliest arrival.

    The max aggregate is commutative, associative and idempotent, so readings can be reordered, batched or replayed.
    """
    arrival_tiebreaker = (col("read_at") - col("first_arrived_at")).alias("promptness")
    latest_reading = F.max(
        struct("read_at", "quantity", arrival_tiebreaker, "first_arrived_at")
    ).alias("newest")
    keys = [*STOCKED_ITEM_KEYS, *within]
    return (
        readings.groupBy(*keys)
        .agg(latest_reading)
        .select(*keys, "newest.*")
        .drop("promptness")
    )


def _get_readings_with_arrival_time(stock_log: DataFrame) -> DataFrame:
    return filter_valid_updates(stock_log).withColumn(
        "first_arrived_at", col("_sdc_batched_at")
    )


def upsert_current_stock(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the stock log into the current stock table, in one batch per arrival month.

    A batch id consists of the month and its row count, so a later run resumes from the first unapplied
    batch and reprocesses any month that has since received more rows. Only the buckets containing
    a batch's items are read and written.
    """
    sources = Sources(spark, source_dir)
    sources.check(["inventory_levels"])
    stock_log = sources.inventory_levels.select("*", _ARRIVAL_MONTH.value())
    table = StoredTable(spark, resolve_output_dir(spark, target), CURRENT_STOCK)
    applied_batch_ids = table.resume()
    batch_ids = {
        month: f"{month}_{row_count}"
        for month, row_count in stock_log.groupBy("month").count().collect()
    }
    pending_months = sorted(
        month
        for month, batch_id in batch_ids.items()
        if batch_id not in applied_batch_ids
    )
    latest_by_month = materialize(
        newest_readings(
            _get_readings_with_arrival_time(
                stock_log.filter(col("month").isin(pending_months))
            ),
            "month",
        )
    )
    for month in pending_months:
        table.upsert(
            batch_ids[month],
            latest_by_month.filter(col("month") == month),
            newest_readings,
        )
    return table.read()
