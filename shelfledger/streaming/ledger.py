"""The stock movement ledger, used as streaming state. Late readings are inserted in event-time order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shelfledger.operators.sliced import with_lead_lag
from shelfledger.plans.stock.movements import (
    STOCKED_ITEM_KEYS,
    deduplicate_readings,
    filter_valid_updates,
)
from shelfledger.scratch import materialize
from shelfledger.sinks.layouts import TableSpec, by_week
from shelfledger.sinks.tables import StoredTable
from shelfledger.streaming.restating import Reopened
from shelfledger.streaming.runner import StreamJob

_LEDGER = TableSpec(
    "ledger",
    """
    location_id bigint, inventory_item_id bigint, read_at timestamp_ntz, quantity bigint,
    previous_quantity bigint, next_read_at timestamp_ntz
    """,
    by_week("next_read_at"),
)


def merge_readings(stored_readings: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Merge new readings into the affected ledger rows, recomputing ``previous_quantity`` and ``next_read_at``.

    The stored rows include each item's last reading before ``since``, which keeps its ``previous_quantity``.
    """
    preserved_previous_quantity = when(
        col("read_at") < col("since"), col("previous_quantity")
    )
    merged = (
        stored_readings.unionByName(new_readings, allowMissingColumns=True)
        .groupBy(*STOCKED_ITEM_KEYS, "read_at")
        .agg(
            F.max("quantity").alias("quantity"),
            F.max(preserved_previous_quantity).alias("settled_predecessor"),
        )
    )
    movements = with_lead_lag(
        merged,
        STOCKED_ITEM_KEYS,
        "read_at",
        "next_read_at",
        {"predecessor": "quantity"},
    )
    return movements.withColumn(
        "previous_quantity", coalesce("predecessor", "settled_predecessor")
    )


def stream_to_ledger(
    job: StreamJob,
    levels: DataFrame,
    on_update: Callable[[int, StoredTable, Reopened], None],
) -> None:
    """Merge each batch of raw stock updates into the job's ledger, then call ``on_update`` with the affected items."""
    ledger = job.memory_table(_LEDGER)

    def apply_batch(batch: int, updates: DataFrame) -> None:
        new_readings = materialize(deduplicate_readings(updates))
        if new_readings.isEmpty():
            return
        affected_items = Reopened.by(new_readings, STOCKED_ITEM_KEYS, "read_at")
        affected_items.restate(
            ledger,
            "next_read_at",
            batch,
            lambda stored_readings: merge_readings(stored_readings, new_readings),
        )
        on_update(batch, ledger, affected_items)

    job.run(
        apply_batch,
        filter_valid_updates(levels).select(*STOCKED_ITEM_KEYS, "read_at", "quantity"),
    )
