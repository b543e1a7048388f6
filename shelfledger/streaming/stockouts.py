"""Streaming job that raises and clears stockout alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.functions.clock import seconds_between
from shelfledger.operators.sliced import with_lead_lag
from shelfledger.plans.stock.movements import STOCKED_ITEM_KEYS
from shelfledger.sinks.layouts import TableSpec, by_week
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources
from shelfledger.streaming.ledger import stream_to_ledger
from shelfledger.streaming.restating import Reopened
from shelfledger.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

STOCKOUT_ALERTS = TableSpec(
    "stockout_alerts",
    """
    location_id bigint, inventory_item_id bigint, out_at timestamp_ntz, quantity_before bigint,
    cleared_at timestamp_ntz, seconds_out bigint
    """,
    by_week("cleared_at"),
)


def restated_alerts(alerts: DataFrame, movements: DataFrame) -> DataFrame:
    """Recompute the alerts active from ``since`` onward, using earlier stored alerts and later movements.

    Out-of-stock and back-in-stock transitions alternate, so the next transition after an alert clears it.
    """
    was_in_stock = col("previous_quantity") > 0
    prior_alerts = alerts.filter(col("out_at") < col("since")).select(
        *STOCKED_ITEM_KEYS, "out_at", "quantity_before"
    )
    transitions = movements.filter(
        (col("read_at") >= col("since")) & (was_in_stock != (col("quantity") > 0))
    ).select(
        *STOCKED_ITEM_KEYS,
        col("read_at").alias("out_at"),
        col("previous_quantity").alias("quantity_before")
    )
    return (
        with_lead_lag(
            prior_alerts.unionByName(transitions),
            STOCKED_ITEM_KEYS,
            "out_at",
            "cleared_at",
        )
        .filter(col("quantity_before") > 0)
        .withColumn("seconds_out", seconds_between(col("out_at"), col("cleared_at")))
    )


def stream_stockout_alerts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Raise an alert in stockout_alerts when an item goes out of stock, and clear it when it is back in stock.

    A late reading may add, update or retract alerts. An item's first reading never raises an alert.
    """
    job = StreamJob(spark, target, STOCKOUT_ALERTS.name, pace)
    table = job.result_table(STOCKOUT_ALERTS)

    def restate_alerts(
        batch: int, ledger: StoredTable, affected_items: Reopened
    ) -> None:
        movements = affected_items.spans(ledger, "next_read_at")
        affected_items.restate(
            table,
            "cleared_at",
            batch,
            lambda alerts: restated_alerts(alerts, movements),
        )

    stream_to_ledger(
        job,
        Sources(spark, source_dir).stream("inventory_levels", pace.read_options),
        restate_alerts,
    )
    return table.read()
