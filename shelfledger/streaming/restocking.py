"""Detection of restocking visits: sessions of stock increases at one location that cover multiple items.

The job keeps all sessions in state, because a later increase can turn a single-item session into a visit.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from shelfledger.operators.bursts import with_session_start
from shelfledger.scratch import materialize
from shelfledger.sinks.layouts import TableSpec, by_week
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources
from shelfledger.streaming.ledger import stream_to_ledger
from shelfledger.streaming.restating import Reopened
from shelfledger.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

# An inactivity gap of at least this length ends a session.
_SESSION_GAP = timedelta(minutes=15)
_MIN_ITEMS_PER_VISIT = 2

_COLUMNS = "location_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, item_count bigint, units_added bigint"
RESTOCK_VISITS = TableSpec("restock_visits", _COLUMNS, by_week("ended_at"))
_RESTOCK_SESSIONS = TableSpec("bursts", _COLUMNS, by_week("ended_at"))


def sessionize_stock_increases(movements: DataFrame) -> DataFrame:
    """Group stock increases into sessions per location, with the distinct item count and total units added."""
    quantity_delta = col("quantity") - col("previous_quantity")
    return (
        with_session_start(
            movements.filter(quantity_delta > 0),
            ["location_id"],
            "read_at",
            _SESSION_GAP,
            "started_at",
        )
        .groupBy("location_id", "started_at")
        .agg(
            F.max("read_at").alias("ended_at"),
            count_distinct("inventory_item_id").alias("item_count"),
            F.sum(quantity_delta).alias("units_added"),
        )
    )


def _rebuild_sessions(
    affected_sessions: DataFrame, affected_locations: Reopened, ledger: StoredTable
) -> DataFrame:
    """Recompute each affected location's sessions from the start of its earliest affected session."""
    session_starts = affected_sessions.select(
        "location_id", col("started_at").alias("since")
    )
    rebuild_scope = Reopened.by(
        materialize(affected_locations.histories.unionByName(session_starts)),
        affected_locations.keys,
        "since",
    )
    return sessionize_stock_increases(
        rebuild_scope.spans(ledger, "next_read_at").filter(
            col("read_at") >= col("since")
        )
    )


def stream_restock_visits(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Stream detected restocking visits into restock_visits. Late readings may extend, split or merge visits."""
    job = StreamJob(spark, target, RESTOCK_VISITS.name, pace)
    session_table = job.memory_table(_RESTOCK_SESSIONS)
    visit_table = job.result_table(RESTOCK_VISITS)

    def restate_visits(
        batch: int, ledger: StoredTable, affected_items: Reopened
    ) -> None:
        affected_locations = Reopened.by(
            affected_items.histories, ["location_id"], col("since") - _SESSION_GAP
        )
        affected_locations.restate(
            session_table,
            "ended_at",
            batch,
            lambda sessions: _rebuild_sessions(sessions, affected_locations, ledger),
        )
        weeks = affected_locations.partitions(session_table)
        visit_table.synchronize(
            session_table.read(weeks).filter(col("item_count") >= _MIN_ITEMS_PER_VISIT),
            weeks,
        )

    stream_to_ledger(
        job,
        Sources(spark, source_dir).stream("inventory_levels", pace.read_options),
        restate_visits,
    )
    return visit_table.read()
