"""Stock update ingestion from CSV files that have a header row and follow the stock log schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from shelfledger.functions.clock import utc_instant
from shelfledger.loading.csv_files import stream_file_listing, read_records
from shelfledger.scratch import cached
from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.sources.formats import (
    STRICT_TIMESTAMP_OPTIONS,
    PERMISSIVE_OPTIONS,
    CORRUPT_RECORD_COLUMN,
)
from shelfledger.sources.schemas import SOURCE_SCHEMAS
from shelfledger.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

_RECORD_SCHEMA = f"{SOURCE_SCHEMAS['inventory_levels']}, {CORRUPT_RECORD_COLUMN} string"
_ACCEPTED_SCHEMA = """
    inventory_item_id bigint, location_id bigint, available int, updated_at string, current_indicator boolean,
    batched_at timestamp_ntz, read_at timestamp_ntz
"""
_QUARANTINE_SCHEMA = (
    f"{_ACCEPTED_SCHEMA}, status string, {CORRUPT_RECORD_COLUMN} string"
)


def with_validation_status(records: DataFrame) -> DataFrame:
    """Add the UTC timestamp ``read_at`` and a ``status`` holding the first validation failure or 'accepted'.

    A 'malformed' record has the wrong number of fields or a field of the wrong type.
    """
    status = (
        when(col(CORRUPT_RECORD_COLUMN).isNotNull(), "malformed")
        .when(col("updated_at").isNull(), "missing_time")
        .when(col("read_at").isNull(), "bad_time")
        .when(col("available").isNull(), "missing_quantity")
        .otherwise("accepted")
    )
    return (
        records.withColumnRenamed("_sdc_batched_at", "batched_at")
        .withColumn("updated_at", nullif("updated_at", lit("")))
        .withColumn("read_at", utc_instant(col("updated_at")))
        .withColumn("status", status)
    )


def load_stock_log_files(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Load the CSV files of a folder into stock_updates, and their bad rows into stock_updates_quarantine.

    Files that an earlier run has loaded are skipped. Returns the rows of both tables together.
    """
    job = StreamJob(spark, target, "stock_updates", pace)
    accepted = AppendOnlyTable(spark, f"{job.target}/stock_updates", _ACCEPTED_SCHEMA)
    quarantine = AppendOnlyTable(
        spark, f"{job.target}/stock_updates_quarantine", _QUARANTINE_SCHEMA
    )

    def process_batch(batch_id: int, files: DataFrame) -> None:
        with cached(
            with_validation_status(
                read_records(
                    files, _RECORD_SCHEMA, STRICT_TIMESTAMP_OPTIONS | PERMISSIVE_OPTIONS
                )
            )
        ) as records:
            accepted.append(batch_id, records.filter(col("status") == "accepted"))
            quarantine.append(batch_id, records.filter(col("status") != "accepted"))

    job.run(process_batch, stream_file_listing(spark, source_dir, pace.read_options))
    return (
        accepted.read()
        .withColumn("status", lit("accepted"))
        .unionByName(quarantine.read().drop(CORRUPT_RECORD_COLUMN))
    )
