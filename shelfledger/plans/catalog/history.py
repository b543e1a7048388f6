"""Catalogue version history (SCD Type 2), with a validity date range for each variant version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.periods import deduplicate_daily_rows, is_run_start
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import resolve_output_dir
from shelfledger.sinks.layouts import TableSpec, Partitioning
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.reader import Sources

# A change in any of these starts a new version. Same-day duplicates resolve to the maximum by these columns.
_TRACKED_COLUMNS = (
    "unit_cost",
    "product_name",
    "macro_category",
    "micro_category",
    "target_selection",
    "supplier_status",
)

PRODUCT_HISTORY = TableSpec(
    "product_history",
    """
    variant_id bigint, version int, valid_from date, valid_to date, is_current boolean,
    product_name string, macro_category string, micro_category string, target_selection string,
    supplier_status string, unit_cost decimal(12,4)
    """,
    Partitioning("versions", "if(is_current, 'current', 'past')"),
    gather_rows=False,
)


def build_version_history(
    catalog: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Collapse daily snapshots into versions. Days on which a variant is missing do not start or end a version."""
    variant_window = Window.partitionBy("variant_id").orderBy("date")
    next_valid_from = lead("date").over(variant_window)
    return (
        deduplicate_daily_rows(
            catalog.select("variant_id", "date", *_TRACKED_COLUMNS),
            ["variant_id"],
            num_tasks,
        )
        .groupBy("variant_id", "date")
        .agg(F.max(struct(*_TRACKED_COLUMNS)).alias("listing"))
        .withColumn("is_change", is_run_start(["variant_id"], ["listing"]))
        .filter("is_change")
        .select(
            "variant_id",
            row_number().over(variant_window).alias("version"),
            col("date").alias("valid_from"),
            date_sub(next_valid_from, 1).alias("valid_to"),
            next_valid_from.isNull().alias("is_current"),
            "listing.*",
        )
    )


def get_current_versions(catalog: DataFrame) -> DataFrame:
    """Return each variant's current attributes, taken from the last day it was listed."""
    listings = catalog.groupBy("variant_id", *_TRACKED_COLUMNS).agg(
        F.max("date").alias("date")
    )
    latest = F.max(struct("date", *_TRACKED_COLUMNS)).alias("latest")
    return (
        listings.groupBy("variant_id")
        .agg(latest)
        .select("variant_id", "latest.*")
        .drop("date")
    )


def with_version_attributes(
    df: DataFrame, versions: DataFrame, date_column: str, *attributes: str
) -> DataFrame:
    """Add each variant's ``attributes`` as of ``date_column``, or null if no version was valid on that date."""
    as_of_date = col(date_column)
    is_valid = (as_of_date >= col("valid_from")) & (
        col("valid_to").isNull() | (as_of_date <= col("valid_to"))
    )
    version_ranges = versions.select(
        "variant_id", "valid_from", "valid_to", *attributes
    )
    return join_aggregate(
        df, version_ranges, ["variant_id"], "left", where=is_valid
    ).drop("valid_from", "valid_to")


def split_periods_by_version(
    periods: DataFrame, versions: DataFrame, *attributes: str
) -> DataFrame:
    """Split each variant's periods at version boundaries and add the version's ``attributes``.

    The attributes are null for days before the first version.
    """
    listed_range = struct(
        "valid_from", "valid_to", struct(*attributes).alias("listing")
    )
    unlisted_range = struct(
        lit(None).alias("valid_from"),
        date_sub("valid_from", 1).alias("valid_to"),
        lit(None).alias("listing"),
    )
    ranges = when(col("version") == 1, array(unlisted_range, listed_range)).otherwise(
        array(listed_range)
    )
    start = greatest("start_date", "valid_from")
    end = least("end_date", "valid_to")
    return (
        periods.join(
            versions.select("variant_id", inline(ranges)), "variant_id", "left"
        )
        .filter(start <= end)
        .withColumns({"start_date": start, "end_date": end})
        .select(*periods.columns, "listing.*")
    )


def product_history(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the catalogue version history table, with a validity date range for each version."""
    table = StoredTable(spark, resolve_output_dir(spark, target), PRODUCT_HISTORY)
    table.replace(
        build_version_history(build_daily_catalog(Sources(spark, source_dir), rules))
    )
    return table.read()
