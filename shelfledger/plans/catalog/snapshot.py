"""Daily catalogue snapshots. The catalogue is fully reloaded up to a few times a day; the last load is used."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, lower, nullif

from shelfledger.functions.clock import add_hours
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

# Sentinel value for a category that has not been assigned yet.
_UNASSIGNED = "0"
# Lowercase supplier statuses that block deliveries.
UNDELIVERABLE_STATUSES = ("backordered", "discontinued")
# Skew threshold: more rows per variant than three loads a day would produce in ninety years.
CROWDED_LISTINGS = 100_000


def is_real_variant(rules: Rules) -> Column:
    """Return a predicate that excludes null and placeholder variant ids."""
    return col("variant_id").isNotNull() & (
        col("variant_id") != rules.placeholder_variant_id
    )


def is_catalog_skewed(sources: Sources, rules: Rules) -> bool:
    """Return whether any variant has enough rows to need skew handling in joins. Reads only the id column."""
    listing_counts = (
        sources.product_loads.filter(is_real_variant(rules))
        .groupBy("variant_id")
        .count()
    )
    return not listing_counts.filter(col("count") > CROWDED_LISTINGS).isEmpty()


def build_daily_catalog(sources: Sources, rules: Rules) -> DataFrame:
    """Return the non-placeholder variants from each day's last load, with cleaned attributes.

    There is no forward fill: a variant absent from the last load is missing for that day, even if the
    load contains only placeholders. Duplicate listings are preserved.
    """
    loads = sources.product_loads
    load_day = col("load_date").cast("date")
    last_loads = loads.groupBy(load_day.alias("date")).agg(
        F.max("load_date").alias("load_date")
    )
    # One timestamp per day: small enough to broadcast at any data size.
    latest_listings = loads.filter(is_real_variant(rules)).join(
        broadcast(last_loads), "load_date", "left_semi"
    )
    return latest_listings.select(
        load_day.alias("date"),
        add_hours(col("load_date"), rules.local_shift_hours).alias("load_timestamp"),
        "variant_id",
        "product_id",
        "product_name",
        *(
            nullif(col(name), lit(_UNASSIGNED)).alias(name)
            for name in ("macro_category", "micro_category")
        ),
        lower("target_selection").alias("target_selection"),
        "supplier_status",
        "unit_cost",
    )


def product_daily_snapshot(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each day's last catalogue load, with cleaned attributes."""
    return build_daily_catalog(Sources(spark, source_dir), rules)
