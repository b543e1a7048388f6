"""The CSV extract that the dashboard tool imports."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.ordering import with_global_row_number
from shelfledger.plans.dimensions import build_report_calendar, num_tasks_for_shelf_days
from shelfledger.plans.planning.shelf_days import location_sku_daily
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import resolve_output_dir
from shelfledger.sources.formats import CSV_OPTIONS
from shelfledger.sources.reader import Sources

_SORT_COLUMNS = ("location_id", "date", "variant_id")
_DETAIL_COLUMNS = ("location_code", "inventory_quantity", "net_quantity", "net_7_days")
# Spark pads part-file numbers to five digits, so more files than this would not sort correctly by name.
_MAX_FILES = 100_000


def write_sorted_csv(
    df: DataFrame, sort_columns: tuple[str, ...], output_dir: str, num_files: int
) -> DataFrame:
    """Overwrite ``output_dir`` with ``df`` as CSV files, globally sorted in filename order, and read them back.

    Values may contain line breaks, so each file is read by a single task. Rows are distributed evenly
    across ``num_files`` files.
    """
    numbered = with_global_row_number(
        df, sort_columns, "row_position", tasks=min(num_files, _MAX_FILES)
    )
    numbered = numbered.select("row_position", *df.columns)
    numbered.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=0).csv(
        output_dir
    )
    return (
        df.sparkSession.read.schema(numbered.schema)
        .options(**CSV_OPTIONS)
        .csv(output_dir)
    )


def export_sorted_extract(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export daily stock and sales to ``<target>/daily_extract``, ordered by location, date and variant."""
    shelf_days = location_sku_daily(spark, source_dir, rules).select(
        *_SORT_COLUMNS, *_DETAIL_COLUMNS
    )
    sources = Sources(spark, source_dir)
    num_files = num_tasks_for_shelf_days(sources, build_report_calendar(sources, rules))
    extract = write_sorted_csv(
        shelf_days,
        _SORT_COLUMNS,
        f"{resolve_output_dir(spark, target)}/daily_extract",
        num_files,
    )
    # location_code is never null, but Spark reads an empty string back from CSV as null.
    return extract.fillna("", "location_code")
