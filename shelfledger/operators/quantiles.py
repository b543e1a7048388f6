"""Exact quantiles from histograms, so cost scales with a group's distinct values rather than its row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` of each distinct value of ``value_col`` per key."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def with_percentiles(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Add a column per named percentile: the key's smallest value whose cumulative frequency reaches that percentage."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("frequency").over(cumulative_window)
    total_count = F.sum("frequency").over(full_window)
    candidates = {
        name: when(cumulative_count * 100 >= total_count * percent, col(value_col))
        for name, percent in percentiles.items()
    }
    return histogram_df.withColumns(candidates).withColumns(
        {name: F.min(name).over(full_window) for name in percentiles}
    )
