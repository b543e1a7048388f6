"""Operators for daily time series and their compact representation as periods.

A *period* is a row that is valid from ``start_date`` to ``end_date``, inclusive. Daily rows are
far more numerous, so jobs shuffle and join periods and expand them last. The windows here process
at most one row per key and day, so their size is bounded by the calendar regardless of data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    flatten,
    greatest,
    grouping,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    try_element_at,
    unix_date,
    when,
)

from shelfledger.functions.clock import month_start
from shelfledger.functions.numbers import zero_if_null
from shelfledger.operators.tasks import repartition_by_keys

_EMPTY_DATE_RANGE = (date(1970, 1, 2), date(1970, 1, 1))
_DAYS_PER_ROW = 16


@dataclass(frozen=True)
class Calendar:
    """The dates from ``first`` to ``last`` inclusive, optionally restricted to ``listed_days``."""

    first: date
    last: date
    listed_days: DataFrame | None = None

    @classmethod
    def of(cls, dates_df: DataFrame) -> "Calendar":
        """Build a calendar from a DataFrame with one row per ``date``."""
        first, last, date_count = dates_df.agg(
            F.min("date"), F.max("date"), count("date")
        ).first()
        if date_count == 0:
            return cls(*_EMPTY_DATE_RANGE)
        has_gaps = date_count != (last - first).days + 1
        return cls(first, last, dates_df if has_gaps else None)

    @property
    def span(self) -> int:
        """The number of days from ``first`` to ``last`` inclusive, counting any gaps."""
        return max(0, (self.last - self.first).days + 1)

    def between(self, first: date = date.min, last: date = date.max) -> "Calendar":
        """Return this calendar clipped to the range from ``first`` to ``last`` inclusive."""
        return replace(self, first=max(self.first, first), last=min(self.last, last))

    def expand(self, periods_df: DataFrame) -> DataFrame:
        """Explode each period into one row per calendar day, replacing its bounds with ``date``."""
        start = greatest("start_date", lit(self.first))
        end = least("end_date", lit(self.last))
        # Without the filter, a period that ends before it starts would produce a descending sequence.
        daily_df = periods_df.filter(start <= end).withColumn(
            "date", explode(sequence(start, end))
        )
        if self.listed_days is not None:
            # One row per date, so it is small enough to broadcast at any data volume.
            daily_df = daily_df.join(
                broadcast(self.listed_days), "date", "left_semi"
            ).select(*daily_df.columns)
        return daily_df.drop("start_date", "end_date")


def deduplicate_daily_rows(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate a slowly changing daily series and partition it by ``keys`` into ``num_partitions``.

    Rows in the same month that differ only in ``date`` are shuffled as one row with a bitmask of days.
    """
    non_date_cols = df.drop("date").columns
    monthly_df = df.groupBy(
        *non_date_cols, month_start(col("date")).alias("_month")
    ).agg(bit_or(expr("shiftleft(1, dayofmonth(date) - 1)")).alias("_days"))
    return (
        repartition_by_keys(monthly_df, keys, num_partitions)
        .withColumn("_day", explode(sequence(lit(0), lit(30))))
        .filter(bit_get("_days", "_day") == 1)
        .select(*non_date_cols, date_add("_month", "_day").alias("date"))
    )


def count_daily_duplicates(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Deduplicate like ``deduplicate_daily_rows``, adding each row's occurrence count as ``copies``.

    Rows in the same date bucket that differ only in ``date`` are shuffled as one row with an array of daily counts.
    """
    non_date_cols = df.drop("date").columns
    day_offset = pmod(unix_date("date"), _DAYS_PER_ROW)
    bucketed_df = df.groupBy(
        *non_date_cols, date_sub("date", day_offset).alias("_first")
    ).agg(
        array(*(count_if(day_offset == day) for day in range(_DAYS_PER_ROW))).alias(
            "_counts"
        )
    )
    return (
        repartition_by_keys(bucketed_df, keys, num_partitions)
        .select(*non_date_cols, "_first", posexplode("_counts").alias("_day", "copies"))
        .filter(col("copies") > 0)
        .select(*non_date_cols, date_add("_first", "_day").alias("date"), "copies")
    )


def compute_daily_totals(df: DataFrame, distinct_col: str, sum_col: str) -> DataFrame:
    """Compute the ``row_count``, ``distinct_count`` of one column and ``total`` of another per ``date``, in one scan.

    As in ``deduplicate_daily_rows``, distinct values are shuffled per month. Counts and sums are shuffled per date.
    """
    month = month_start(col("date"))
    day_bit = expr("shiftleft(1, coalesce(dayofmonth(date), 1) - 1)")
    is_per_date = grouping("date") == 0
    grouped_df = (
        df.withColumns({"_month": month, "_day": day_bit})
        .groupingSets(
            [["_month", "date"], ["_month", distinct_col]],
            "_month",
            "date",
            distinct_col,
        )
        .agg(
            count_if(is_per_date).alias("row_count"),
            F.sum(when(is_per_date, col(sum_col))).alias("total"),
            bit_or("_day").alias("_days"),
        )
    )
    daily_df = grouped_df.withColumn("_day", explode(sequence(lit(0), lit(30)))).filter(
        bit_get("_days", "_day") == 1
    )
    return daily_df.groupBy(date_add("_month", "_day").alias("date")).agg(
        F.sum("row_count").alias("row_count"),
        count(distinct_col).alias("distinct_count"),
        F.sum("total").alias("total"),
    )


def collect_daily_series(
    daily_df: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Collect each of ``values`` into one series per key. Each may be non-null in at most one row per key and ``date``.

    Joining these series to periods avoids a join between two daily DataFrames. A series is a nested map (date bucket,
    then date), because Spark map lookups are linear scans. Input already partitioned by ``keys`` is not shuffled.
    """
    buckets = daily_df.groupBy(*keys, _date_bucket().alias("_month"))
    buckets = buckets.agg(
        *(_collect_map("date", value).alias(name) for name, value in values.items())
    )
    return buckets.groupBy(*keys).agg(
        *(_collect_map("_month", col(name)).alias(name) for name in values)
    )


def collect_periods_with_series(
    periods_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    **values: Column
) -> DataFrame:
    """Return one row per key with an array of its ``periods`` and its series, as in ``collect_daily_series``.

    Unlike a join, this leaves the result partitioned by the first key alone. Rows expanded from it
    therefore need no shuffle for windows over all keys or for joins on the first key.
    """
    values_df = daily_df.select(
        *keys, "date", *(value.alias(name) for name, value in values.items())
    )
    return _aggregate_series(
        _union_and_repartition(periods_df, values_df, keys, num_partitions),
        keys,
        collect_list("periods"),
        list(values),
    )


def collect_periods_with_totals(
    periods_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    **aggregates: Column
) -> DataFrame:
    """Like ``collect_periods_with_series``, but each series aggregates ``df`` by key and ``date``.

    The rows are shuffled only once, without pre-aggregation, so the first key must not be heavily skewed.
    """
    daily_groups = _union_and_repartition(periods_df, df, keys, num_partitions).groupBy(
        *keys, "date"
    )
    daily_aggs = (
        when(col("date").isNotNull(), aggregate).alias(name)
        for name, aggregate in aggregates.items()
    )
    daily_groups = daily_groups.agg(
        collect_list("periods").alias("periods"), *daily_aggs
    )
    return _aggregate_series(
        daily_groups, keys, flatten(collect_list("periods")), list(aggregates)
    )


def _union_and_repartition(
    periods_df: DataFrame, df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    period_structs_df = periods_df.select(
        *keys, struct(*periods_df.drop(*keys).columns).alias("periods")
    )
    return period_structs_df.unionByName(df, allowMissingColumns=True).repartition(
        num_partitions, keys[0]
    )


def _aggregate_series(
    combined_df: DataFrame,
    keys: Sequence[str],
    periods_agg: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    bucketed_df = combined_df.groupBy(
        *keys, zero_if_null(_date_bucket()).alias("_month")
    ).agg(
        periods_agg.alias("periods"),
        *(_collect_map("date", col(name)).alias(name) for name in value_cols),
    )
    return bucketed_df.groupBy(*keys).agg(
        flatten(collect_list("periods")).alias("periods"),
        *(_collect_map("_month", col(name)).alias(name) for name in value_cols),
    )


def value_on_date(series: Column | str) -> Column:
    """Look up the row's ``date`` in a series from ``collect_daily_series``, returning null if it is missing."""
    return try_element_at(try_element_at(series, _date_bucket()), "date")


def sum_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Return non-overlapping periods per key, summing ``amount_cols`` over the input periods active in each.

    Each period becomes a positive and a negative delta, which are pre-aggregated per key and day before the shuffle.
    """
    start = greatest("start_date", lit(calendar.first))
    end = least("end_date", lit(calendar.last))
    start_delta, end_delta = (
        struct(
            day.alias("start_date"),
            *((sign * zero_if_null(name)).alias(name) for name in amount_cols),
        )
        for day, sign in ((start, 1), (date_add(end, 1), -1))
    )
    deltas_df = periods_df.filter(start <= end).select(
        *keys, inline(array(start_delta, end_delta))
    )
    net_deltas_df = deltas_df.groupBy(*keys, "start_date").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    running_sums = {name: F.sum(name).over(window) for name in amount_cols}
    summed_df = net_deltas_df.withColumns(
        running_sums | {"end_date": date_sub(lead("start_date").over(window), 1)}
    )
    return summed_df.filter(col("end_date").isNotNull())


def trailing_sum(value: Column, keys: Sequence[str], lookback_days: int) -> Column:
    """Sum ``value`` per key over the ``lookback_days`` calendar days before ``date``.

    Returns null if no row falls in that range. It is computed as the difference of two running sums, so the
    cost is independent of ``lookback_days``, whereas a sliding frame would be re-aggregated for each date.
    """
    preceding_window, expired_window = (
        _date_window(keys).rangeBetween(Window.unboundedPreceding, -n)
        for n in (1, lookback_days + 1)
    )
    has_rows = F.max("date").over(preceding_window) >= date_sub("date", lookback_days)
    return when(
        has_rows,
        F.sum(value).over(preceding_window)
        - zero_if_null(F.sum(value).over(expired_window)),
    )


def same_day_sum(value: Column, keys: Sequence[str]) -> Column:
    """Sum ``value`` per key and ``date``, in the same window pass as ``trailing_sum``."""
    return F.sum(value).over(_date_window(keys).rangeBetween(0, 0))


def is_run_start(keys: Sequence[str], value_cols: Sequence[str]) -> Column:
    """Return whether a row is its key's first by ``date``, or differs from the previous row in ``value_cols``."""
    current = struct(*value_cols)
    return ~current.eqNullSafe(
        lag(current).over(Window.partitionBy(*keys).orderBy("date"))
    )


def _collect_map(key: str, value: Column) -> Column:
    return map_from_entries(collect_list(when(value.isNotNull(), struct(key, value))))


def _date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(unix_date("date"))


def _date_bucket() -> Column:
    """Return the index of the 32-day bucket that contains the row's ``date``."""
    return shiftright(unix_date("date"), 5)
