"""Window functions over groups too large for one task.

Each group is split into consecutive slices, such as weeks. A window over one aggregate row per slice
computes the state each slice needs from the others. That state is added to the slice as an extra
*seed* row, sorted first, so a regular window can then run on every slice in parallel.

The input is read twice. Spark reuses its last shuffle; materialize it if expensive work follows that shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from shelfledger.functions.clock import week_start
from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.tasks import repartition_by_keys

_SLICE_COLUMN = "_slice"
_IS_DATA_ROW_COLUMN = "_real"


def with_lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    next_time: str,
    lag_columns: Mapping[str, str] | None = None,
    ties: Sequence[str] = (),
    slice_of: Column | None = None,
) -> DataFrame:
    """Add the next row's time (lead) and the previous row's values (lag) for each key.

    ``time`` must not be null, and ``ties`` are tie-breakers for equal timestamps. ``lag_columns`` maps output
    columns to source columns and requires one row per key and timestamp. Slices are weekly unless
    ``slice_of`` provides another expression that increases with time.
    """
    lag_columns = lag_columns or {}
    sliced = df.withColumn(
        _SLICE_COLUMN, week_start(col(time)) if slice_of is None else slice_of
    )
    cross_slice = _cross_slice_window(keys)
    seed_rows = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        lead(F.min(time)).over(cross_slice).alias("_resumes_at"),
        *(
            lag(max_by(column, time)).over(cross_slice).alias(column)
            for column in lag_columns.values()
        ),
    )
    window = _within_slice_window(keys, [time, *ties])
    window_columns = {
        name: lag(column).over(window) for name, column in lag_columns.items()
    }
    window_columns[next_time] = coalesce(
        lead(time).over(window), first("_resumes_at").over(_cumulative_window(window))
    )
    return _apply_window_columns(sliced, seed_rows, window_columns)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    slice_of: Column,
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value``, and each key's ``group_total``.

    Rows are sorted by ``slice_of`` ascending, then by ``order_by`` within each slice.
    """
    sliced = df.withColumns({_SLICE_COLUMN: slice_of, "_value": value})
    cross_slice = _cross_slice_window(keys)
    seed_rows = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        F.sum("_value").alias("_subtotal")
    )
    seed_rows = seed_rows.select(
        *keys,
        _SLICE_COLUMN,
        F.sum("_subtotal")
        .over(cross_slice.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_value"),
        F.sum("_subtotal").over(Window.partitionBy(*keys)).alias("_whole"),
    )
    window = _cumulative_window(_within_slice_window(keys, order_by))
    totals = {
        "running_total": F.sum("_value").over(window),
        "group_total": first("_whole").over(window),
    }
    return _apply_window_columns(sliced, seed_rows, totals).drop("_value")


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    time: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key with ``time`` at or before ``at``.

    Unmatched rows get nulls. ``history`` must have one row per key and timestamp, and no null keys.
    Lookups are deduplicated by key and timestamp before the window runs. ``tasks`` sets the number of
    partitions used to sort the slices; by default, adaptive query execution chooses it.
    """
    value_columns = [column for column in history.columns if column not in keys]
    states = history.select(
        *keys, col(time).alias(at), struct(*value_columns).alias("_state")
    )
    lookups = df.select(*keys, at).dropna().distinct()
    sliced = states.unionByName(lookups, allowMissingColumns=True).withColumn(
        _SLICE_COLUMN, week_start(col(at))
    )
    sliced = repartition_by_keys(sliced, [*keys, _SLICE_COLUMN], tasks)
    is_lookup = col("_state").isNull()

    closing_state = max_by("_state", when(~is_lookup, col(at)))
    prior_slices = _cross_slice_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        last(closing_state, True).over(prior_slices).alias("_state")
    )
    latest_state = last("_state", True).over(
        _cumulative_window(_within_slice_window(keys, [at, is_lookup]))
    )
    lookup_results = _apply_window_columns(
        sliced, seed_rows, {"_latest": latest_state}, keys, tasks
    ).filter(is_lookup)
    return join_aggregate(
        df, lookup_results.select(*keys, at, "_latest.*"), [*keys, at], "left"
    )


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)


def _within_slice_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(
        _IS_DATA_ROW_COLUMN, *order_by
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _apply_window_columns(
    sliced: DataFrame,
    seed_rows: DataFrame,
    columns: Mapping[str, Column],
    keys: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Compute window ``columns`` over the union of data and seed rows, then drop the seed rows."""
    combined = sliced.withColumn(_IS_DATA_ROW_COLUMN, lit(True)).unionByName(
        seed_rows.withColumn(_IS_DATA_ROW_COLUMN, lit(False)), allowMissingColumns=True
    )
    if tasks:
        combined = combined.repartition(tasks, *keys, _SLICE_COLUMN)
    return (
        combined.withColumns(dict(columns))
        .filter(_IS_DATA_ROW_COLUMN)
        .select(*sliced.drop(_SLICE_COLUMN).columns, *columns)
    )
