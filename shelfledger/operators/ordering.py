"""Global row numbers and running sums, without moving all rows to a single partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfledger.functions.numbers import zero_if_null, total
from shelfledger.operators.sliced import with_running_total
from shelfledger.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    prefix_sums: Mapping[str, str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add a 1-based global row number in ``output_col``, ordered by ``order_by``.

    ``prefix_sums`` maps new column names to the columns to sum over all preceding rows. If it is empty,
    the result stays sorted within and across partitions. The rows are range-partitioned, sorted and
    materialized; only one subtotal row per partition is collected, to offset the later partitions.
    ``tasks`` sets the number of partitions; by default, adaptive query execution chooses it.
    """
    prefix_sums = prefix_sums or {}
    sorted_df = (
        df.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
        if tasks
        else df.orderBy(*order_by)
    )
    partitioned_df = materialize(sorted_df).withColumn("_range", spark_partition_id())
    subtotals_df = partitioned_df.groupBy("_range").agg(
        count("*").alias(output_col),
        *(total(column).alias(name) for name, column in prefix_sums.items()),
    )
    offsets = _offsets(subtotals_df)
    index_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    numbered_df = partitioned_df.withColumn(
        output_col, offsets[output_col] + index_in_partition + 1
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: offsets[name] + zero_if_null(F.sum(column).over(preceding_window))
        for name, column in prefix_sums.items()
    }
    return numbered_df.withColumns(sums).drop("_range")


def with_row_number_per_key(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, in no particular order.

    A key that spans many partitions stays distributed: each partition continues the previous one's numbering.
    """
    partitioned_df = materialize(df).withColumn("_part", spark_partition_id())
    numbered_df = with_running_total(partitioned_df, keys, col("_part"), [], lit(1))
    return numbered_df.select(*df.columns, col("running_total").alias(output_col))


def _offsets(subtotals_df: DataFrame) -> dict[str, Column]:
    """Return, for each subtotal column, an expression for its sum over all preceding partitions."""
    by_partition = {row["_range"]: row for row in subtotals_df.collect()}
    offsets = {}
    for name, dtype in subtotals_df.drop("_range").dtypes:
        subtotals = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(max(by_partition, default=0))
        )
        offsets_json = json.dumps(
            [str(offset) for offset in accumulate(subtotals, initial=0)]
        )
        offsets_array = from_json(lit(offsets_json), "array<string>").cast(
            f"array<{dtype}>"
        )
        offsets[name] = offsets_array[col("_range")]
    return offsets
