"""Column profiling with exact counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, col, count, lit, posexplode, when

from shelfledger.functions.numbers import total


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, name, and row, null and distinct counts (zero for empty input).

    All columns are cast to strings and counted in a single scan, with pre-aggregation before the shuffle.
    """
    # Adding zero normalizes -0.0 to 0.0.
    values = [
        (df[name] + 0.0 if dtype in ("float", "double") else df[name])
        for name, dtype in df.dtypes
    ]
    unpivoted_df = df.select(
        posexplode(array(*(value.cast("string") for value in values)))
    )
    null_array = array_repeat(lit(None).cast("string"), len(values))
    zero_counts_df = df.sparkSession.range(1).select(posexplode(null_array), lit(0))
    value_counts_df = unpivoted_df.groupBy("pos", "col").count().union(zero_counts_df)
    group_cols = (col("pos") + 1).alias("column_position"), lit(df.columns)[
        col("pos")
    ].alias("column_name")
    return value_counts_df.groupBy(*group_cols).agg(
        total("count").alias("row_count"),
        total(when(col("col").isNull(), col("count"))).alias("null_count"),
        count("col").alias("distinct_count"),
    )
