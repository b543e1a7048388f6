"""Row-level operators for parsing, replication and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

_COPIES_PER_CHUNK = 100_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def with_parsed(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluating it once per row.

    With a plain projection, predicate pushdown would inline the parsing expression into every downstream
    filter on the column. The generator acts as an optimization barrier.
    """
    return rows.withColumn(name, explode(array(parsed)))


def parse_and_filter(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name`` and drop the rows where it is null."""
    return with_parsed(rows, name, parsed).filter(col(name).isNotNull())


def replicate_rows(
    rows: DataFrame, num_copies: Column, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row ``num_copies`` times. Large counts are split into chunks and distributed across tasks."""
    chunks_df = (
        rows.filter(num_copies > 0)
        .withColumn("_made", explode(sequence(lit(0), num_copies - 1, lit(chunk))))
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *rows.columns,
            "_made",
        )
    )
    copies_in_chunk = least(num_copies - col("_made"), lit(chunk))
    return chunks_df.withColumn(
        "_copy", explode(sequence(lit(1), copies_in_chunk))
    ).select(*rows.columns)


def find_changed_keys(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with their ``change`` type: 'new', 'vanished' or 'restated'.

    The comparison is null-safe and covers all columns and duplicate counts. Only a 64-bit hash of each
    row is shuffled, split into 32-bit halves so that their sums cannot overflow.
    """
    values = [col(name) for name in before_df.columns if name not in keys]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = xxhash64(*values, *(value.isNull() for value in values)).alias("_digest")
    old_hashes_df, new_hashes_df = (
        df.select(*keys, row_hash, lit(sign).alias("_sign"))
        for df, sign in ((before_df, -1), (after_df, 1))
    )
    sign = col("_sign")
    high_bits = shiftright("_digest", 32)
    low_bits = col("_digest") % (1 << 32)
    change_type = (
        when(F.min(sign) > 0, "new")
        .when(F.max(sign) < 0, "vanished")
        .when(
            (F.sum(sign * high_bits) != 0) | (F.sum(sign * low_bits) != 0), "restated"
        )
    )
    return (
        old_hashes_df.union(new_hashes_df)
        .groupBy(*keys)
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )
