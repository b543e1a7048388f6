"""Joins structured so that adaptive query execution (AQE) can split skewed partitions.

Spark splits a skewed join partition only when both sides come directly from a shuffle, and
never on the nullable side of an outer join. These helpers cover the remaining cases.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from shelfledger.functions.numbers import zero_if_null, total
from shelfledger.operators.tasks import KeyLoad

_MAX_BROADCAST_BYTES = 64 << 20
# Eight bytes for the field, plus eight for hash table overhead.
_BYTES_PER_FIELD = 16


def join_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to an aggregate with null-safe equality on its grouping keys and an optional extra condition.

    A plain join would reuse the aggregate's partitioning, which prevents skew join optimization. Null-safe
    keys hash differently, so the aggregated side is reshuffled and AQE can split a hot key.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    conditions = key_conditions if where is None else [*key_conditions, where]
    return df.join(aggregate_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_high_fanout(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join in which one left row may match a large share of ``right_df``.

    Matches come from an inner join, which AQE can split on either side. The join keys of ``left_df``
    must not be null; the explicit not-null filter lets both joins reuse one shuffle of it.
    """
    left_df = left_df.filter(reduce(and_, (col(key).isNotNull() for key in keys)))
    right_keys_df = right_df.select(*keys, lit(True).alias("_matches")).distinct()
    unmatched_df = (
        left_df.join(right_keys_df, list(keys), "left")
        .filter(col("_matches").isNull())
        .drop("_matches")
    )
    return left_df.join(right_df, list(keys)).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def skew_aware_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], is_skewed: bool
) -> DataFrame:
    """Perform a left join. If ``right_df`` is skewed, use a more expensive plan that AQE can split on that side."""
    if not is_skewed:
        return left_df.join(right_df, list(keys), "left")
    null_key_df = left_df.filter(reduce(or_, (col(key).isNull() for key in keys)))
    return left_join_high_fanout(left_df, right_df, keys).unionByName(
        null_key_df, allowMissingColumns=True
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    key_load: KeyLoad | None,
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join with bounded task size, given the ``key_load`` of the first key of ``left_df``.

    Left rows of a hot key are salted by ``row_id_col``. The key's rows in ``right_df`` are replicated for each
    salt, so they should be few. Without ``key_load``, Spark chooses the join strategy and partitioning.
    """
    if key_load is None:
        return left_df.join(right_df, list(keys), how)
    if key_load.crowded:
        num_salts, keys = key_load.parts(keys[0]), [*keys, "_part"]
        left_df = left_df.withColumn(
            "_part", pmod(xxhash64(row_id_col), num_salts).cast("int")
        )
        right_df = right_df.withColumn(
            "_part", explode(sequence(lit(0), num_salts - 1))
        )
    left_df, right_df = (
        df.repartition(key_load.tasks, *keys) for df in (left_df, right_df)
    )
    return left_df.join(right_df.hint("merge"), list(keys), how).drop("_part")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame without nested columns is small enough to broadcast."""
    byte_lengths = (
        zero_if_null(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    estimated_bytes = df.agg(
        total(sum(byte_lengths, lit(_BYTES_PER_FIELD * len(df.columns))))
    ).first()[0]
    return estimated_bytes <= _MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame without nested columns, and add a broadcast hint if it is small enough.

    Spark has no size statistics for a checkpoint or a filtered table, and would shuffle the other side first.
    """
    return broadcast(df) if is_broadcastable(df) else df
