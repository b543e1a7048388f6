"""Stream joins and deduplication by id across any number of micro-batches.

Lookups in earlier batches scan only a few narrow ranges around the current ids. Ids usually increase over
time, so most historical partitions are pruned; correctness does not depend on this.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfledger.functions.numbers import zero_if_null, integer_divide
from shelfledger.scratch import materialize
from shelfledger.sinks.appends import AppendOnlyTable, KeyRangeTable

_MAX_KEY_RANGES = 64


def join_across_batches(
    state_dir: str, batch: int, children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return the child-parent pairs newly matched in this batch. ``key`` must be unique among parents.

    All parents are persisted in ``state_dir``, along with children that arrived before their parent. Each
    parent arrives only once, so its pending children are matched once and never need to be evicted.
    """
    parent_table = _make_key_range_table(parents, f"{state_dir}/parents", key)
    pending_table = _make_key_range_table(children, f"{state_dir}/waiting", key)
    parent_table.append(batch, parents)
    candidate_parents = parents.unionByName(
        read_prior_rows_in_key_ranges(children, parent_table, batch, key)
    )
    joined = materialize(
        children.join(candidate_parents.withColumn("_found", lit(True)), key, "left")
    )
    pending_table.append(batch, joined.filter(col("_found").isNull()))
    late_matches = read_prior_rows_in_key_ranges(
        parents, pending_table, batch, key
    ).join(parents, key)
    return joined.filter("_found").drop("_found").unionByName(late_matches)


def deduplicate_across_batches(
    state_dir: str, batch: int, df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct rows whose ``key`` is in no earlier batch. Rows with the same key must be identical."""
    keys = df.select(key).distinct()
    seen_keys = _make_key_range_table(keys, state_dir, key)
    seen_keys.append(batch, keys)
    return df.distinct().join(
        read_prior_rows_in_key_ranges(df, seen_keys, batch, key), key, "left_anti"
    )


def read_prior_rows_in_key_ranges(
    df: DataFrame, table: AppendOnlyTable, batch: int, key: str
) -> DataFrame:
    """Read rows from earlier batches within the ``key`` ranges of ``df``. An outlier key gets its own range."""
    if batch == 0:
        return table.read(before=batch)
    # Only literal bounds are pushed down to the Parquet reader; subquery bounds are not.
    min_key, max_key = df.agg(
        zero_if_null(F.min(key)), zero_if_null(F.max(key))
    ).first()
    bucket = integer_divide(
        col(key), (max_key - min_key) // _MAX_KEY_RANGES + _MAX_KEY_RANGES
    )
    bucket_bounds = (
        df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    ranges = [(low, high) for _, low, high in bucket_bounds]
    prior_rows = table.read(table.partitions_with(ranges), before=batch)
    return prior_rows.filter(
        reduce(or_, (col(key).between(low, high) for low, high in ranges), lit(False))
    )


def _make_key_range_table(df: DataFrame, path: str, key: str) -> KeyRangeTable:
    return KeyRangeTable(
        df.sparkSession,
        path,
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
        key,
    )
