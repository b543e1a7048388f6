"""Partition sizing by row count, so that larger inputs produce more tasks instead of larger ones.

Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes and never exceeds the session's
shuffle partition count. A task that explodes rows to days, or sorts them repeatedly, needs many times those bytes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, pmod, try_element_at

ROWS_PER_TASK_KEY = "spark.shelfledger.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_BUCKETS_PER_TASK = 100
_HOT_KEY_TASK_FRACTION = 0.25


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def num_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows, with a minimum of one task per core."""
    return max(
        spark.sparkContext.defaultParallelism, -(-row_count // get_rows_per_task(spark))
    )


def exceeds_cores(spark: SparkSession, num_tasks: int) -> bool:
    """Return whether a step is large enough to need more than one task per core."""
    return num_tasks > spark.sparkContext.defaultParallelism


def num_tasks_for_tables(*tables: DataFrame) -> int:
    """Return the task count for all rows of ``tables``. Triggers a count, so they should be materialized."""
    return num_tasks_for_rows(
        tables[0].sparkSession, sum(table.count() for table in tables)
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``num_tasks`` partitions. If None, AQE chooses the count."""
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


@dataclass(frozen=True)
class KeyLoad:
    """The task count for a large table, and the number of splits for each key too large for one task.

    Keys are counted by hash bucket, which keeps memory use low regardless of cardinality.
    ``crowded`` maps each oversized bucket to its split count and has fewer entries than there are tasks.
    """

    tasks: int
    crowded: Mapping[int, int]

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "KeyLoad | None":
        """Measure a materialized table's skew on ``key``. Return None if it is too small to need sizing."""
        num_tasks = num_tasks_for_tables(table)
        rows_per_task = get_rows_per_task(table.sparkSession)
        if not exceeds_cores(table.sparkSession, num_tasks):
            return None
        return cls(
            num_tasks,
            {
                bucket: -(-count // rows_per_task)
                for bucket, count in _find_oversized_buckets(
                    table, key, num_tasks
                ).collect()
            },
        )

    def for_key(self, table: DataFrame, key: str) -> "KeyLoad":
        """Measure skew on another key column of the same table, reusing the task count."""
        rows_per_task = get_rows_per_task(table.sparkSession)
        oversized = _find_oversized_buckets(table, key, self.tasks).collect()
        return KeyLoad(
            self.tasks,
            {bucket: -(-count // rows_per_task) for bucket, count in oversized},
        )

    def parts(self, key: str) -> Column:
        """Return the number of splits for each row's ``key``: 1 unless its bucket is oversized."""
        if not self.crowded:
            return lit(1)
        splits_by_bucket = create_map(
            *(lit(number) for entry in self.crowded.items() for number in entry)
        )
        return coalesce(
            try_element_at(splits_by_bucket, _hash_bucket(key, self.tasks)), lit(1)
        )


def has_skewed_key(table: DataFrame, key: str) -> bool:
    """Return whether any value of ``key`` in a materialized table has too many rows for one task."""
    return not _find_oversized_buckets(
        table, key, num_tasks_for_tables(table)
    ).isEmpty()


def is_frequent(table: DataFrame, key: str, num_tasks: int) -> Column:
    """Return a predicate for the hot keys of a materialized table that would skew ``num_tasks`` partitions.

    Keys are counted by hash bucket, so a few rare keys are false positives. The result is never null.
    """
    bucket_counts = table.groupBy(_hash_bucket(key, num_tasks)).count()
    avg_rows_per_task = bucket_counts.agg(F.sum("count") / num_tasks).scalar()
    hot_buckets = bucket_counts.filter(
        col("count") > _HOT_KEY_TASK_FRACTION * avg_rows_per_task
    ).collect()
    return _hash_bucket(key, num_tasks).isin([bucket for bucket, _ in hot_buckets])


def _find_oversized_buckets(table: DataFrame, key: str, num_tasks: int) -> DataFrame:
    return (
        table.groupBy(_hash_bucket(key, num_tasks))
        .count()
        .filter(col("count") > get_rows_per_task(table.sparkSession))
    )


def _hash_bucket(key: str, num_tasks: int) -> Column:
    return pmod(F.hash(col(key).cast("bigint")), _BUCKETS_PER_TASK * num_tasks)
