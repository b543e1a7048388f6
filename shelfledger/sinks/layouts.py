"""Output table definitions: schema, key and partitioning."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, expr, lit
from pyspark.sql.types import StructType

# Spark's partition value for nulls. It sorts after every date.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``<name>=<value>`` partitioning, derived from a SQL expression over the table's columns.

    The expression must yield simple, low-cardinality values such as dates, because they are collected
    to the driver. The data files retain all of the table's columns, in order.
    """

    name: str
    expression: str

    def value(self) -> Column:
        """Return each row's partition value as the string used in its directory name."""
        return coalesce(
            expr(self.expression).cast("string"), lit(_NULL_PARTITION_VALUE)
        ).alias(self.name)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.name, expr(self.expression))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for evenly sized files, coalescing small partitions and splitting large ones."""
        return self.label(df).hint("rebalance", self.name)

    def values_in(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(df.agg(collect_set(self.value())).first()[0])


def by_day(column: str) -> Partitioning:
    """Partition by the calendar day of a date or timestamp column."""
    return Partitioning("day", f"cast({column} as date)")


def by_week(column: str) -> Partitioning:
    """Partition by week, using its Monday as the partition value."""
    return Partitioning("week", f"trunc(cast({column} as date), 'week')")


def by_month(column: str) -> Partitioning:
    """Partition by month, using its first day as the partition value."""
    return Partitioning("month", f"trunc(cast({column} as date), 'month')")


def day_partitions_between(start_date: date, end_date: date) -> list[str]:
    """Return the ``by_day`` partition values from ``start_date`` to ``end_date``, inclusive."""
    return [
        (start_date + timedelta(days=offset)).isoformat()
        for offset in range((end_date - start_date).days + 1)
    ]


def week_partition(day: date) -> str:
    """Return the ``by_week`` partition value for ``day``."""
    return (day - timedelta(days=day.weekday())).isoformat()


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Rows with the same ``key`` must belong to the same partition."""

    name: str
    columns: str
    partitioning: Partitioning
    key: tuple[str, ...] = ()
    # Whether to rebalance before writing. If not, each task writes one file per partition it has rows for.
    gather_rows: bool = True

    @property
    def schema(self) -> StructType:
        """The table schema, parsed from the ``columns`` DDL string."""
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        return df.selectExpr(
            *(
                f"cast({field.name} as {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
