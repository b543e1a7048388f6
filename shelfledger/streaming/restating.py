"""Incremental restatement of time-interval tables for late-arriving data.

These tables are partitioned by the week in which each interval *ended*, with open intervals last. All
intervals valid at or after a given time are therefore in the partitions from that week onward, regardless
of when they started. A batch never reads further back than its oldest row, and it rewrites
only the partitions in which an interval changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.operators.joins import broadcast_if_small, join_aggregate
from shelfledger.scratch import materialize
from shelfledger.sinks.layouts import by_week
from shelfledger.sinks.tables import StoredTable, Transformation


@dataclass(frozen=True)
class Reopened:
    """The keys affected by a batch, each with the earliest time (``since``) at which its history may change."""

    keys: Sequence[str]
    histories: DataFrame
    first_week: str

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], time_col: Column | str
    ) -> "Reopened":
        """Build from the earliest ``time_col`` value per key. ``df`` must not be empty."""
        histories = materialize(df.groupBy(*keys).agg(F.min(time_col).alias("since")))
        return cls(
            keys,
            broadcast_if_small(histories),
            by_week("since").values_in(histories)[0],
        )

    def partitions(self, table: StoredTable) -> list[str]:
        """Return the partitions of ``table`` that may contain affected intervals."""
        return table.partitions(starting_at=self.first_week)

    def spans(self, table: StoredTable, end_col: str) -> DataFrame:
        """Read the affected keys' intervals that are open or end at or after ``since``, adding that column."""
        return self._marked(table.read(self.partitions(table))).filter(
            _is_reopened(end_col)
        )

    def restate(
        self, table: StoredTable, end_col: str, batch: int, rebuild: Transformation
    ) -> None:
        """Replace the affected intervals with the output of ``rebuild``, unless the batch was already applied."""
        step = str(batch)
        conform = table.layout.conform
        is_affected = _is_reopened(end_col)
        applied_steps = table.resume()
        if step in applied_steps:
            return
        if not applied_steps:
            table.replace(rebuild(self._marked(table.read([]))), step)
            return
        affected_intervals = materialize(self.spans(table, end_col))
        rebuilt_intervals = materialize(conform(rebuild(affected_intervals)))
        changed_partitions = table.differing(affected_intervals, rebuilt_intervals)
        replacements = rebuilt_intervals.filter(
            table.layout.partitioning.value().isin(changed_partitions)
        )
        table.rewrite(
            step,
            changed_partitions,
            lambda stored: conform(self._marked(stored).filter(~is_affected)).union(
                replacements
            ),
        )

    def _marked(self, stored: DataFrame) -> DataFrame:
        return join_aggregate(stored, self.histories, self.keys, "left")


def _is_reopened(end_col: str) -> Column:
    return col("since").isNotNull() & (
        col(end_col).isNull() | (col(end_col) >= col("since"))
    )
