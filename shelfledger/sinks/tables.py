"""Output tables stored as plain partitioned Parquet, with writes that are safe to retry.

Recomputable rows simply overwrite their partitions. ``rewrite``, ``merge`` and ``fold`` depend on the
table's existing rows, so they first write to a staging directory and record that in the journal.
An interrupted run resumes from the staged rows, and no step is applied twice. Concurrent writers
to the same table are not supported.
"""

import json
from collections.abc import Callable, Collection
from contextlib import nullcontext
from copy import copy
from dataclasses import replace
from typing import Any, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shelfledger.operators.joins import broadcast_if_small, join_aggregate
from shelfledger.operators.rows import find_changed_keys, create_empty_df
from shelfledger.operators.tasks import get_rows_per_task
from shelfledger.scratch import materialize, staged
from shelfledger.sinks.folders import Folder
from shelfledger.sinks.journal import Event, Journal
from shelfledger.sinks.layouts import TableSpec
from shelfledger.sources.schemas import SchemaMismatchError

Transformation = Callable[[DataFrame], DataFrame]

# By default, Spark assigns at most this many files to a read task, however small they are.
_FILES_PER_TASK = 32


class StoredTable:
    """A partitioned Parquet table defined by ``layout`` and stored at ``<target>/<layout.name>``."""

    has_partition_folders = True

    def __init__(self, spark: SparkSession, target: str, layout: TableSpec) -> None:
        self.layout = layout
        self.path = f"{target}/{layout.name}"
        self._spark = spark
        self._partitioning = layout.partitioning
        self._folder = Folder(spark, self.path)
        self._staging = self._folder.child("_staging")
        self._journal = Journal(self._folder.child("_journal"))
        self._file_options: dict[str, str] = {}
        self._staging_options: dict[str, str] = {}

    def without_gathering(self) -> Self:
        """Return a copy that writes without a shuffle: each task adds one file per partition it has rows for.

        Use this for wide rows in bounded-size tasks, where shuffle data would be several times the file size.
        Staged files are kept small so that the tasks that sort them into partitions are also bounded.
        """
        table = copy(self)
        table.layout = replace(self.layout, gather_rows=False)
        # String dictionaries are repeated in every file, and the default codec compresses them poorly.
        table._file_options = {"compression": "zstd"}
        max_records_per_file = -(-get_rows_per_task(self._spark) // _FILES_PER_TASK)
        table._staging_options = table._file_options | {
            "maxRecordsPerFile": str(max_records_per_file)
        }
        return table

    def partitions(self, starting_at: str = "") -> list[str]:
        """List the stored partition values from ``starting_at`` onward, in ascending order."""
        return [
            value
            for value in self._folder.partitions(self._partitioning.name)
            if value >= starting_at
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. Returns an empty DataFrame if the table does not exist yet."""
        partition_column = self._partitioning.name
        return self._folder.read_partitions(
            f"{self.layout.columns}, {partition_column} string",
            partition_column,
            partitions,
        ).drop(partition_column)

    def greatest(self, column: str) -> Any:
        """Return the maximum of the partitioning's source ``column``, read from the last non-empty partition."""
        partition_maxima = (
            self.read([value]).agg(F.max(column)).first()[0]
            for value in reversed(self.partitions())
        )
        return next((value for value in partition_maxima if value is not None), None)

    def check_definition(self) -> None:
        """Raise ``SchemaMismatchError`` if the stored column names, types or order differ from the table spec."""
        if not self._folder.names():
            return
        try:
            existing_df = self._spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        actual = (
            existing_df.drop(self._partitioning.name)
            if self.partitions()
            else existing_df
        ).dtypes
        expected = [
            (field.name, field.dataType.simpleString()) for field in self.layout.schema
        ]
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.path} should have the columns {expected} but has {actual}"
            )

    def resume(self) -> list[str]:
        """Recover from an interrupted step, if any, and return the applied steps."""
        if step := self._journal.stopped_after(Event.STAGED):
            self._publish_staged(step, is_retry=True)
        elif step := self._journal.stopped_after(Event.UPSERTING):
            if not set(self._plan()["rewritten"]) <= set(self.partitions()):
                self._journal.record(Event.REBUILDING, step)
        return self._journal.applied()

    def replace(self, rows: DataFrame, step: str = "full") -> None:
        """Overwrite the whole table with ``rows``. Existing rows stay readable until the new ones are complete."""
        self._journal.record(Event.REBUILDING, step)
        existing_partitions = self.partitions()
        self._overwrite(
            rows, existing_partitions, "dynamic" if existing_partitions else "static"
        )
        self._journal.record(Event.APPLIED, step)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], step: str = "partial"
    ) -> None:
        """Overwrite ``partitions`` with the matching subset of ``rows``, leaving all other files untouched."""
        self.resume()
        self._overwrite(
            rows.filter(self._partitioning.value().isin(list(partitions))), partitions
        )
        self._journal.record(Event.APPLIED, step)

    def synchronize(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Like ``replace_partitions``, but write only the partitions whose rows differ from the stored ones."""
        self.replace_partitions(
            rows,
            (
                self.differing(self.read(partitions), rows)
                if self.partitions()
                else partitions
            ),
        )

    def differing(self, old_df: DataFrame, new_df: DataFrame) -> list[str]:
        """Return the partitions whose rows differ between ``old_df`` and ``new_df``."""
        partition_column = self._partitioning.name
        partition_value = self._partitioning.value()
        conformed_dfs = (
            self.layout.conform(df).select("*", partition_value)
            for df in (old_df, new_df)
        )
        return sorted(
            row[partition_column]
            for row in find_changed_keys(*conformed_dfs, [partition_column]).collect()
        )

    def rewrite(
        self, step: str, partitions: list[str], transform: Transformation
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, whose output must stay within those partitions."""
        self._stage("rows", transform(self.read(partitions)))
        self._commit(step, rewritten=partitions, extended=[])

    def merge(self, step: str, rows: DataFrame, outdated_keys: DataFrame) -> None:
        """Delete existing rows matching ``outdated_keys`` and insert ``rows``, whose keys must be new or outdated.

        Only partitions containing an outdated key are rewritten; others are only appended to.
        """
        key_columns = self.layout.key
        rows = self.layout.conform(rows)
        partitions = self._partitioning.values_in(outdated_keys)
        retained_df = join_aggregate(
            self.read(partitions),
            broadcast_if_small(outdated_keys.select(*key_columns)),
            key_columns,
            "left_anti",
        )
        is_rewritten = self._partitioning.value().isin(partitions)
        self._stage("rows", retained_df.unionByName(rows.filter(is_rewritten)))
        self._stage("additions", rows.filter(~is_rewritten))
        self._commit(
            step,
            rewritten=partitions,
            extended=self._partitioning.values_in(self._staged("additions")),
        )

    def fold(self, step: str, rows: DataFrame, aggregate: Transformation) -> None:
        """Merge ``rows`` once per ``step``, using ``aggregate`` to reduce existing and new rows to one per key."""
        rows, applied_steps = self.layout.conform(rows), self.resume()
        if not applied_steps:
            self.replace(aggregate(rows), step)
        elif step not in applied_steps:
            # The rows are used twice: to find the affected partitions, and in the merge itself.
            rows = materialize(rows)
            self.rewrite(
                step,
                self._partitioning.values_in(rows),
                lambda existing_df: aggregate(existing_df.unionByName(rows)),
            )

    def upsert(self, step: str, rows: DataFrame, deduplicate: Transformation) -> None:
        """Upsert ``rows``, using ``deduplicate`` to keep one existing or new row per key. This must be idempotent.

        Affected partitions are written once, without staging. If an interrupted write loses one of them,
        the journal is reset so that all steps are reapplied.
        """
        self.resume()
        rows = self.layout.conform(rows)
        existing_partitions = self.partitions()
        partitions = (
            sorted(set(existing_partitions) & set(self._partitioning.values_in(rows)))
            if existing_partitions
            else []
        )
        self._staging.write_text("plan.json", json.dumps({"rewritten": partitions}))
        self._journal.record(Event.UPSERTING, step)
        self._overwrite(deduplicate(self.read(partitions).unionByName(rows)), [])
        self._journal.record(Event.APPLIED, step)

    def _stage(self, name: str, rows: DataFrame) -> None:
        writer = self.layout.conform(rows).write.options(**self._staging_options)
        writer.mode("overwrite").parquet(f"{self._staging.path}/{name}")

    def _staged(self, name: str) -> DataFrame:
        return self._spark.read.schema(self.layout.columns).parquet(
            f"{self._staging.path}/{name}"
        )

    def _plan(self) -> dict[str, list[str]]:
        return json.loads(self._staging.read_text("plan.json"))

    def _commit(self, step: str, **plan: list[str]) -> None:
        self._staging.write_text("plan.json", json.dumps(plan))
        self._journal.record(Event.STAGED, step)
        self._publish_staged(step)

    def _publish_staged(self, step: str, is_retry: bool = False) -> None:
        plan = self._plan()
        self._overwrite(self._staged("rows"), plan["rewritten"])
        if plan["extended"]:
            additions_df = self._staged("additions")
            pending_df = (
                additions_df.exceptAll(self.read(plan["extended"]))
                if is_retry
                else additions_df
            )
            self._writer(pending_df).mode("append").parquet(self.path)
        self._journal.record(Event.APPLIED, step)

    def _overwrite(
        self,
        rows: DataFrame,
        outdated_partitions: Collection[str],
        mode: str = "dynamic",
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate the remaining ``outdated_partitions``."""
        partition_column = self._partitioning.name
        folders = (
            self._folder.child(f"{partition_column}={value}")
            for value in self.partitions()
            if value in outdated_partitions
        )
        old_files = {folder: folder.any_data_file() for folder in folders}
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(self.path)
        # File names are unique per write, so a partition that still has its old file received no rows.
        for folder, old_file in old_files.items():
            if old_file and folder.has(old_file):
                self.read([]).write.mode("overwrite").parquet(folder.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        apply_partitioning = (
            self._partitioning.gather
            if self.layout.gather_rows
            else self._partitioning.label
        )
        writer = apply_partitioning(self.layout.conform(rows)).write.options(
            **self._file_options
        )
        return writer.partitionBy(self._partitioning.name)


class FlatTable(StoredTable):
    """An unpartitioned table, so every reader sees exactly the columns of the table spec, in order.

    Rows are written without a shuffle, so a file may contain rows from any logical partition.
    Every change overwrites the whole directory, so the journal is stored in a sibling directory.
    """

    has_partition_folders = False

    def __init__(self, spark: SparkSession, target: str, layout: TableSpec) -> None:
        super().__init__(spark, target, layout)
        sidecar_folder = Folder(spark, f"{target}/_{layout.name}")
        self._staging = sidecar_folder.child("staging")
        self._journal = Journal(sidecar_folder.child("journal"))

    def exists(self) -> bool:
        """Return whether the table's root directory contains data files."""
        return self._folder.any_data_file() is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        if not self.exists():
            return create_empty_df(self._spark, self.layout.schema)
        df = self._spark.read.schema(self.layout.columns).parquet(self.path)
        return (
            df
            if partitions is None
            else df.filter(self._partitioning.value().isin(list(partitions)))
        )

    def greatest(self, column: str) -> Any:
        return self.read().agg(F.max(column)).first()[0]

    def resume(self) -> list[str]:
        applied_steps = super().resume()
        return applied_steps if self.exists() else []

    def replace(self, rows: DataFrame, step: str = "full") -> None:
        """Overwrite the whole table with ``rows``. Existing rows are kept until all new ones are computed."""
        with (staged if self.exists() else nullcontext)(
            self.layout.conform(rows)
        ) as output_df:
            self._journal.record(Event.REBUILDING, step)
            self._writer(output_df).mode("overwrite").parquet(self.path)
            self._journal.record(Event.APPLIED, step)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], step: str = "partial"
    ) -> None:
        is_replaced = self._partitioning.value().isin(list(partitions))
        self.resume()
        self._replace_staged(
            self.read().filter(~is_replaced), rows.filter(is_replaced), step
        )

    def merge(self, step: str, rows: DataFrame, outdated_keys: DataFrame) -> None:
        key_columns = self.layout.key
        retained_df = join_aggregate(
            self.read(),
            broadcast_if_small(outdated_keys.select(*key_columns)),
            key_columns,
            "left_anti",
        )
        self._replace_staged(retained_df, rows, step)

    def _replace_staged(
        self, retained_df: DataFrame, additions_df: DataFrame, step: str
    ) -> None:
        self._stage("rows", retained_df.unionByName(self.layout.conform(additions_df)))
        self._commit(step, rewritten=[], extended=[])

    def _overwrite(
        self,
        rows: DataFrame,
        outdated_partitions: Collection[str],
        mode: str = "static",
    ) -> None:
        self._writer(rows).mode("overwrite").parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self.layout.conform(rows).write


def published_table(
    spark: SparkSession, target: str, layout: TableSpec, by_day: bool = False
) -> StoredTable:
    """Return the table in its existing storage layout. New tables are flat unless ``by_day`` is set for daily updates."""
    flat_table = FlatTable(spark, target, layout)
    partitioned_table = StoredTable(spark, target, layout)
    return (
        partitioned_table
        if partitioned_table.partitions() or by_day and not flat_table.exists()
        else flat_table
    )
