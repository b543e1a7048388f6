"""Streaming job runner: output and state directories, trigger configuration and micro-batch dispatch."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfledger.scratch import cached, resolve_output_dir
from shelfledger.sinks.layouts import TableSpec
from shelfledger.sinks.tables import StoredTable

# By default a file stream skips files that were last modified a week before the newest one.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size. By default a job processes all available data and stops."""

    # Processing-time trigger interval, such as "30 minutes". If set, the job keeps running.
    every: str | None = None
    files_per_batch: int | None = None

    @property
    def read_options(self) -> dict[str, str]:
        """Reader options for a file stream source."""
        rate_limit = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return _MAX_FILE_AGE_OPTIONS | rate_limit


CATCH_UP = TriggerConfig()


class StreamJob:
    """A streaming job that writes tables to ``target``, and its checkpoint and state to ``_streams/<name>``."""

    def __init__(
        self, spark: SparkSession, target: str | None, name: str, pace: TriggerConfig
    ) -> None:
        self.spark = spark
        self.target = resolve_output_dir(spark, target)
        self.memory = f"{self.target}/_streams/{name}"
        self._pace = pace

    def result_table(self, spec: TableSpec) -> StoredTable:
        """Return an output table for downstream consumers."""
        return StoredTable(self.spark, self.target, spec)

    def memory_table(self, spec: TableSpec) -> StoredTable:
        """Return an internal table that persists state across batches."""
        return StoredTable(self.spark, self.memory, spec)

    def run(self, apply: Callable[..., None], *streams: DataFrame) -> None:
        """Call ``apply(batch_id, *batch_dfs)`` for each micro-batch, with one DataFrame per stream.

        After a restart, an uncommitted batch is replayed with the same id and the same rows.
        """
        if len(streams) == 1:
            writer = streams[0].writeStream.foreachBatch(
                lambda rows, batch: apply(batch, rows)
            )
        else:
            writer = _multiplex_streams(streams).writeStream.foreachBatch(
                partial(_apply_demultiplexed, apply)
            )
        trigger = (
            {"processingTime": self._pace.every}
            if self._pace.every
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.memory}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _multiplex_streams(streams: tuple[DataFrame, ...]) -> DataFrame:
    """Union the streams so that they share a checkpoint, wrapping each in its own struct column."""
    wrapped_streams = (
        stream.select(struct("*").alias(f"side_{index}"))
        for index, stream in enumerate(streams)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_streams
    )


def _apply_demultiplexed(
    apply: Callable[..., None], rows: DataFrame, batch: int
) -> None:
    with cached(rows):
        apply(
            batch,
            *(
                rows.filter(col(stream_col).isNotNull()).select(f"{stream_col}.*")
                for stream_col in rows.columns
            ),
        )
