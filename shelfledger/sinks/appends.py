"""Append-only tables written in numbered batches."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfledger.functions.numbers import zero_if_null
from shelfledger.sinks.folders import Folder
from shelfledger.sinks.layouts import Partitioning

_BATCH, _KEY_RANGE = "batch", "key_range"
_KEY_RANGE_PATTERN = re.compile(r"(-?\d+)_(-?\d+)")
# Log2 of the minimum range width and of the approximate maximum number of ranges per batch.
_MIN_WIDTH_BITS, _RANGES_PER_BATCH_BITS = 16, 4


class AppendOnlyTable:
    """A Parquet table partitioned as ``[<partition>/]batch=<number>``. A replayed batch overwrites only its own rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partitioning: Partitioning | None = None,
    ) -> None:
        self._folder = Folder(spark, path)
        self._columns = columns
        self._partitioning = partitioning
        self._levels = ({partitioning.name: "string"} if partitioning else {}) | {
            _BATCH: "bigint"
        }

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``."""
        df = df.select(
            *StructType.fromDDL(self._columns).fieldNames(), lit(batch_id).alias(_BATCH)
        )
        if self._partitioning:
            df = self._gather(df)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._levels).parquet(self._folder.path)

    def read(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to ``partitions`` and to batch ids less than ``before``."""
        schema_ddl = ", ".join(
            [
                self._columns,
                *(f"{name} {data_type}" for name, data_type in self._levels.items()),
            ]
        )
        df = self._folder.read_partitions(
            schema_ddl, next(iter(self._levels)), [] if before == 0 else partitions
        )
        if before is not None:
            df = df.filter(col(_BATCH) < before)
        return df.drop(*self._levels)

    def partitions_with(
        self, key_ranges: Collection[tuple[int, int]]
    ) -> list[str] | None:
        """Return the partitions that may contain keys in these inclusive ranges, or None if pruning is unsupported."""
        return None

    def _gather(self, df: DataFrame) -> DataFrame:
        return self._partitioning.gather(df)


class KeyRangeTable(AppendOnlyTable):
    """An append-only table range-partitioned on an integer ``key``, as ``key_range=<min>_<max>``.

    Batches with a large key span use wider ranges, to avoid one partition per key when keys are sparse.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, key: str) -> None:
        super().__init__(spark, path, columns, _by_key_range(key, _MIN_WIDTH_BITS))
        self._key = key
        if self._folder.partitions(_BATCH):
            raise ValueError(
                f"{path} holds batches that are not partitioned by key range; build the target anew"
            )

    def partitions_with(self, key_ranges: Collection[tuple[int, int]]) -> list[str]:
        """Return the partitions that overlap any of these inclusive ranges. The null-key partition never matches."""
        matches = filter(
            None, map(_KEY_RANGE_PATTERN.fullmatch, self._folder.partitions(_KEY_RANGE))
        )
        return [
            match[0]
            for match in matches
            if any(
                low <= int(match[2]) and int(match[1]) <= high
                for low, high in key_ranges
            )
        ]

    def _gather(self, df: DataFrame) -> DataFrame:
        min_key, max_key = df.agg(
            zero_if_null(F.min(self._key)), zero_if_null(F.max(self._key))
        ).first()
        width_bits = max(
            _MIN_WIDTH_BITS, (max_key - min_key).bit_length() - _RANGES_PER_BATCH_BITS
        )
        return _by_key_range(self._key, width_bits).gather(df)


def _by_key_range(key: str, width_bits: int) -> Partitioning:
    mask = (1 << width_bits) - 1
    return Partitioning(
        _KEY_RANGE,
        f"cast({key} & {~mask}L as string) || '_' || cast({key} | {mask}L as string)",
    )
