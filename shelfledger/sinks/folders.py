"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfledger.operators.rows import create_empty_df


class Folder:
    """A directory that may not exist yet. This class never deletes or moves files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``."""
        return Folder(self._spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._hadoop_path(self._location, name))

    def any_data_file(self) -> str | None:
        """Return the name of any Parquet file in this directory, or None if there are none."""
        if not self._files.exists(self._location):
            return None
        entries = self._files.listStatusIterator(self._location)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if name.endswith(".parquet"):
                return name
        return None

    def names(self) -> list[str]:
        """List the names of the immediate files and subdirectories in sorted order."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def partitions(self, partition_column: str) -> list[str]:
        """List the values of the immediate ``<partition_column>=<value>`` subdirectories in sorted order."""
        prefix = f"{partition_column}="
        return [
            entry.removeprefix(prefix)
            for entry in self.names()
            if entry.startswith(prefix)
        ]

    def read_partitions(
        self,
        schema_ddl: str,
        partition_column: str,
        values: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the ``<partition_column>=<value>`` Parquet partitions, optionally restricted to ``values``.

        Pruned partitions are skipped without listing their files.
        """
        selected_values = [
            value
            for value in self.partitions(partition_column)
            if values is None or value in values
        ]
        if not selected_values:
            return create_empty_df(self._spark, StructType.fromDDL(schema_ddl))
        paths = (
            [self.path]
            if values is None
            else [
                f"{self.path}/{partition_column}={value}" for value in selected_values
            ]
        )
        return (
            self._spark.read.schema(schema_ddl)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file."""
        stream = self._files.create(self._hadoop_path(self._location, name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
