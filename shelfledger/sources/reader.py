"""Batch and streaming readers for the source tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfledger.session import run_concurrently
from shelfledger.sources.schemas import SOURCE_SCHEMAS, SchemaMismatchError

_CATALOG_PREFIX = "catalog:"


def _source_property(name: str) -> property:
    return property(
        lambda sources: sources.table(name), doc=f"The source table {name}."
    )


class Sources:
    """Reader for the source tables in a folder, each a Parquet file or directory named ``<table>.parquet``.

    Pass ``catalog:<database>`` instead of a folder to read from the session catalog, which lets Spark
    use the tables' partitioning and bucketing. Tables are loaded lazily, with their declared columns.
    Any table can be overridden with a DataFrame.
    """

    inventory_levels = _source_property("inventory_levels")
    product_variants = _source_property("product_variants")
    products = _source_property("products")
    locations = _source_property("locations")
    calendar_dates = _source_property("calendar_dates")
    product_loads = _source_property("product_loads")
    shop_orders = _source_property("shop_orders")
    order_line_items = _source_property("order_line_items")
    refund_line_items = _source_property("refund_line_items")
    discount_allocations = _source_property("discount_allocations")
    shop_suppliers = _source_property("shop_suppliers")
    purchase_orders = _source_property("purchase_orders")
    goods_receipts = _source_property("goods_receipts")

    def __init__(self, spark: SparkSession, folder: str, **tables: DataFrame) -> None:
        unknown_tables = tables.keys() - SOURCE_SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"not source tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._database = (
            folder.removeprefix(_CATALOG_PREFIX)
            if folder.startswith(_CATALOG_PREFIX)
            else None
        )
        self._tables = tables

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden."""
        return Sources(self.spark, self.folder, **(self._tables | tables))

    def table(self, name: str) -> DataFrame:
        """Return the named table, loading it on first access."""
        if name not in self._tables:
            self._tables[name] = self._open(self.spark.read, name, self.path(name))
        return self._tables[name]

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read the named table as a file stream."""
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return self._open(
            self.spark.readStream.options(**options),
            name,
            f"{self.folder}/{{{name}.parquet}}",
        )

    def check(self, names: Iterable[str]) -> None:
        """Validate the stored schemas, raising ``SchemaMismatchError`` with every missing or mistyped column.

        Reading with a declared schema would otherwise silently fill a missing column with nulls.
        """
        names, errors = list(dict.fromkeys(names)), []
        tables = run_concurrently(
            self.spark, *(partial(self._as_stored, name) for name in names)
        )
        for name, table in zip(names, tables, strict=True):
            stored_types = dict(table.dtypes)
            for field in StructType.fromDDL(SOURCE_SCHEMAS[name]):
                expected = field.dataType.simpleString()
                actual = stored_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def path(self, name: str) -> str:
        """Return the Parquet path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _open(
        self, reader: DataFrameReader | DataStreamReader, name: str, path: str
    ) -> DataFrame:
        if self._database:
            return reader.table(f"{self._database}.{name}").select(
                *StructType.fromDDL(SOURCE_SCHEMAS[name]).names
            )
        return reader.schema(SOURCE_SCHEMAS[name]).parquet(path)

    def _as_stored(self, name: str) -> DataFrame:
        if self._database:
            return self.spark.table(f"{self._database}.{name}")
        return self.spark.read.option("mergeSchema", True).parquet(self.path(name))
