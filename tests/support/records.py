"""Source record factories with defaults, so tests only specify the relevant fields. All names are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.sources.schemas import SOURCE_SCHEMAS

Record = dict[str, Any]

SHOP, OTHER_SHOP = 7100000001, 7100000002
# In hand-built tables, a variant's inventory item ID equals its variant ID.
TEA, MILK = 10, 20
DEFAULT_ARRIVAL_TIME = datetime(2020, 9, 1)


@cache
def arrow_schema(table: str) -> pa.Schema:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE declared ({SOURCE_SCHEMAS[table].replace('timestamp_ntz', 'timestamp')})"
        )
        return conn.table("declared").to_arrow_table().schema


def append_source_file(
    source_dir: Path | str, table: str, records: list[Record]
) -> None:
    """Atomically add a Parquet file to a source table, so a running stream never reads a partial file."""
    table_dir = Path(source_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema(table)), table_dir / "_incoming"
    )
    (table_dir / "_incoming").rename(table_dir / f"part-{part_number}.parquet")


def write_sources(source_dir: Path, **tables: list[Record]) -> str:
    """Write all source tables. Omitted tables are empty, except for the default calendar, locations, products and variants."""
    defaults = {
        "locations": [
            {"id": SHOP, "name": "MIA-001"},
            {"id": OTHER_SHOP, "name": "KRV-002"},
        ],
        "product_variants": [variant(TEA), variant(MILK)],
        "products": [{"id": 1, "product_type": "Drinks", "title": "Breakfast"}],
        "calendar_dates": calendar(date(2020, 9, 1), date(2020, 12, 18)),
    }
    for name in SOURCE_SCHEMAS:
        append_source_file(source_dir, name, (defaults | tables).get(name, []))
    return str(source_dir)


def calendar(start_date: date, end_date: date) -> list[Record]:
    return [
        {"date": start_date + timedelta(days=offset)}
        for offset in range((end_date - start_date).days + 1)
    ]


def variant(variant_id: int) -> Record:
    return {"id": variant_id, "inventory_item_id": variant_id, "_sdc_source_key_id": 1}


def update(
    updated_at: str | None,
    available: int | None,
    item: int = TEA,
    at: int = SHOP,
    **overrides: Any,
) -> Record:
    base_fields = {
        "inventory_item_id": item,
        "location_id": at,
        "_sdc_batched_at": DEFAULT_ARRIVAL_TIME,
    }
    return base_fields | {"updated_at": updated_at, "available": available} | overrides


def make_order(
    order_id: int,
    created_at: str | None,
    at: int | None = SHOP,
    name=(None, None),
    **overrides: Any,
) -> Record:
    customer_fields = {"customer__first_name": name[0], "customer__last_name": name[1]}
    return (
        {
            "id": order_id,
            "created_at": created_at,
            "location_id": at,
            "_sdc_batched_at": DEFAULT_ARRIVAL_TIME,
        }
        | customer_fields
        | overrides
    )


def make_order_line(
    line_id: int,
    order_id: int,
    quantity: int | None = 1,
    variant_id=TEA,
    price="2.50",
    **overrides: Any,
) -> Record:
    base_fields = {
        "id": line_id,
        "_sdc_source_key_id": order_id,
        "_sdc_level_0_id": line_id,
        "_sdc_batched_at": DEFAULT_ARRIVAL_TIME,
    }
    return (
        base_fields
        | {
            "variant_id": variant_id,
            "quantity": quantity,
            "price_set__shop_money__amount": price,
        }
        | overrides
    )


def make_refund(
    refund_id: int, line_id: int, quantity: int | None = 1, **overrides: Any
) -> Record:
    refund_fields = {"quantity": quantity, "subtotal": Decimal("2.50")}
    return (
        {
            "id": refund_id,
            "line_item_id": line_id,
            "_sdc_batched_at": DEFAULT_ARRIVAL_TIME,
        }
        | refund_fields
        | overrides
    )


def make_listing(
    loaded_at: str, variant_id: int | None = TEA, **overrides: Any
) -> Record:
    return {
        "load_date": datetime.fromisoformat(loaded_at),
        "variant_id": variant_id,
        "product_name": "Tea",
    } | overrides


def make_purchase_order(
    order_id: int,
    ordered_at: datetime | None,
    quantity: int | None = 10,
    **overrides: Any,
) -> Record:
    defaults = {
        "supplier_id": 1,
        "location_id": SHOP,
        "variant_id": TEA,
        "_sdc_batched_at": DEFAULT_ARRIVAL_TIME,
    }
    return (
        {"id": order_id, "ordered_at": ordered_at, "quantity": quantity}
        | defaults
        | overrides
    )


def make_goods_receipt(
    receipt_id: int, order_id: int, received_at: datetime | None, quantity: int | None
) -> Record:
    receipt_fields = {
        "quantity": quantity,
        "received_at": received_at,
        "_sdc_batched_at": DEFAULT_ARRIVAL_TIME,
    }
    return {"id": receipt_id, "purchase_order_id": order_id} | receipt_fields


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, casting dates and NTZ timestamps to strings."""
    selected_df = df.select(*columns) if columns else df
    cast_columns = [
        col(name).cast("string" if dtype in ("date", "timestamp_ntz") else dtype)
        for name, dtype in selected_df.dtypes
    ]
    rows = map(tuple, selected_df.select(*cast_columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
