"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfledger.sources.schemas import SOURCE_SCHEMAS


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``source_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, counting duplicates and ignoring row order. Floats use a rounding tolerance."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    assert actual.select(exact_columns).equals(
        expected.select(exact_columns)
    ), _format_row_diff(actual, expected, exact_columns)
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def _format_row_diff(actual: pa.Table, expected: pa.Table, columns: list[str]) -> str:
    with duckdb.connect() as conn:
        conn.register("found", actual.select(columns))
        conn.register("expected", expected.select(columns))
        extra, missing = (
            conn.sql(
                f"FROM {left} EXCEPT ALL FROM {right} ORDER BY ALL LIMIT 5"
            ).fetchall()
            for left, right in (("found", "expected"), ("expected", "found"))
        )
    return f"{actual.num_rows} rows for {expected.num_rows} of {columns}; extra: {extra}; missing: {missing}"
