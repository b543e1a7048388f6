"""Test that publishing avoids unnecessary shuffles and checkpoints of wide rows."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from shelfledger.plans.publishing.product_inventory import build_product_inventory
from shelfledger.rules import DEFAULT_RULES
from shelfledger.scratch import get_shared_dir
from shelfledger.sinks.layouts import TableSpec, by_day
from shelfledger.sinks.tables import FlatTable
from shelfledger.sources.reader import Sources

_UNITS = TableSpec("units", "units bigint, date date", by_day("date"))


def _units(spark, row_count):
    return spark.range(0, row_count, 1, 3).selectExpr(
        "id as units", "date'2020-01-01' as date"
    )


def _list_scratch_files(spark):
    return set(Path(urlparse(get_shared_dir(spark)).path).glob("*/part-*"))


def _get_operators_after(operator, df, capsys):
    df.explain()
    downstream_plan, matched_operator, _ = capsys.readouterr().out.partition(operator)
    assert matched_operator
    return downstream_plan


def test_flat_table_write_preserves_input_partitioning(spark, tmp_path):
    table = FlatTable(spark, str(tmp_path), _UNITS)
    table.replace(_units(spark, 30))
    assert (table.read().count(), len(table.read().inputFiles())) == (30, 3)


def test_catalog_stock_join_and_date_partitioning_share_one_shuffle(
    spark, awkward_dir, capsys
):
    inventory_df = build_product_inventory(Sources(spark, awkward_dir), DEFAULT_RULES)
    inventory_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:variant_id#\d+L, )?(?:date|day)#", plan
            )
        )
        == 1
    )
