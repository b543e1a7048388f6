"""Test that selecting each day's latest updates limits shuffles and gives the same results for hot and rare keys."""

import pytest
from pyspark.sql.functions import col, count_if, expr, when

from shelfledger.definitions import load_definition
from shelfledger.operators import tasks
from shelfledger.plans.stock import updates
from shelfledger.rules import DEFAULT_RULES
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources
from tests.support.records import MILK, TEA, update, values, variant, write_sources
from tests.support.settings import session_settings
from tests.support.sql import assert_same_rows, run_sql


def test_only_hot_key_updates_are_materialized_and_joined_by_day(
    spark, tmp_path, monkeypatch, capsys
):
    rare_item_ids = range(100, 100 + 100 * spark.sparkContext.defaultParallelism)
    levels = [
        update("2020-10-01T12:00:00-04:00", 1, item=item_id)
        for item_id in rare_item_ids
    ]
    levels += [
        update("2020-10-01T12:00:00-04:00", quantity) for quantity in rare_item_ids
    ]
    source_dir = write_sources(
        tmp_path,
        inventory_levels=levels,
        product_variants=[*map(variant, [TEA, *rare_item_ids])],
    )
    materialized_dfs = []
    monkeypatch.setattr(
        updates,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        intervals_df = updates.build_closing_intervals(
            Sources(spark, source_dir), DEFAULT_RULES
        )
        intervals_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange hashpartitioning(inventory_item_id")
        <= 2
    )
    assert intervals_df.count() == len(levels)
    is_tea = col("variant_id") == TEA
    hot_row_count, rare_row_count = (
        materialized_dfs[0].agg(count_if(is_tea), count_if(~is_tea)).first()
    )
    assert hot_row_count == len(rare_item_ids)
    assert rare_row_count < len(rare_item_ids) / 10


@pytest.mark.parametrize("frequent", ["true", "false", "inventory_item_id % 2 = 0"])
def test_nulls_ties_and_duplicates_match_sql_regardless_of_hot_keys(
    spark, awkward_dir, monkeypatch, frequent
):
    monkeypatch.setattr(updates, "is_frequent", lambda *_: expr(frequent))
    expected = run_sql(load_definition("inventory_last_per_day"), awkward_dir)
    assert_same_rows(updates.inventory_last_per_day(spark, awkward_dir), expected)


def test_variant_with_hot_and_rare_item_keys_has_single_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        updates, "is_frequent", lambda *_: col("inventory_item_id") == TEA
    )
    source_dir = write_sources(
        tmp_path,
        product_variants=[variant(TEA), variant(TEA) | {"inventory_item_id": MILK}],
        inventory_levels=[
            update("2020-10-01T12:00:00+00:00", 1, item=MILK),
            update("2020-10-02T08:00:00+00:00", 2),
            update("2020-10-02T09:00:00+00:00", 3),
            update("2020-10-02T10:00:00+00:00", 4, item=MILK),
        ],
    )
    intervals = values(
        updates.inventory_last_per_day(spark, source_dir),
        "inventory_quantity",
        "end_timestamp",
    )
    assert intervals == [(1, "2020-10-02 08:00:00"), (4, "2020-12-21 03:00:00")]


@pytest.mark.parametrize("row_count", [0, 1_000])
def test_is_frequent_classifies_every_row_including_null_keys(spark, row_count):
    df = spark.range(row_count).select(when(col("id") % 5 > 0, col("id")).alias("id"))
    is_hot_key = tasks.is_frequent(df, "id", 8)
    assert df.filter(is_hot_key & col("id").isNull()).count() == row_count // 5
    assert df.filter(is_hot_key).count() + df.filter(~is_hot_key).count() == row_count
