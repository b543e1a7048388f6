"""Tests for cross-batch deduplication and joins, with state partitioned by ID range."""

import pytest
from pyspark.sql.functions import explode, lit

from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.streaming.matching import (
    deduplicate_across_batches,
    join_across_batches,
)
from tests.support.records import values
from tests.support.stops import list_data_files, stopping


def deduplicate_batch(spark, state_dir, batch_id, *ids):
    batch_df = spark.range(1).select(
        explode(lit(list(ids)).cast("array<bigint>")).alias("id")
    )
    return deduplicate_across_batches(str(state_dir), batch_id, batch_df, "id")


def test_deduplicates_across_failure_and_empty_batches(spark, tmp_path):
    for batch_id, ids in enumerate([[0], [1], [], [None], [4]]):
        deduplicate_batch(spark, tmp_path, batch_id, *ids)
    with stopping(AppendOnlyTable, "append"):
        deduplicate_batch(spark, tmp_path, 5, 5)
    assert values(deduplicate_batch(spark, tmp_path, 5, 5)) == [(5,)]
    assert values(spark.read.parquet(str(tmp_path)).dropna(), "id") == [
        (0,),
        (1,),
        (4,),
        (5,),
    ]
    assert values(deduplicate_batch(spark, tmp_path, 6, *range(7))) == [
        (2,),
        (3,),
        (6,),
    ]


def test_prunes_state_partitions_by_id_range(spark, tmp_path):
    for batch_id in range(4):
        deduplicate_batch(spark, tmp_path, batch_id, batch_id * 10**6)
    deduplicated_df = deduplicate_batch(spark, tmp_path, 4, 10**6, 9 * 10**6)
    assert values(deduplicated_df) == [(9 * 10**6,)]
    assert {path.split("/")[-2] for path in deduplicated_df.inputFiles()} - {
        "batch=4"
    } == {"batch=1"}


def test_sparse_ids_share_partitions_and_are_deduplicated(spark, tmp_path):
    ids = [*range(-(2**63), 2**63, 2**58), -1, 2**63 - 1]
    deduplicate_batch(spark, tmp_path, 0, *ids)
    assert len({path.parent for path in list_data_files(tmp_path)}) == 16
    assert values(deduplicate_batch(spark, tmp_path, 1, -1, 7)) == [(7,)]
    assert values(deduplicate_batch(spark, tmp_path, 2, *ids, 7, 8)) == [(8,)]


def test_rejects_state_without_range_partitions(spark, tmp_path):
    AppendOnlyTable(spark, str(tmp_path), "id bigint").append(0, spark.range(1))
    with pytest.raises(ValueError, match="build the target anew"):
        deduplicate_batch(spark, tmp_path, 1, 0)


def test_joins_child_to_parent_once_regardless_of_arrival_order(spark, tmp_path):
    def join_batch(batch_id):
        child_df = spark.range(batch_id, batch_id + 1).withColumn(
            "child", lit(batch_id)
        )
        parent_df = spark.range(4 - batch_id, 5 - batch_id).withColumn(
            "parent", lit(batch_id)
        )
        return values(
            join_across_batches(str(tmp_path), batch_id, child_df, parent_df, "id"),
            "child",
            "parent",
        )

    assert list(map(join_batch, range(5))) == [
        [],
        [],
        [(2, 2)],
        [(1, 3), (3, 1)],
        [(0, 4), (4, 0)],
    ]
