"""Tests for shard assignment using balanced label propagation."""

import random
from collections import defaultdict

from pyspark.sql.functions import col, floor, lit, when

from shelfledger.llm.batches import create_broadcast_df
from shelfledger.llm.sharding import assign_balanced_shards, build_group_edges

_LINKS_SCHEMA = "a long, b long, weight double"


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the total size of each shard."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size or 0 for row in shard_rows)
        for shard_rows in rows_by_shard.values()
    ]


def test_colocates_small_groups_and_splits_oversized_group(spark):
    doc_id = col("id")
    group = (
        when(doc_id < 1000, -1).when(doc_id < 1600, floor(doc_id / 3)).otherwise(doc_id)
    )
    docs_df = spark.range(3000).select(
        doc_id.alias("doc_id"), (doc_id % 7 + 10).alias("size"), group.alias("group")
    )
    rows = assign_balanced_shards(
        docs_df, build_group_edges(docs_df, "group"), 8
    ).collect()
    shard_sizes = get_shard_sizes(rows)
    assert sorted(row.doc_id for row in rows) == list(range(3000))
    assert (
        0.99 * sum(shard_sizes) / 8
        <= min(shard_sizes)
        <= max(shard_sizes)
        <= 1.01 * sum(shard_sizes) / 8
    )
    assert (
        len({(row.group, row.shard) for row in rows if row.group >= 0})
        == len({row.group for row in rows}) - 1
    )


def test_label_propagation_keeps_edge_cut_low_when_all_documents_have_edges(spark):
    rng = random.Random(0)
    edges = [
        (doc_id, doc_id // 8 * 8 + rng.randrange(8), 1.0)
        for doc_id in range(800)
        for _ in range(3)
    ]
    docs_df = spark.range(800).select(col("id").alias("doc_id"), lit(1).alias("size"))
    rows = assign_balanced_shards(
        docs_df,
        create_broadcast_df(spark, edges, _LINKS_SCHEMA),
        4,
        slack=0.05,
        max_iterations=6,
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert max(get_shard_sizes(rows)) <= 210
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst, _ in edges
    ) < 0.15 * len(edges)


def test_handles_duplicates_nulls_invalid_edges_and_empty_input(spark):
    rows = [
        (1, 5, "x", "y"),
        (1, 5, "x", "y"),
        (2, None, "x", "y"),
        (None, 3, "x", "y"),
    ]
    docs_df = create_broadcast_df(
        spark, rows, "doc_id long, size long, shard string, node string"
    )
    edges_df = create_broadcast_df(
        spark, [(1, 1, 1.0), (1, 99, 1.0), (None, 2, 1.0), (1, 2, None)], _LINKS_SCHEMA
    )
    assignments = assign_balanced_shards(docs_df, edges_df, 2).collect()
    assert sorted((row.doc_id, row.node) for row in assignments) == [
        (1, "y"),
        (1, "y"),
        (2, "y"),
    ]
    assert sum(get_shard_sizes(assignments)) == 10
    assert assign_balanced_shards(docs_df.limit(0), edges_df, 2).collect() == []
