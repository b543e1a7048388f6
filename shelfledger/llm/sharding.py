"""Assign documents to balanced shards, co-locating linked documents via balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Linked
documents start in random shards. Each iteration uses joins to find the shard holding most of each document's
neighbours, then accepts moves subject to shard capacity. Adjacent documents never move in the same iteration,
so every move reduces the edge-cut weight. Unlinked documents are assigned last to balance the shard sizes.

The driver collects only the sizes of hash buckets and move groups. The amount collected scales with the
number of shards (up to about a hundred are supported), not with the number of documents.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.numbers import total
from shelfledger.llm.batches import create_broadcast_df
from shelfledger.operators.graphs import symmetrize_edges
from shelfledger.operators.joins import join_aggregate
from shelfledger.scratch import materialize

_BUCKETS_PER_SHARD = 256
_MOVE_GROUPS_PER_ROUTE = 32
_GAIN_CLASSES = 8
_UNLINKED = -1


class _MoveGroup(NamedTuple):
    """Moves with the same source shard, target shard and gain class, accepted or rejected as a unit."""

    gain_class: int
    lot: int
    shard: int
    target: int
    size: int


def assign_balanced_shards(
    docs_df: DataFrame,
    links_df: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) to ``docs_df``, which needs ``doc_id`` and ``size``.

    ``links_df`` has endpoint ids ``a`` and ``b`` and a positive ``weight``; self-loops and links with nulls or
    unknown endpoints are ignored. No move grows a shard beyond ``1 + slack`` times the mean size, so larger
    groups are split. Slots are contiguous and zero-based. Null sizes count as 0, duplicate rows each get a slot,
    ties go to the higher-numbered shard, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    valid_docs_df = docs_df.drop("shard", "slot").filter(col("doc_id").isNotNull())
    size = coalesce("size", lit(0)).cast("long")
    nodes_df = materialize(
        valid_docs_df.select(
            col("doc_id").alias("node"), size.alias("size"), struct("*").alias("row")
        )
    )
    valid_links_df = links_df.select("a", "b", "weight").filter(
        (col("a") != col("b")) & (col("weight") > 0)
    )
    edges_df = materialize(symmetrize_edges(valid_links_df))
    capacity = nodes_df.agg(total("size")).first()[0] / num_shards * (1 + slack)
    assignments_df = _propagate_labels(
        _assign_initial_shards(nodes_df, edges_df, num_shards),
        edges_df,
        capacity,
        max_iterations,
    )
    return _balance_and_assign_slots(nodes_df, assignments_df, num_shards)


def build_group_edges(docs_df: DataFrame, group_key: str) -> DataFrame:
    """Build edges from each group's smallest ``doc_id`` to its other members. Weights sum to 1 per group."""
    groups_df = docs_df.groupBy(group_key).agg(
        F.min("doc_id").alias("a"), (F.count("*") - 1).alias("others")
    )
    members_df = join_aggregate(
        docs_df.select(group_key, col("doc_id").alias("b")),
        groups_df.filter(col("others") > 0),
        [group_key],
    )
    return members_df.filter(col("a") != col("b")).select(
        "a", "b", (1 / col("others")).alias("weight")
    )


def _assign_initial_shards(
    nodes_df: DataFrame, edges_df: DataFrame, num_shards: int
) -> DataFrame:
    """Distribute linked documents evenly across shards by hash bucket, ignoring the graph structure."""
    linked_df = (
        nodes_df.join(edges_df.select("node").distinct(), "node")
        .groupBy("node")
        .agg(F.sum("size").alias("size"))
    )
    linked_df = materialize(
        linked_df.withColumn(
            "bucket", _skewed_hash_bucket(num_shards * _BUCKETS_PER_SHARD)
        )
    )
    shard_by_bucket = _assign_buckets_greedily(
        dict(linked_df.groupBy("bucket").sum("size").collect()), [0] * num_shards
    )
    lookup_df = create_broadcast_df(
        nodes_df.sparkSession, shard_by_bucket.items(), "bucket long, shard int"
    )
    return materialize(linked_df.join(lookup_df, "bucket").drop("bucket"))


def _propagate_labels(
    assignments_df: DataFrame, edges_df: DataFrame, capacity: float, max_iterations: int
) -> DataFrame:
    """Reassign documents until no move is accepted under either priority order, up to ``max_iterations``."""
    shard_sizes = Counter(dict(assignments_df.groupBy("shard").sum("size").collect()))
    group_keys = list(_MoveGroup._fields[:-1])
    stalled_iterations = 0
    for iteration in range(max_iterations):
        proposals_df = materialize(_propose_moves(assignments_df, edges_df, iteration))
        if proposals_df.isEmpty():
            break
        candidates_df = materialize(_resolve_move_conflicts(proposals_df, edges_df))
        accepted_groups = _accept_moves_within_capacity(
            [
                _MoveGroup(*row)
                for row in candidates_df.groupBy(*group_keys).sum("size").collect()
            ],
            shard_sizes,
            capacity,
        )
        stalled_iterations = 0 if accepted_groups else stalled_iterations + 1
        if stalled_iterations == 2:
            break
        schema = "gain_class long, lot long, shard int, target int, granted long"
        moves_df = candidates_df.join(
            create_broadcast_df(assignments_df.sparkSession, accepted_groups, schema),
            group_keys,
        ).select("node", "target")
        shard = coalesce("target", "shard").alias("shard")
        assignments_df = materialize(
            assignments_df.join(moves_df, "node", "left").select("node", "size", shard)
        )
    return assignments_df


def _propose_moves(
    assignments_df: DataFrame, edges_df: DataFrame, iteration: int
) -> DataFrame:
    """Propose a ``target`` shard for each document with more edge weight to another shard than to its own."""
    neighbours_df = assignments_df.select(
        col("node").alias("partner"), col("shard").alias("target")
    )
    shard_weights_df = (
        edges_df.join(neighbours_df, "partner")
        .groupBy("node", "target")
        .agg(F.sum("weight").cast("float").alias("pull"), F.count("*").alias("links"))
    )
    grouped_by_node = shard_weights_df.join(assignments_df, "node").groupBy(
        "node", "size", "shard"
    )
    best_targets_df = grouped_by_node.agg(
        F.max(struct("pull", "target"))["target"].alias("target"),
        (F.max("pull") - total(when(col("target") == col("shard"), col("pull")))).alias(
            "gain"
        ),
        F.sum("links").alias("degree"),
    )
    node_hash = xxhash64("node", lit(iteration))
    # Alternate priority between low- and high-degree nodes so a rejected move cannot block its neighbours forever.
    priority = struct(
        (col("degree") * (-1) ** iteration).alias("degree"), node_hash.alias("luck")
    )
    gain_class = greatest(
        least(floor(log2("gain")), lit(_GAIN_CLASSES)), lit(-_GAIN_CLASSES)
    )
    return best_targets_df.filter(col("gain") > 0).withColumns(
        {
            "turn": priority,
            "gain_class": gain_class,
            "lot": pmod(node_hash, lit(_MOVE_GROUPS_PER_ROUTE)),
        }
    )


def _resolve_move_conflicts(proposals_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Keep proposals that have higher priority (lower ``turn``) than every neighbour's proposal."""
    conflicts_df = edges_df.join(
        proposals_df.select(col("node").alias("partner"), "turn"), "partner"
    )
    neighbour_priority_df = conflicts_df.groupBy("node").agg(
        F.min("turn").alias("rival")
    )
    return proposals_df.join(neighbour_priority_df, "node", "left").filter(
        col("rival").isNull() | (col("turn") < col("rival"))
    )


def _accept_moves_within_capacity(
    move_groups: Sequence[_MoveGroup], shard_sizes: Counter, capacity: float
) -> list[_MoveGroup]:
    """Return the move groups that fit within capacity, updating ``shard_sizes`` in place.

    All groups are tentatively accepted so that full shards can swap documents. The lowest-gain incoming groups
    are then rolled back until no shard exceeds the larger of ``capacity`` and its original size.
    """
    limits = {
        group.target: max(capacity, shard_sizes[group.target]) for group in move_groups
    }
    incoming: dict[int, list[_MoveGroup]] = {shard: [] for shard in sorted(limits)}
    for group in sorted(move_groups, reverse=True):
        incoming[group.target].append(group)
        shard_sizes.update({group.target: group.size, group.shard: -group.size})
    while overloaded_shards := [
        shard for shard in incoming if shard_sizes[shard] > limits[shard]
    ]:
        rejected = incoming[overloaded_shards[0]].pop()
        shard_sizes.update(
            {rejected.target: -rejected.size, rejected.shard: rejected.size}
        )
    return [group for accepted_groups in incoming.values() for group in accepted_groups]


def _balance_and_assign_slots(
    nodes_df: DataFrame, assignments_df: DataFrame, num_shards: int
) -> DataFrame:
    """Distribute unlinked documents and assign slots, numbering rows per hash bucket so no task sorts a whole shard."""
    labelled_df = nodes_df.join(
        assignments_df.select("node", col("shard").alias("home")), "node", "left"
    ).fillna({"home": _UNLINKED})
    num_buckets = (
        when(col("home") == _UNLINKED, num_shards).otherwise(1) * _BUCKETS_PER_SHARD
    )
    bucket_window = Window.partitionBy("home", "bucket").orderBy("node")
    numbered_df = materialize(
        labelled_df.withColumn("bucket", _skewed_hash_bucket(num_buckets)).withColumn(
            "place", row_number().over(bucket_window)
        )
    )
    bucket_stats = sorted(
        numbered_df.groupBy("home", "bucket").agg(F.sum("size"), F.count("*")).collect()
    )

    shard_sizes = [
        sum(size for label, _, size, _ in bucket_stats if label == shard)
        for shard in range(num_shards)
    ]
    unlinked_assignments = _assign_buckets_greedily(
        {bucket: size for label, bucket, size, _ in bucket_stats if label == _UNLINKED},
        shard_sizes,
    )
    next_slot, bucket_offsets = [0] * num_shards, []
    for label, bucket, _, count in bucket_stats:
        shard = unlinked_assignments[bucket] if label == _UNLINKED else label
        bucket_offsets.append((label, bucket, shard, next_slot[shard]))
        next_slot[shard] += count
    lookup_df = create_broadcast_df(
        nodes_df.sparkSession,
        bucket_offsets,
        "home int, bucket long, shard int, first_slot long",
    )
    slot = col("first_slot") + col("place") - 1
    return numbered_df.join(lookup_df, ["home", "bucket"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def _skewed_hash_bucket(num_buckets: Column | int) -> Column:
    """Return the larger of two hash bucket ids. The skew is deliberate: small buckets allow fine-grained balancing."""
    return greatest(
        *(
            pmod(xxhash64("node", lit(seed)), lit(num_buckets))
            for seed in ("one", "other")
        )
    )


def _assign_buckets_greedily(
    bucket_sizes: Mapping[int, int], shard_sizes: list[int]
) -> dict[int, int]:
    """Assign each bucket, largest first, to the least-loaded shard, updating ``shard_sizes`` in place."""
    shard_by_bucket = {}
    for bucket in sorted(
        bucket_sizes, key=lambda bucket: (-bucket_sizes[bucket], bucket)
    ):
        shard_by_bucket[bucket] = shard_sizes.index(min(shard_sizes))
        shard_sizes[shard_by_bucket[bucket]] += bucket_sizes[bucket]
    return shard_by_bucket
