"""Graph algorithms built from joins and aggregations, without collecting adjacency lists into single rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from shelfledger.operators.joins import join_aggregate
from shelfledger.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge (``a``, ``b``) in both directions as (``node``, ``partner``), keeping its other columns."""
    directions = array(
        struct(col("a").alias("node"), col("b").alias("partner")),
        struct(col("b").alias("node"), col("a").alias("partner")),
    )
    return edges_df.select(inline(directions), *edges_df.drop("a", "b").columns)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. These root nodes get no row of their own.

    Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a path shrinks by a constant factor
    in every iteration, so even very long paths converge quickly.
    """
    oriented_df = edges_df.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    oriented_df = materialize(oriented_df.filter(col("a") != col("b")).distinct())
    while not _is_star_forest(oriented_df):
        oriented_df = materialize(_small_star(materialize(_large_star(oriented_df))))
    return oriented_df.select(col("a").alias("node"), col("b").alias("component"))


def _large_star(oriented_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the minimum of that endpoint and its neighbours."""
    min_neighbour_df = (
        oriented_df.groupBy("a")
        .agg(F.min("b").alias("lowest"))
        .withColumnRenamed("a", "b")
    )
    return join_aggregate(oriented_df, min_neighbour_df, ["b"], "left").select(
        "a", coalesce("lowest", "b").alias("b")
    )


def _small_star(oriented_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = oriented_df.groupBy("a").agg(F.min("b").alias("lowest"))
    source_node = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return (
        join_aggregate(oriented_df, min_neighbour_df, ["a"])
        .select(source_node.alias("a"), col("lowest").alias("b"))
        .distinct()
    )


def _is_star_forest(oriented_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = symmetrize_edges(oriented_df).groupBy("node")
    is_unconverged = (count("*") > 1) & (F.min("partner") < col("node"))
    return (
        edges_by_node.agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(edges_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank on undirected edges (``a``, ``b``) with a positive ``weight``.

    Returns one row per ``node`` with its ``degree``, ``strength`` (sum of edge weights) and
    ``score``. Scores are initialized uniformly and always sum to 1.
    """
    directed_df = materialize(symmetrize_edges(edges_df.select("a", "b", "weight")))
    degree_aggs = (count("*").alias("degree"), F.sum("weight").alias("strength"))
    nodes_df = directed_df.groupBy("node").agg(*degree_aggs)
    uniform_score = 1 / max(nodes_df.count(), 1)
    nodes_df = nodes_df.withColumn("score", lit(uniform_score))
    score = (1 - damping) * uniform_score + damping * F.sum(
        col("weight") * col("offer")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            nodes_df = materialize(nodes_df)
        contributions_df = nodes_df.select(
            col("node").alias("partner"),
            (col("score") / col("strength")).alias("offer"),
        )
        nodes_df = (
            join_aggregate(directed_df, contributions_df, ["partner"])
            .groupBy("node")
            .agg(*degree_aggs, score.alias("score"))
        )
    return nodes_df
