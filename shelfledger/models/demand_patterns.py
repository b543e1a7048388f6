"""Clustering of variants by time-of-day sales pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if

from shelfledger.functions.clock import DAY_PARTS, day_part
from shelfledger.models.artifacts import ArtifactStore
from shelfledger.models.clustering import with_cluster
from shelfledger.plans.sales.lines import get_sold_lines
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources


def compute_daypart_shares(lines: DataFrame, min_lines: int) -> DataFrame:
    """Compute the share of order lines in each daypart for variants with at least ``min_lines`` lines."""
    daypart_index = day_part(col("local_order_timestamp"))
    shares = (
        (count_if(daypart_index == i) / count("*")).alias(name)
        for i, name in enumerate(DAY_PARTS)
    )
    variants = lines.groupBy("variant_id").agg(count("*").alias("line_count"), *shares)
    return variants.filter(col("line_count") >= min_lines)


def demand_pattern_clusters(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    clusters: int = 6,
    min_lines: int = 20,
) -> DataFrame:
    """Cluster variants by time-of-day sales pattern, so that replenishment can be planned per cluster.

    Writes each cluster's size and mean daypart shares to the cluster_means table.
    """
    shares = compute_daypart_shares(
        get_sold_lines(Sources(spark, source_dir), rules), min_lines
    )
    clustered = with_cluster(shares, array(*DAY_PARTS), clusters, "cluster")
    means = (avg(name).alias(name) for name in DAY_PARTS)
    artifacts = ArtifactStore(spark, target, "demand_pattern_clusters")
    artifacts.store(
        "cluster_means",
        clustered.groupBy("cluster").agg(count("*").alias("variant_count"), *means),
    )
    return clustered
