"""Identify variants that are the same item relisted under new ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfledger.functions.labels import normalize_name
from shelfledger.functions.numbers import zero_if_null
from shelfledger.operators.graphs import connected_components
from shelfledger.operators.joins import join_aggregate
from shelfledger.plans.catalog.snapshot import is_real_variant
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources


def group_by_shared_names(listings: DataFrame) -> DataFrame:
    """Group variants that have ever shared a name, directly or transitively.

    Name matching ignores case and spacing. Each variant is linked only to the lowest variant id
    with the same name, so the edge count grows linearly with the number of variants sharing a name.
    """
    raw_names = listings.select("variant_id", "product_name").distinct()
    names = materialize(
        raw_names.select(
            "variant_id", normalize_name(col("product_name")).alias("name")
        )
    )
    named_variants = names.dropna().withColumnRenamed("variant_id", "a")
    edges = join_aggregate(
        named_variants,
        named_variants.groupBy("name").agg(F.min("a").alias("b")),
        ["name"],
    )
    non_root_variants = connected_components(edges).toDF("variant_id", "group_id")
    variants = (
        names.select("variant_id")
        .distinct()
        .join(non_root_variants, "variant_id", "left")
        .withColumn("group_id", coalesce("group_id", "variant_id"))
    )
    with_counts = join_aggregate(
        variants, non_root_variants.groupBy("group_id").count(), ["group_id"], "left"
    )
    return with_counts.select(
        "variant_id", "group_id", (zero_if_null("count") + 1).alias("group_size")
    )


def relisted_variant_groups(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Link the variants that were relisted under new ids, so that their histories can be combined."""
    return group_by_shared_names(
        Sources(spark, source_dir).product_loads.filter(is_real_variant(rules))
    )
