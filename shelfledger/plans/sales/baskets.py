"""Market basket analysis. A basket is the set of distinct variants with a positive quantity in an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from shelfledger.functions.numbers import safe_divide
from shelfledger.operators.graphs import page_rank
from shelfledger.operators.itemsets import Baskets
from shelfledger.plans.sales.lines import get_sold_lines
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

_MIN_PAIR_BASKETS = 3
_MIN_BUNDLE_BASKETS = 10
_RANK_ITERATIONS = 20
_RANK_DAMPING = 0.85


def build_order_baskets(lines: DataFrame, min_baskets: int) -> Baskets:
    """Build baskets from sold order lines, ignoring refunds."""
    purchased_lines = lines.filter(col("sales_quantity") > 0)
    return Baskets.of(
        purchased_lines.select("order_id", "variant_id").toDF("basket", "item"),
        min_baskets,
    )


def basket_pairs(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_baskets: int = _MIN_PAIR_BASKETS,
) -> DataFrame:
    """Find co-purchased variant pairs, with confidence and lift, to guide stocking and product placement."""
    baskets = build_order_baskets(
        get_sold_lines(Sources(spark, source_dir), rules), min_baskets
    )
    pair_count = col("baskets").cast("double")
    item_count_product = col("baskets_a").cast("double") * col("baskets_b")
    return baskets.frequent_pairs().select(
        col("a").alias("variant_a"),
        col("b").alias("variant_b"),
        col("baskets").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        safe_divide(pair_count, col("baskets_a")).alias("confidence"),
        safe_divide(pair_count * baskets.count, item_count_product).alias("lift"),
    )


def frequent_baskets(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_baskets: int = _MIN_BUNDLE_BASKETS,
) -> DataFrame:
    """Find frequent itemsets of two or more variants as candidates for bundles."""
    baskets = build_order_baskets(
        get_sold_lines(Sources(spark, source_dir), rules), min_baskets
    )
    return baskets.frequent_sets().select(
        array_join(col("items").cast("array<string>"), ",").alias("variant_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        safe_divide(col("baskets"), lit(baskets.count)).alias("support"),
    )


def copurchase_rank(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_baskets: int = _MIN_PAIR_BASKETS,
) -> DataFrame:
    """Score variants by co-purchase centrality to identify those that must stay in stock.

    The score is the variant's PageRank in the co-purchase graph, with edges weighted by basket count.
    """
    pairs = build_order_baskets(
        get_sold_lines(Sources(spark, source_dir), rules), min_baskets
    ).frequent_pairs()
    ranked = page_rank(
        pairs.withColumnRenamed("baskets", "weight"), _RANK_ITERATIONS, _RANK_DAMPING
    )
    return ranked.withColumnsRenamed(
        {"node": "variant_id", "degree": "partner_count", "strength": "link_weight"}
    )
