"""Assortment recommendations: variants that a shop has never carried but that sell well at similar shops.

Shops are clustered into *peer groups* by when and what their customers buy. A shelf's weekly units
are modelled as the chain average times four factors: variant popularity, shop traffic, the peer
group's category affinity, and its variant affinity.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
    xxhash64,
)

from shelfledger.functions.clock import DAY_PARTS, WEEKDAYS, day_part
from shelfledger.functions.labels import normalize_text
from shelfledger.functions.numbers import (
    clamp_non_negative,
    zero_if_null,
    safe_divide,
    root_mean_square,
)
from shelfledger.models.artifacts import ArtifactStore
from shelfledger.models.clustering import with_cluster
from shelfledger.models.factors import Factors
from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.ordering import with_global_row_number
from shelfledger.plans.catalog.history import get_current_versions
from shelfledger.plans.catalog.snapshot import (
    UNDELIVERABLE_STATUSES,
    build_daily_catalog,
)
from shelfledger.plans.dimensions import (
    SHELF_KEYS,
    get_location_codes,
    build_report_calendar,
    num_tasks_for_shelf_days,
    get_stocked_variants,
)
from shelfledger.plans.planning.shelf_days import build_shelf_days
from shelfledger.plans.sales.lines import filter_sales_with_location, get_sold_lines
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.session import run_concurrently
from shelfledger.sources.reader import Sources

_POPULARITY = ("variant_id",)
_TRAFFIC = ("location_id",)
_CATEGORY_TASTE = ("peer_group", "micro_category")
_VARIANT_TASTE = ("peer_group", "variant_id")
# Prior strength per factor: the unit volume at which a key's own data gets half the weight.
_PRIOR_UNITS = {
    _POPULARITY: 20.0,
    _TRAFFIC: 50.0,
    _CATEGORY_TASTE: 100.0,
    _VARIANT_TASTE: 100.0,
}
_CATEGORY_BUCKETS = 53
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class SalesModel:
    """Multiplicative model of expected weekly units for any variant at any shop."""

    chain_average: float
    factors: Factors

    @classmethod
    def learn(cls, shelves: DataFrame) -> "SalesModel":
        """Fit the model to each shelf's ``units`` sold and ``weeks`` of availability."""
        average = shelves.agg(
            zero_if_null(safe_divide(F.sum("units"), F.sum("weeks")))
        ).first()[0]
        return cls(
            average,
            Factors.learn(shelves, "units", col("weeks") * average, _PRIOR_UNITS),
        )

    def predict(
        self, df: DataFrame, output_col: str, *keys: tuple[str, ...]
    ) -> DataFrame:
        """Add expected weekly units as ``output_col``, using the factors for ``keys`` (all factors by default)."""
        return (self.factors.only(*keys) if keys else self.factors).apply(
            df, output_col, lit(self.chain_average)
        )


def cluster_peer_groups(lines: DataFrame, groups: int) -> DataFrame:
    """Cluster locations by their distribution of order lines over weekday, daypart and category."""
    daypart_offset = len(WEEKDAYS)
    category_offset = len(WEEKDAYS) + len(DAY_PARTS)
    indices = array(
        weekday("local_order_timestamp"),
        daypart_offset + day_part(col("local_order_timestamp")),
        category_offset + pmod(F.hash("micro_category"), _CATEGORY_BUCKETS),
    )
    counts = (
        lines.select("location_id", explode(indices).alias("slot"))
        .groupBy("location_id", "slot")
        .count()
    )
    shops = counts.groupBy("location_id").agg(
        map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
        F.sum("count").alias("count"),
    )
    all_indices = sequence(lit(0), lit(category_offset + _CATEGORY_BUCKETS - 1))
    # The square root stabilizes variance, giving rare and common features the same sampling noise.
    features = transform(
        all_indices,
        lambda i: sqrt(zero_if_null(try_element_at("by_slot", i)) / col("count")),
    )
    return with_cluster(shops, features, groups, "peer_group").select(
        "location_id", "peer_group"
    )


def recommend_uncarried_variants(
    candidates: DataFrame, shops: DataFrame, carried: DataFrame, length: int
) -> DataFrame:
    """Return each shop's top ``length`` peer group candidates by ``appeal``, excluding variants it has carried.

    Shops in a group share one ranking, which avoids a cross join of shops and candidates. A shop's top
    uncarried candidates all lie within ``length`` positions after the start of the ranking or a carried variant.
    """
    ranked = with_global_row_number(
        candidates, ["peer_group", desc("appeal"), "variant_id"], "place"
    )
    rank_keys = ("location_id", "peer_group", "place")
    carried_ranks = (
        carried.join(shops, "location_id")
        .join(ranked, ["peer_group", "variant_id"])
        .select(*rank_keys)
    )
    offsets = join_aggregate(
        shops,
        ranked.groupBy("peer_group").agg((F.min("place") - 1).alias("place")),
        ["peer_group"],
    )
    nearby_ranks = posexplode(sequence("place", col("place") + length)).alias(
        "distance", "place"
    )
    uncarried_ranks = (
        carried_ranks.union(offsets.select(*rank_keys))
        .select("location_id", "peer_group", nearby_ranks)
        .groupBy(*rank_keys)
        .agg(F.min("distance").alias("distance"))
        .filter(col("distance") > 0)
    )
    rank = row_number().over(Window.partitionBy("location_id").orderBy("place"))
    top_n = uncarried_ranks.withColumn("rank", rank).filter(col("rank") <= length)
    return top_n.join(ranked, ["peer_group", "place"]).select(
        "location_id", "rank", *candidates.columns
    )


def compute_holdout_errors(shelves: DataFrame) -> dict[str, float | None]:
    """Hold out a fifth of the shelves as if uncarried, and compute model and baseline RMSE on their weekly units."""
    is_holdout = pmod(xxhash64(*SHELF_KEYS), _HOLDOUT_MODULUS) == 0
    model = SalesModel.learn(shelves.filter(~is_holdout))
    predictions = model.predict(
        model.predict(shelves.filter(is_holdout), "model"), "popularity", _POPULARITY
    )
    actual = col("units") / col("weeks")
    errors = predictions.agg(
        count("*").alias("test_rows"),
        root_mean_square(col("model") - actual).alias("model_rmse"),
        root_mean_square(col("popularity") - actual).alias("popularity_only_rmse"),
        root_mean_square(model.chain_average - actual).alias("chain_average_rmse"),
    )
    return errors.first().asDict()


def _aggregate_shelf_sales(days: DataFrame) -> DataFrame:
    available_days = days.filter(
        (col("inventory_quantity") > 0) | (col("sales_quantity") > 0)
    )
    units = F.sum(clamp_non_negative("sales_quantity")).alias("units")
    return available_days.groupBy(*SHELF_KEYS).agg(
        units, (count("*") / 7).alias("weeks")
    )


def _get_carried_shelves(sources: Sources, lines: DataFrame) -> DataFrame:
    """Return shelves with any stock update or sale. Location ids with the same name share their carried variants."""
    codes = get_location_codes(sources)
    updated = sources.inventory_levels.select(
        "location_id", "inventory_item_id"
    ).distinct()
    shelves = (
        updated.join(get_stocked_variants(sources), "inventory_item_id")
        .select(*SHELF_KEYS)
        .union(lines.select(*SHELF_KEYS))
    )
    return (
        shelves.join(codes, "location_id")
        .drop("location_id")
        .distinct()
        .join(codes, "location_code")
    )


def _score_candidate_variants(
    shelves: DataFrame, model: SalesModel, groups: int
) -> DataFrame:
    """Compute an ``appeal`` score per peer group for variants that have sold and can still be ordered."""
    candidates = (
        shelves.filter(col("can_be_ordered") & (col("units") > 0))
        .withColumnRenamed("peer_group", "sold_in")
        .withColumn("peer_group", explode(lit(list(range(groups)))))
        .groupBy("peer_group", "variant_id", "micro_category")
        .agg(count_if(col("sold_in") == col("peer_group")).alias("peers_selling"))
    )
    return model.predict(
        candidates, "appeal", _POPULARITY, _CATEGORY_TASTE, _VARIANT_TASTE
    )


def _get_variant_listings(sources: Sources, rules: Rules) -> DataFrame:
    is_undeliverable = normalize_text(col("supplier_status")).isin(
        *UNDELIVERABLE_STATUSES
    )
    is_exiting = normalize_text(col("target_selection")) == "exit"
    can_be_ordered = when(is_undeliverable | is_exiting, False).otherwise(True)
    variants = get_current_versions(build_daily_catalog(sources, rules))
    return variants.select(
        "variant_id",
        "product_name",
        "micro_category",
        can_be_ordered.alias("can_be_ordered"),
    )


def assortment_recommendations(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    length: int = 10,
    groups: int = 3,
) -> DataFrame:
    """Recommend the top variants that each shop has never carried, based on sales at similar shops.

    Each row includes ``expected_weekly_units`` at that shop and a ``peers_selling`` count.
    Variants that are unlisted, backordered, discontinued or leaving the assortment are
    excluded. The report compares the model's RMSE on held-out shelves with simpler baselines.
    """
    sources = Sources(spark, source_dir)
    artifacts = ArtifactStore(spark, target, "assortment_recommendations")
    listings = materialize(_get_variant_listings(sources, rules))
    sales_cols = (
        "sales_location_id",
        "variant_id",
        "local_order_timestamp",
        "local_order_date",
        "sales_quantity",
    )
    lines = materialize(get_sold_lines(sources, rules).select(*sales_cols))
    categorized = filter_sales_with_location(lines).join(listings, "variant_id", "left")
    periods = build_stock_periods(sources, rules)
    calendar = build_report_calendar(sources, rules)
    days = build_shelf_days(
        periods,
        lines,
        calendar,
        ["sales_quantity"],
        num_tasks_for_shelf_days(sources, calendar),
    )
    peers, sales = run_concurrently(
        spark,
        lambda: artifacts.store(
            "peer_groups", cluster_peer_groups(categorized, groups)
        ),
        lambda: materialize(
            _aggregate_shelf_sales(days).join(
                listings.drop("product_name"), "variant_id", "left"
            )
        ),
    )
    shelves = materialize(sales.join(peers, "location_id"))
    model, errors = run_concurrently(
        spark,
        lambda: SalesModel.learn(shelves),
        lambda: compute_holdout_errors(shelves),
    )
    artifacts.store("factors", model.factors.as_rows())
    artifacts.report(chain_average=model.chain_average, **errors)

    shops = shelves.select("location_id", "peer_group").distinct()
    top_n = recommend_uncarried_variants(
        _score_candidate_variants(shelves, model, groups),
        shops,
        _get_carried_shelves(sources, filter_sales_with_location(lines)),
        length,
    )
    enriched = model.predict(top_n, "expected_weekly_units").join(
        listings.drop("micro_category"), "variant_id"
    )
    output_cols = (
        "product_name",
        "micro_category",
        "peer_group",
        "peers_selling",
        "expected_weekly_units",
    )
    return artifacts.store(
        "recommendations",
        enriched.select("location_id", "rank", "variant_id", *output_cols),
    )
