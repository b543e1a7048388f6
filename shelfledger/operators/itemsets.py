"""Frequent itemset mining with exact support counts.

Itemsets grow one item at a time, as in Zaki's Eclat: two frequent itemsets that differ only in their
last item are joined within the baskets that contain both. Infrequent items are pruned first. Items are
ordered by ascending support, so a best seller comes last in an itemset and is never part of a prefix.

The largest oversized baskets count towards support but are excluded from candidate generation. An
itemset in ``min_baskets`` baskets still occurs in one after the ``min_baskets - 1`` largest are excluded,
so no candidate is lost. Each item has a bitmask with one bit per excluded basket, and the bits common
to an itemset's items complete its count. Any remaining oversized basket is split into tiles across tasks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.labels import case_when
from shelfledger.functions.numbers import ceil_divide
from shelfledger.operators.joins import join_aggregate
from shelfledger.scratch import materialize

ORDINARY_BASKET_SIZE = 256
_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for mining itemsets with a minimum support count of ``min_baskets``."""

    count: int
    min_baskets: int
    members: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, min_baskets: int, ordinary_size: int = ORDINARY_BASKET_SIZE
    ) -> "Baskets":
        """Build baskets from (``basket``, ``item``) rows, deduplicating items within each basket."""
        members_df = materialize(df.select("basket", "item").distinct())
        sizes_df = members_df.groupBy("basket").agg(F.count("*").alias("size"))
        is_oversized = col("size") > ordinary_size
        basket_count, oversized_count = sizes_df.agg(
            F.count("*"), count_if(is_oversized)
        ).first()

        oversized_df = sizes_df.filter(is_oversized)
        largest_baskets = oversized_df.orderBy(desc("size"), "basket").take(
            min(oversized_count, min_baskets - 1, _MASK_BITS)
        )
        members_df = _filter_frequent_items(
            members_df, [row["basket"] for row in largest_baskets], min_baskets
        )
        if oversized_count > len(largest_baskets):
            tile_counts_df = oversized_df.select(
                "basket", ceil_divide(col("size"), ordinary_size).alias("tiles")
            )
            members_df = join_aggregate(
                members_df, tile_counts_df, ["basket"], "left"
            ).fillna(1, "tiles")
        return cls(
            basket_count,
            min_baskets,
            members_df.withColumn("prefix", F.slice(array("item"), 1, 0)),
        )

    def frequent_pairs(self) -> DataFrame:
        """Return frequent pairs ``a`` < ``b`` with pair (``baskets``) and item (``baskets_a``, ``baskets_b``) support."""
        a, b = col("first.item"), col("second.item")
        count_a = col("first.item_baskets")
        count_b = col("second.item_baskets")
        pairs_df = _join_on_prefix(self.members).select(
            least(a, b).alias("a"),
            greatest(a, b).alias("b"),
            when(a < b, count_a).otherwise(count_b).alias("baskets_a"),
            when(a < b, count_b).otherwise(count_a).alias("baskets_b"),
            col("first.mask").bitwiseAND(col("second.mask")).alias("mask"),
        )
        return self._frequent(pairs_df, "a", "b", "baskets_a", "baskets_b")

    def frequent_sets(self) -> DataFrame:
        """Return frequent itemsets of two or more ``items`` as ascending arrays, with their support in ``baskets``."""
        members_df, levels = self.members, []
        while True:
            candidates_df = _extend_itemsets(members_df)
            levels.append(materialize(self._frequent(candidates_df, "prefix", "item")))
            if not _can_extend_itemsets(levels[-1], set_size=len(levels) + 1):
                break
            frequent_df = levels[-1].select("prefix", "item")
            members_df = materialize(
                candidates_df.join(frequent_df, ["prefix", "item"], "left_semi")
            )
        items = sort_array(array_append("prefix", col("item")))
        return reduce(DataFrame.union, levels).select(items.alias("items"), "baskets")

    def _frequent(self, occurrences_df: DataFrame, *keys: str) -> DataFrame:
        support = F.count("*") + bit_count(F.max("mask"))
        return (
            occurrences_df.groupBy(*keys)
            .agg(support.alias("baskets"))
            .filter(col("baskets") >= self.min_baskets)
        )


def _filter_frequent_items(
    members_df: DataFrame, excluded_baskets: list, min_baskets: int
) -> DataFrame:
    """Keep the frequent items of non-excluded baskets, adding each item's support and excluded-basket bitmask."""
    bit_cases = (
        (col("basket") == basket, 1 << index)
        for index, basket in enumerate(excluded_baskets)
    )
    basket_bit = case_when(bit_cases, otherwise=0).cast("bigint")
    items_df = members_df.groupBy("item").agg(
        F.count("*").alias("item_baskets"), bit_or(basket_bit).alias("mask")
    )
    return join_aggregate(
        members_df.filter(basket_bit == 0),
        items_df.filter(col("item_baskets") >= min_baskets),
        ["item"],
    )


def _join_on_prefix(members_df: DataFrame) -> DataFrame:
    """Self-join frequent itemsets on basket and prefix. The ``first`` side has the less frequent last item."""
    first_df = members_df
    second_df = members_df
    join_keys = ["basket", "prefix"]
    if "tiles" in members_df.columns:
        first_df = members_df.withColumn("tile", pmod(xxhash64("item"), "tiles"))
        second_df = members_df.withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        join_keys.append("tile")
    is_support_ordered = struct("first.item_baskets", "first.item") < struct(
        "second.item_baskets", "second.item"
    )
    return (
        first_df.alias("first")
        .join(second_df.alias("second"), join_keys)
        .filter(is_support_ordered)
    )


def _extend_itemsets(members_df: DataFrame) -> DataFrame:
    """Generate the per-basket occurrences of candidate itemsets that are one item longer."""
    return _join_on_prefix(members_df).select(
        "basket",
        array_append("prefix", col("first.item")).alias("prefix"),
        "second.item",
        "second.item_baskets",
        col("first.mask").bitwiseAND(col("second.mask")).alias("mask"),
        *(["first.tiles"] if "tiles" in members_df.columns else []),
    )


def _can_extend_itemsets(frequent_df: DataFrame, set_size: int) -> bool:
    """Return whether a longer frequent itemset is possible: all its ``set_size + 1`` subsets must be frequent."""
    return frequent_df.count() > set_size
