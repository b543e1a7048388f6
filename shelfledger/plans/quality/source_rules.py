"""Data quality checks for the formats, keys and referential integrity that the nightly pipeline relies on."""

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from shelfledger.functions.clock import stock_local_time, wall_clock
from shelfledger.functions.money import read_price
from shelfledger.operators.joins import join_aggregate
from shelfledger.plans.catalog.snapshot import is_real_variant
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import resolve_output_dir
from shelfledger.sinks.layouts import TableSpec, Partitioning
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.formats import STRICT_TIMESTAMP_OPTIONS
from shelfledger.sources.reader import Sources

# ``record`` is the source row as JSON; ``row_count`` is how many of its occurrences violate the rule.
_VIOLATION_SCHEMA = "source string, rule string, record string, row_count bigint"
FAILED_ROWS = TableSpec(
    "failed_rows",
    _VIOLATION_SCHEMA,
    Partitioning("source_table", "source"),
    gather_rows=False,
)
UNPARSEABLE_ROWS = replace(FAILED_ROWS, name="unreadable_rows")


@dataclass(frozen=True)
class Inspection:
    """Data quality rules for one source table, evaluated together in a single pass."""

    source: str
    columns: list[str]
    rows: DataFrame
    # Maps each rule name to an expression counting how many occurrences of a row violate it.
    failures: dict[str, Column] = field(default_factory=dict)

    @classmethod
    def of(cls, sources: Sources, table_name: str) -> "Inspection":
        """Create an inspection of the given table with no rules."""
        table = sources.table(table_name)
        return cls(table_name, table.columns, table.withColumn("copies", lit(1)))

    @classmethod
    def forbidding_repeats(
        cls, sources: Sources, table_name: str, rule: str
    ) -> "Inspection":
        """Create an inspection whose first rule flags exact duplicates, excluding each row's first occurrence."""
        table = sources.table(table_name)
        row_counts = table.groupBy(*table.columns).agg(F.count("*").alias("copies"))
        return cls(table_name, table.columns, row_counts, {rule: col("copies") - 1})

    def forbid(self, rule: str, condition: Column) -> "Inspection":
        """Add a rule that flags rows where ``condition`` is true."""
        return replace(
            self, failures=self.failures | {rule: when(condition, col("copies"))}
        )

    def require_known(
        self, rule: str, column: str, target: DataFrame, target_column: str = "id"
    ) -> "Inspection":
        """Add a foreign key rule that flags rows whose non-null ``column`` has no match in ``target``."""
        target_keys = (
            target.select(col(target_column).alias(column))
            .distinct()
            .withColumn(rule, lit(True))
        )
        joined = replace(
            self, rows=join_aggregate(self.rows, target_keys, [column], "left")
        )
        return joined.forbid(rule, col(column).isNotNull() & col(rule).isNull())

    def require_unique(self, rule: str, column: str) -> "Inspection":
        """Add a uniqueness rule that flags all rows sharing a non-null value of ``column``."""
        unique_values = self.rows.groupBy(column).count().filter(col("count") == 1)
        return self.require_known(rule, column, unique_values, column)

    def breaches(self) -> DataFrame:
        """Return one violation record per source row and failed rule."""
        rule_results = (
            struct(lit(rule).alias("rule"), count.cast("bigint").alias("row_count"))
            for rule, count in self.failures.items()
        )
        record = to_json(struct(*self.columns), STRICT_TIMESTAMP_OPTIONS)
        return (
            self.rows.select(*self.columns, inline(array(*rule_results)))
            .filter(col("row_count") > 0)
            .select(
                lit(self.source).alias("source"),
                "rule",
                record.alias("record"),
                "row_count",
            )
        )


def _build_parsing_rules() -> dict[str, tuple[str, Column]]:
    """Map each table with timestamp or price strings to a rule that flags unparseable values."""
    return {
        "inventory_levels": (
            "stock_bad_time",
            stock_local_time(col("updated_at")).isNull(),
        ),
        "shop_orders": ("order_bad_time", wall_clock(col("created_at")).isNull()),
        "order_line_items": (
            "line_bad_price",
            read_price(col("price_set__shop_money__amount")).isNull(),
        ),
    }


def find_unparseable_rows(sources: Sources) -> DataFrame:
    """Return source rows with a timestamp or price string that the nightly pipeline cannot parse."""
    checks = (
        Inspection.of(sources, name).forbid(*rule)
        for name, rule in _build_parsing_rules().items()
    )
    return reduce(DataFrame.union, (check.breaches() for check in checks))


def build_quality_checks(sources: Sources, rules: Rules) -> list[Inspection]:
    """Build all data quality checks, grouped by source table."""
    parsing_rules = _build_parsing_rules()
    return [
        Inspection.forbidding_repeats(sources, "inventory_levels", "stock_repeated_row")
        .forbid(*parsing_rules["inventory_levels"])
        .forbid("stock_null_quantity", col("available").isNull())
        .forbid("stock_negative_quantity", col("available") < 0)
        .require_known(
            "stock_unknown_item",
            "inventory_item_id",
            sources.product_variants,
            "inventory_item_id",
        )
        .require_known("stock_unknown_location", "location_id", sources.locations),
        Inspection.of(sources, "shop_orders")
        .forbid(*parsing_rules["shop_orders"])
        .require_known("order_unknown_location", "location_id", sources.locations)
        .require_known(
            "order_without_lines", "id", sources.order_line_items, "_sdc_source_key_id"
        ),
        Inspection.of(sources, "order_line_items")
        .forbid(*parsing_rules["order_line_items"])
        .require_known("line_unknown_order", "_sdc_source_key_id", sources.shop_orders)
        .require_known("line_unknown_variant", "variant_id", sources.product_variants),
        Inspection.of(sources, "refund_line_items").require_known(
            "refund_unknown_line", "line_item_id", sources.order_line_items
        ),
        Inspection.of(sources, "product_variants").require_known(
            "variant_unknown_product", "_sdc_source_key_id", sources.products
        ),
        Inspection.of(sources, "product_loads").forbid(
            "load_placeholder", ~is_real_variant(rules)
        ),
        Inspection.of(sources, "locations").require_unique(
            "location_shared_name", "name"
        ),
    ]


def validate_sources(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate source schemas, write rule violations to ``failed_rows`` and return row counts per rule."""
    sources = Sources(spark, source_dir)
    checks = build_quality_checks(sources, rules)
    sources.check(check.source for check in checks)
    table = StoredTable(spark, resolve_output_dir(spark, target), FAILED_ROWS)
    table.replace(reduce(DataFrame.union, (check.breaches() for check in checks)))

    checked_counts = (
        sources.table(check.source)
        .agg(F.count("*").alias("checked_rows"))
        .select(explode(lit(list(check.failures))).alias("rule"), "checked_rows")
        for check in checks
    )
    failed_counts = (
        table.read().groupBy("rule").agg(F.sum("row_count").alias("failed_rows"))
    )
    return (
        reduce(DataFrame.union, checked_counts)
        .join(failed_counts, "rule", "left")
        .fillna(0)
    )
