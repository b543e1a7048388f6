"""Estimation of true daily demand per shelf, correcting sales for stock-out censoring and substitution.

A shelf's primary demand is Poisson distributed. Its mean is the shelf's *rate* times the day's *traffic*
factor, which depends on the date and on the shop and weekday. An *aisle* is the set of shelves with the same
shop and micro category. When some of them open out of stock, a share of their demand, estimated per
category, shifts to the others in proportion to their rates and gives them a *lift*.

Expectation-maximization (EM) alternates between fitting rates and aisle factors (traffic and lift). Days that
sell out are right-censored: sales are a lower bound on demand. Days that open out of stock are not trained on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    pmod,
    size,
    struct,
    weekday,
    when,
    xxhash64,
)

from shelfledger.functions.numbers import (
    clamp_non_negative,
    zero_if_null,
    safe_divide,
    total,
)
from shelfledger.functions.poisson import (
    log_pmf,
    log_tail_probability,
    conditional_tail_mean,
)
from shelfledger.models.artifacts import ArtifactStore
from shelfledger.models.factors import Factors
from shelfledger.operators.joins import broadcast_if_small, join_aggregate
from shelfledger.plans.catalog.history import get_current_versions
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.dimensions import (
    SHELF_KEYS,
    build_report_calendar,
    num_tasks_for_shelf_days,
)
from shelfledger.plans.planning.shelf_days import build_shelf_days, opening_quantity
from shelfledger.plans.sales.lines import get_sold_lines
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import cached, materialize
from shelfledger.sources.reader import Sources

# ``category`` is a hash of the micro category, so that the ``conditions`` table has fixed-width rows.
_AISLE_DAY_KEYS = ("location_id", "date", "category")
_NO_CATEGORY = 0
# Relative convergence tolerances: for the model, the total rate change per pass relative to the sum of rates;
# for a single shelf, the change per step relative to its rate.
_TOLERANCE, _RATE_TOLERANCE = 0.01, 1e-4
_MAX_PASSES, _MAX_RATE_STEPS = 50, 2000
_STEPS_PER_CHECK = 5
# Prior strengths, in units, that shrink traffic factors toward 1 and substitution shares toward 0.
_PRIOR_UNITS, _PRIOR_ROOM = 20.0, 5.0
_HOLDOUT_MODULUS = 10


@dataclass(frozen=True)
class DemandModel:
    """Fitted ``rate`` per shelf, ``traffic`` and ``lift`` per aisle and day, and ``substitution`` per category."""

    rates: DataFrame
    conditions: DataFrame
    substitution: DataFrame

    @classmethod
    def learn(
        cls, days: DataFrame, start: "DemandModel | None" = None
    ) -> "DemandModel":
        """Fit the model to convergence on the output of ``label_shelf_days``, excluding held-out days.

        Pass a model fitted on the same days as ``start`` to warm-start and converge in fewer passes.
        """
        if start:
            days_with_factors = days.join(start.conditions, list(_AISLE_DAY_KEYS))
            rates = start.rates
        else:
            days_with_factors = days.withColumns(
                {"traffic": lit(1.0), "lift": lit(1.0)}
            )
            rates = materialize(_estimate_shelf_rates(days_with_factors))
        for _ in range(_MAX_PASSES):
            conditions, substitution = _estimate_aisle_factors(
                days_with_factors.join(rates, list(SHELF_KEYS))
            )
            days_with_factors = days.join(conditions, list(_AISLE_DAY_KEYS))
            previous_rates = rates
            rates = materialize(_estimate_shelf_rates(days_with_factors))
            if _relative_rate_change(previous_rates, rates) < _TOLERANCE:
                return cls(rates, conditions, substitution)
        raise ArithmeticError(
            f"the demand model has not converged in {_MAX_PASSES} passes"
        )

    def estimate(self, days: DataFrame) -> DataFrame:
        """Estimate each day's ``true_demand`` as sales minus substitute purchases plus unmet demand."""
        sold = col("sold")
        primary_share = 1 / col("lift")
        expected = col("rate") * col("traffic")
        unmet = (
            when(
                col("state") == "sold_out",
                clamp_non_negative(_uncensored_sales() - sold) * primary_share,
            )
            .when(col("state") == "empty", clamp_non_negative(expected - sold))
            .otherwise(expected * _stockout_day_fraction())
        )
        substitute_units = when(
            _opened_with_stock(), sold * (1 - primary_share)
        ).otherwise(0.0)
        return self._attached(days).select(
            "date",
            *SHELF_KEYS,
            "state",
            "sales_quantity",
            expected.alias("expected_demand"),
            substitute_units.alias("substitute_units"),
            unmet.alias("unmet_units"),
            (sold - substitute_units + unmet).alias("true_demand"),
        )

    def held_out_loss(self, days: DataFrame) -> dict[str, float | None]:
        """Return the holdout mean negative log-likelihood of the model and of a per-shelf average sales baseline."""

        def log_loss(mean: Column) -> Column:
            log_tail = log_tail_probability(col("sold"), mean)
            return -avg(
                when(col("state") == "sold_out", log_tail).otherwise(
                    log_pmf(col("sold"), mean)
                )
            )

        losses = self._attached(
            days.filter(col("held_out") & _opened_with_stock())
        ).agg(
            count("*").alias("test_rows"),
            log_loss(col("rate") * _exposure()).alias("model_log_loss"),
            log_loss(col("average_sales")).alias("average_sales_log_loss"),
        )
        return losses.first().asDict()

    def _attached(self, days: DataFrame) -> DataFrame:
        return days.join(self.rates, list(SHELF_KEYS)).join(
            self.conditions, list(_AISLE_DAY_KEYS)
        )


def label_shelf_days(days: DataFrame) -> DataFrame:
    """Label each shelf day with a ``state`` from its opening and closing stock, and hold out a tenth for testing."""
    opened_empty = opening_quantity() <= 0
    closed_empty = col("inventory_quantity") <= 0
    state = (
        when(opened_empty & closed_empty, "empty")
        .when(opened_empty, "refilled")
        .when(closed_empty, "sold_out")
    )
    category = when(col("micro_category").isNull(), _NO_CATEGORY).otherwise(
        xxhash64("micro_category")
    )
    return days.select(
        "date",
        *SHELF_KEYS,
        "sales_quantity",
        clamp_non_negative("sales_quantity").alias("sold"),
        state.otherwise("in_stock").alias("state"),
        category.alias("category"),
        (pmod(xxhash64("date", *SHELF_KEYS), _HOLDOUT_MODULUS) == 0).alias("held_out"),
    )


def _relative_rate_change(previous_rates: DataFrame, rates: DataFrame) -> float:
    joined = rates.join(
        previous_rates.select(*SHELF_KEYS, col("rate").alias("earlier")),
        list(SHELF_KEYS),
    )
    return joined.agg(
        zero_if_null(
            safe_divide(F.sum(F.abs(col("rate") - col("earlier"))), F.sum("rate"))
        )
    ).first()[0]


def _estimate_shelf_rates(days: DataFrame) -> DataFrame:
    """Estimate each shelf's rate, shrunk toward its variant's chain-wide rate by a one-unit prior."""
    sold_out = col("state") == "sold_out"
    is_train = ~col("held_out")
    shelves = days.groupBy(*SHELF_KEYS).agg(
        total(when(_is_training_observation(), col("sold"))).alias("sold"),
        total(when(_is_training_observation(), _exposure())).alias("exposure"),
        collect_list(
            when(
                _is_training_observation() & sold_out,
                struct("sold", _exposure().alias("exposure")),
            )
        ).alias("cut"),
        ((total(when(is_train, col("sold"))) + 0.5) / (count_if(is_train) + 1)).alias(
            "average_sales"
        ),
    )
    variant_window = Window.partitionBy("variant_id")
    days_per_unit = (F.sum("exposure").over(variant_window) + 1) / (
        F.sum("sold").over(variant_window) + 0.5
    )
    shelves = shelves.withColumn("weight", col("exposure") + days_per_unit)

    def em_step(rate: Column, _: Column) -> Column:
        def add_unmet_demand(acc: Column, day: Column) -> Column:
            return (
                acc
                + conditional_tail_mean(day["sold"], rate * day["exposure"])
                - day["sold"]
            )

        return (col("sold") + 1 + aggregate("cut", lit(0.0), add_unmet_demand)) / col(
            "weight"
        )

    def update_unless_converged(state: Column, _: Column) -> Column:
        rate = aggregate(array_repeat(lit(0), _STEPS_PER_CHECK), state["rate"], em_step)
        has_converged = (
            F.abs(state["rate"] - state["earlier"])
            <= _RATE_TOLERANCE * _STEPS_PER_CHECK * state["rate"]
        )
        return when(has_converged, state).otherwise(
            struct(rate.alias("rate"), state["rate"].alias("earlier"))
        )

    initial_rate = (col("sold") + 1) / col("weight")
    iterations = array_repeat(lit(0), _MAX_RATE_STEPS // _STEPS_PER_CHECK)
    final_state = aggregate(
        iterations,
        struct(initial_rate.alias("rate"), lit(0.0).alias("earlier")),
        update_unless_converged,
    )
    rate = when(size("cut") == 0, initial_rate).otherwise(final_state["rate"])
    return shelves.select(*SHELF_KEYS, rate.alias("rate"), "average_sales")


def _estimate_aisle_factors(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate ``traffic`` and ``lift`` per aisle and day, and the ``substitution`` share per category."""
    rate = col("rate")
    pressure = safe_divide(
        F.sum(rate * _stockout_day_fraction()), F.sum(when(_opened_with_stock(), rate))
    )
    aisles = days.groupBy(*_AISLE_DAY_KEYS, "lift").agg(
        total(when(_is_training_observation(), _uncensored_sales())).alias("units"),
        total(when(_is_training_observation(), rate)).alias("rate"),
        zero_if_null(when(col("category") != _NO_CATEGORY, pressure)).alias("pressure"),
    )
    aisles = materialize(aisles.withColumn("weekday", weekday("date")))
    priors = {("location_id", "weekday"): _PRIOR_UNITS, ("date",): _PRIOR_UNITS}
    aisles = Factors.learn(aisles, "units", rate * col("lift"), priors).apply(
        aisles, "traffic", lit(1.0)
    )
    shares = materialize(_estimate_substitution_shares(aisles))
    lift = 1 + col("substitution") * col("pressure")
    conditions = join_aggregate(aisles, shares, ["category"]).select(
        *_AISLE_DAY_KEYS, "traffic", lift.alias("lift")
    )
    return broadcast_if_small(materialize(conditions)), shares


def _estimate_substitution_shares(aisles: DataFrame) -> DataFrame:
    """Estimate each category's substitution share from its aisles' excess sales on stock-out days.

    Days are compared only within an aisle, so rates that still include substitute sales do not bias the estimate.
    """
    units = col("units")
    primary_demand = col("rate") * col("traffic")
    pressure = col("pressure")
    stockout_share = pressure / (1 + pressure)

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(primary_demand * value), F.sum(primary_demand))

    moments = aisles.groupBy("location_id", "category").agg(
        (
            F.sum(units * stockout_share) - F.sum(units) * weighted_mean(stockout_share)
        ).alias("excess"),
        (
            F.sum(units) * weighted_mean(pressure * stockout_share)
            - F.sum(units * stockout_share) * weighted_mean(pressure)
        ).alias("room"),
    )
    share = clamp_non_negative(F.sum("excess")) / (
        clamp_non_negative(F.sum("room")) + _PRIOR_ROOM
    )
    return moments.groupBy("category").agg(least(share, lit(1)).alias("substitution"))


def _opened_with_stock() -> Column:
    return col("state").isin("in_stock", "sold_out")


def _is_training_observation() -> Column:
    return _opened_with_stock() & ~col("held_out")


def _stockout_day_fraction() -> Column:
    """Return the out-of-stock fraction of the day for a shelf that opened empty, assuming restocks arrive halfway."""
    return (
        when(col("state") == "empty", 1.0)
        .when(col("state") == "refilled", 0.5)
        .otherwise(0.0)
    )


def _exposure() -> Column:
    return col("traffic") * col("lift")


def _uncensored_sales() -> Column:
    """Estimate what a shelf that opened with stock would have sold without a stock-out."""
    imputed_sales = conditional_tail_mean(col("sold"), col("rate") * _exposure())
    return when(col("state") == "sold_out", imputed_sales).otherwise(col("sold"))


def censored_demand_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate true demand per shop, variant and day, correcting for stock-outs and substitution.

    Each shelf day has its ``state`` ('in_stock', 'sold_out', 'empty' or 'refilled'), the model's
    ``expected_demand``, and ``true_demand``: sales, minus the ``substitute_units`` bought in
    place of other products, plus the ``unmet_units`` lost to stock-outs.

    Saves the fitted shelf_rates and substitution tables. The report compares the model's loss on
    held-out days with an average sales baseline. The published model is then refitted on all days.
    """
    sources = Sources(spark, source_dir)
    artifacts = ArtifactStore(spark, target, "censored_demand_model")
    categories = materialize(
        get_current_versions(build_daily_catalog(sources, rules)).select(
            "variant_id", "micro_category"
        )
    )
    periods = build_stock_periods(sources, rules).join(categories, "variant_id", "left")
    lines = get_sold_lines(sources, rules)
    calendar = build_report_calendar(sources, rules)
    sales = build_shelf_days(
        periods,
        lines,
        calendar,
        ["sales_quantity"],
        num_tasks_for_shelf_days(sources, calendar),
    )
    # Caching keeps the days partitioned by shelf, which avoids a shuffle on every pass.
    with cached(label_shelf_days(sales)) as days:
        eval_model = DemandModel.learn(days)
        artifacts.report(**eval_model.held_out_loss(days))
        model = DemandModel.learn(
            days.withColumn("held_out", lit(False)), start=eval_model
        )
        demand = artifacts.store("true_demand", model.estimate(days))
    category_lookup = (
        categories.select(
            "micro_category", xxhash64("micro_category").alias("category")
        )
        .dropna()
        .distinct()
    )
    artifacts.store(
        "substitution",
        category_lookup.join(model.substitution, "category").drop("category"),
    )
    artifacts.store("shelf_rates", model.rates)
    return demand
