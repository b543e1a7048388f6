"""Poisson distribution functions for right-censored counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    factorial,
    lit,
    log,
    pi,
    sequence,
    sqrt,
    try_divide,
    when,
)


def log_pmf(count: Column, mean: Column) -> Column:
    """Return the log probability mass, ``log P(X = count)``."""
    # Factorials above 20! overflow a bigint; there, Stirling's series is accurate to six decimal places.
    stirling = (
        count * log(count)
        - count
        + log(2 * pi() * count) / 2
        + try_divide(lit(1 / 12), count)
    )
    return (
        count * log(mean)
        - mean
        - when(count <= 20, log(factorial(count))).otherwise(stirling)
    )


def log_tail_probability(count: Column, mean: Column) -> Column:
    """Return the log upper-tail probability, ``log P(X >= count)``."""
    is_near_certain = mean - count > 6 * sqrt(mean)
    return when(is_near_certain, 0.0).otherwise(
        log_pmf(count, mean) + log(_tail_ratio(count, mean))
    )


def conditional_tail_mean(count: Column, mean: Column) -> Column:
    """Return the conditional expectation ``E[X | X >= count]``."""
    return mean + count / _tail_ratio(count, mean)


def _tail_ratio(count: Column, mean: Column) -> Column:
    """Approximate ``P(X >= count) / P(X = count)`` with a truncated series.

    By the last term, the series has either converged or grown so large that truncation does not affect callers.
    """
    num_terms = ceil(10 + 14 * sqrt(mean))
    return aggregate(
        sequence(num_terms, lit(1)),
        lit(1.0),
        lambda acc, k: 1 + acc * mean / (count + k),
    )
