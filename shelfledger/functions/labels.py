"""Column expressions for deriving labels and normalizing text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

from shelfledger.rules import Rules


def case_when(cases: Iterable[tuple[Column, object]], otherwise: object) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs. ``cases`` may be empty."""
    case_expr = when(lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def market_area(location_code: Column, rules: Rules) -> Column:
    """Map a location code to its market area by exact prefix match. Return null for a null code."""
    return case_when(
        (
            (location_code.startswith(prefix), area)
            for prefix, area in rules.market_areas.items()
        ),
        otherwise=when(location_code.isNotNull(), rules.other_market_area),
    )


def customer_name() -> Column:
    """Concatenate the customer's first and last name with a space. Return null if either is null."""
    return concat("customer__first_name", lit(" "), "customer__last_name")


def selling_location(
    customer_name: Column, location_id: Column, rules: Rules
) -> Column:
    """Map a house account to its location, falling back to the order's ``location_id``."""
    return case_when(
        (
            (customer_name == account, shop_id)
            for account, shop_id in rules.house_accounts.items()
        ),
        otherwise=location_id,
    )


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text``, converting empty strings to null."""
    return nullif(lower(trim(text)), lit(""))


def normalize_name(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks to a single space, then apply ``normalize_text``."""
    return normalize_text(regexp_replace(text, r"[ \t\r\n]+", " "))


def words(text: Column) -> Column:
    """Split ``text`` into uppercase alphanumeric tokens. Return an empty array for null.

    Lowercasing before uppercasing normalizes case variants such as the German sharp s and SS.
    """
    case_folded = upper(coalesce(lower(text), lit("")))
    return regexp_extract_all(case_folded, lit(r"[\p{L}\p{N}]+"), 0)
