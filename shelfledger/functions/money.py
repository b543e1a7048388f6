"""Types and expressions for monetary values, which always use exact decimals."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, when

UNIT_PRICE_TYPE = "decimal(12,4)"
AMOUNT_TYPE = "decimal(38,2)"
VALUE_AT_COST_TYPE = "decimal(38,4)"

_PRICE_PATTERN = r"\A-?\d{1,8}(?:\.\d{1,4})?\z"


def read_price(text: Column) -> Column:
    """Parse a plain decimal with up to eight integer and four fractional digits. Return null for other input."""
    return when(text.rlike(_PRICE_PATTERN), text.try_cast(UNIT_PRICE_TYPE))


def truncate_to_cents(amount: Column) -> Column:
    """Truncate ``amount`` toward zero to two decimal places."""
    return when(amount < 0, ceil(amount, 2)).otherwise(floor(amount, 2))
