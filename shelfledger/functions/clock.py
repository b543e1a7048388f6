"""Date and time expressions. All timestamps are ``timestamp_ntz``, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, substring, trunc, weekday, when

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Six-hour buckets, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# The largest offset that fits in a signed two-digit hour field.
MAX_OFFSET_HOURS = 99

# These patterns validate the format; the subsequent cast rejects invalid dates and times.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_HOUR_OFFSET_PATTERN = r"[+-]\d\d"
_FULL_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add whole hours to ``timestamp``, ignoring daylight saving time."""
    return timestamp + expr("INTERVAL 1 HOUR") * hours


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    interval = end - start
    truncated_seconds = interval.cast("bigint")
    return truncated_seconds - (
        interval < truncated_seconds.cast("interval second")
    ).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def day_part(timestamp: Column) -> Column:
    """Return the ``DAY_PARTS`` index for the timestamp's hour."""
    return (hour(timestamp) / 6).cast("int")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(timestamp.cast("date"), "month")


def weekday_name(day: Column) -> Column:
    """Return the English weekday name for a date."""
    return lit(list(WEEKDAYS))[weekday(day)]


def wall_clock(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-ddTHH:mm:ss``, ignoring any suffix. Return null if it is invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), _parse_timestamp_prefix(text))


def offset_hours(text: Column) -> Column:
    """Extract the signed hours of a timestamp string's UTC offset, ignoring the minutes."""
    return substring(text, 20, 3).try_cast("int")


def stock_local_time(text: Column) -> Column:
    """Return the dashboard timestamp for a stock update: its wall-clock time plus its offset hours.

    ``10:20:45-05:00`` becomes 05:20:45. This is not the shop's actual local time, but it matches the
    published history. Strings with ``Z``, fractional seconds or no offset return null.
    """
    return when(
        text.rlike(_TIMESTAMP_PATTERN + _HOUR_OFFSET_PATTERN),
        add_hours(_parse_timestamp_prefix(text), offset_hours(text)),
    )


def utc_instant(text: Column) -> Column:
    """Convert a timestamp string ending in ``Z``, ``+HH:MM`` or ``-HH:MM`` to UTC. Return null if it is invalid."""
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    offset_minutes = offset_hours(text) * 60 + sign * substring(text, 24, 2).try_cast(
        "int"
    )
    offset = expr("INTERVAL 1 MINUTE") * when(text.endswith("Z"), 0).otherwise(
        offset_minutes
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN + _FULL_OFFSET_PATTERN),
        _parse_timestamp_prefix(text) - offset,
    )


def _parse_timestamp_prefix(text: Column) -> Column:
    return substring(text, 1, 19).try_cast("timestamp_ntz")
