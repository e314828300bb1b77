"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    datediff,
    dayofmonth,
    lit,
    make_date,
    to_date,
    trunc,
    year,
)


def timestamp_ntz_literal(text: str) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date-only string is interpreted as midnight."""
    return lit(text).cast("timestamp_ntz")


def date_key(value: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer, or null for null input."""
    return year(value) * 10_000 + F.month(value) * 100 + dayofmonth(value)


def month_start(value: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(value), "month")


def month_name(month: Column | str) -> Column:
    """Return the full English name for a month number."""
    return date_format(make_date(lit(2000), month, lit(15)), "MMMM")


def month_index(value: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(value) * 12 + F.month(value) - 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring time of day."""
    return datediff(to_date(end), to_date(start))


def epoch_seconds(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to whole wall-clock seconds since 1970-01-01."""
    return (col(column) - timestamp_ntz_literal("1970-01-01")).cast("long")
