"""Exact decimal arithmetic that rounds only the final result."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod

MONEY_TYPE = "decimal(38,2)"
EXACT_COST_TYPE = "decimal(38,4)"
EXACT_AMOUNT_TYPE = "decimal(38,6)"


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places using HALF_UP (ties away from zero)."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, e.g. for sums and counts with no matching rows."""
    return coalesce(value, lit(0))


def truncated_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and truncate toward zero to `scale` decimal places. A zero divisor yields null."""
    scaled_dividend = dividend * 10**scale
    scaled_quotient = try_divide(
        scaled_dividend - try_mod(scaled_dividend, divisor), divisor
    )
    return scaled_quotient.cast("decimal(32,0)") * lit(Decimal(1).scaleb(-scale))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to two decimal places, or null if the divisor is zero.

    Spark rounds high-precision decimal division to six places, so rounding again would turn
    12.3449996 into 12.35. The quotient is truncated first to avoid this double rounding.
    """
    return round_to_cents(truncated_quotient(dividend, divisor, 3))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to two decimal places. A zero total yields null."""
    return rounded_quotient(part * 100, total)


def rounded_mean(value: Column | str) -> Column:
    """Aggregate non-null values to their exact mean, rounded to two decimal places."""
    return rounded_quotient(F.sum(value), count(value))
