"""Expressions that format codes, names and labels for the published tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, right, when

from tallymart import conventions


def account_code(customer_id: str) -> Column:
    """Return the prefix plus the zero-padded id's last eight digits. Longer ids can collide."""
    width = conventions.ACCOUNT_DIGITS
    padded = concat(lit("0" * width), col(customer_id).cast("string"))
    return concat(lit(conventions.ACCOUNT_PREFIX), right(padded, lit(width)))


def full_name(first: str, middle: str, last: str) -> Column:
    """Concatenate name parts with spaces.

    A null middle name is skipped. A null first or last name becomes an empty string, so its
    separator is kept.
    """
    return concat_ws(" ", coalesce(first, lit("")), middle, coalesce(last, lit("")))


def channel_label(online_order_flag: str) -> Column:
    """Return the reseller channel if the flag is false, or the internet channel if true or null."""
    is_offline = ~col(online_order_flag)
    return when(is_offline, conventions.RESELLER_CHANNEL).otherwise(
        conventions.INTERNET_CHANNEL
    )


def payment_label(card_type: str) -> Column:
    """Return the card type, or the non-card payment label if it is null."""
    return coalesce(card_type, lit(conventions.NO_CARD))


def color_label(color: str) -> Column:
    """Return the color, or the default label if it is null."""
    return coalesce(color, lit(conventions.NO_COLOR))
