from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, month

from tallymart.functions import dates, labels, money
from tests.support import make_df, rows_of

amounts = st.decimals(min_value=-(10**15), max_value=10**15, places=6)


def to_cents(value: Fraction) -> Fraction:
    magnitude = Fraction(int(abs(value) * 100 + Fraction(1, 2)), 100)
    return -magnitude if value < 0 else magnitude


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=20, max_size=40))
@example(
    [(Decimal(1_234_496), Decimal(10_000_000)), (Decimal("123449996"), Decimal(10**9))]
)
@example(
    [(Decimal(1), Decimal(200)), (Decimal(-1), Decimal(200)), (Decimal(1), Decimal(0))]
)
@example([(Decimal(10**15), Decimal("0.000001"))])
def test_quotients_and_percentages_avoid_double_rounding(spark, pairs):
    a, b = col("a"), col("b")
    df = make_df(spark, pairs, "a decimal(38,6), b decimal(38,6)")
    result_df = df.select(a, b, money.rounded_quotient(a, b), money.percent(a, b))
    for numerator, denominator, *actual in rows_of(result_df):
        if denominator == 0:
            assert actual == [None, None]
        else:
            exact = Fraction(numerator) / Fraction(denominator)
            assert list(map(Fraction, actual)) == [
                to_cents(exact),
                to_cents(exact * 100),
            ]


def test_round_to_cents_rounds_half_away_from_zero(spark):
    values = [(Decimal(text),) for text in ("2.005", "-2.005", "2.004999", "0.125")]
    rounded_df = make_df(spark, values, "a decimal(19,6)").select(
        money.round_to_cents("a").cast("string")
    )
    assert rows_of(rounded_df) == [("2.01",), ("-2.01",), ("2.00",), ("0.13",)]


def test_date_parts_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    parts_df = make_df(spark, [(dst_gap_time,), (None,)], "at timestamp_ntz").select(
        dates.date_key("at"),
        dates.month_start("at"),
        dates.month_name(month("at")),
        dates.epoch_seconds("at"),
    )
    seconds = (dst_gap_time - datetime(1970, 1, 1)).total_seconds()
    assert rows_of(parts_df) == [
        (20230312, date(2023, 3, 1), "March", seconds),
        (None,) * 4,
    ]


def test_account_code_keeps_last_eight_digits(spark):
    ids_df = make_df(spark, [(7,), (123456789,), (None,)], "id bigint")
    codes = rows_of(ids_df.select(labels.account_code("id")))
    assert codes == [("AW00000007",), ("AW23456789",), (None,)]


def test_full_name_omits_separator_only_for_null_middle_name(spark):
    parts = [
        ("A", "B", "C"),
        ("A", None, "C"),
        ("A", "", "C"),
        (None, "B", "C"),
        (None,) * 3,
    ]
    names_df = make_df(spark, parts, "a string, b string, c string").select(
        labels.full_name(*"abc")
    )
    assert rows_of(names_df) == [("A B C",), ("A C",), ("A  C",), (" B C",), (" ",)]
