from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.made_up import INF, NAN, create_df
from tillhouse.functions.dates import month_key, parse_date
from tillhouse.functions.money import line_total, safe_divide, to_money
from tillhouse.functions.text import is_one_of, is_positive


def evaluate(spark, function, dtype, values):
    df = create_df(spark, f"value {dtype}", *[(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps_to_expected(spark, function, dtype, cases):
    assert dict(zip(cases, evaluate(spark, function, dtype, cases))) == cases


def test_to_money_rounds_half_up_and_returns_null_on_overflow(spark):
    cases = {
        1.005: Decimal("1.01"),
        0.004: Decimal("0.00"),
        99999999.994: Decimal("99999999.99"),
    }
    assert_maps_to_expected(
        spark,
        to_money,
        "double",
        cases | dict.fromkeys([99999999.995, 1e300, NAN, INF, None]),
    )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 99_999_999_000), min_size=50, max_size=200))
def test_to_money_rounds_decimal_representation(spark, thousandths):
    amounts = [value / 1000 for value in thousandths]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(spark, to_money, "double", amounts) == expected


def test_line_total_multiplies_rounded_price(spark):
    cases = {1.005: Decimal("3.03"), 4e7: None, NAN: None}
    assert_maps_to_expected(
        spark, lambda price: line_total(F.lit(3), to_money(price)), "double", cases
    )


def test_safe_divide_preserves_precision_and_returns_null_for_zero_divisor(spark):
    assert_maps_to_expected(
        spark,
        lambda divisor: safe_divide(F.lit(1), divisor),
        "decimal(20,2)",
        {Decimal(3): 1 / 3, Decimal(0): None},
    )


def test_parse_date_accepts_partial_dates_whitespace_and_time_suffixes(spark):
    date_strings = [
        "2021-03-05",
        "2021-3-5",
        "\t2021-03-05 \n",
        "2021-03-05T9",
        "2021-03-05 x",
    ]
    cases = dict.fromkeys(date_strings, date(2021, 3, 5))
    assert_maps_to_expected(
        spark,
        parse_date,
        "string",
        cases | {"2021-3": date(2021, 3, 1), "2021": date(2021, 1, 1)},
    )


def test_parse_date_returns_null_for_invalid_strings(spark):
    invalid_dates = [
        "03/15/2021",
        "2021-02-30",
        "0000-00-00",
        "",
        None,
        "+2021-03-05",
        "02021-03-05",
        "\u00a02021-03-05",
    ]
    assert_maps_to_expected(spark, parse_date, "string", dict.fromkeys(invalid_dates))


def test_parse_date_truncates_timestamps(spark):
    cases = {datetime(2021, 12, 31, 23, 59): "2021-12", None: None}
    assert_maps_to_expected(
        spark, lambda value: month_key(parse_date(value)), "timestamp_ntz", cases
    )


def test_validation_predicates_never_return_null(spark):
    assert_maps_to_expected(
        spark,
        is_positive,
        "double",
        {0.004: True, NAN: True, 0.0: False, -1.0: False, None: False},
    )
    status_cases = {
        " Late ": True,
        "\tlate": False,
        "late\u00a0": False,
        "": False,
        None: False,
    }
    assert_maps_to_expected(
        spark, lambda text: is_one_of(text, ["late"]), "string", status_cases
    )
