"""Fast paths skip expensive conversions and match the slow-path results. Edge cases use synthetic data."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import functions as F

from tests.made_up import INF, NAN, create_df, collect_sorted_rows
from tillhouse.feeds import PAYMENTS, SHIPMENTS
from tillhouse.functions import dates, money, text
from tillhouse.operators import cleanse


def never(*_):
    return F.raise_error("the costly way was taken")


def test_whole_cent_amounts_skip_string_cast(spark, monkeypatch):
    for module in (money, cleanse):
        monkeypatch.setattr(module, "to_money", never)
    df = spark.range(-9_999_999_999, 10**10, 99_991).selectExpr(
        "id", "id / 100 AS amount"
    )
    assert (
        cleanse.normalize_values(df, PAYMENTS)
        .filter("NOT amount * 100 <=> id")
        .isEmpty()
    )


def test_double_to_money_conversion_matches_cast(spark):
    edge_cases = [
        0.0,
        0.004,
        0.005,
        0.1 + 0.2,
        1.005,
        17.49,
        99_999_999.99,
        99_999_999.995,
        1e8,
        1e19,
        1e308,
        INF,
        NAN,
    ]
    amounts = [
        sign * math.nextafter(value, toward)
        for value in edge_cases
        for toward in (-INF, value, INF)
        for sign in (1, -1)
    ]
    df = create_df(spark, "amount double", (None,), *[(amount,) for amount in amounts])
    df = df.union(spark.range(100_000).selectExpr("id / 1000")).withColumn(
        "cast", money.to_money(F.col("amount"))
    )
    converted_df = cleanse.normalize_values(df, PAYMENTS)
    assert (
        dict(converted_df.dtypes)["amount"] == money.MONEY
        and converted_df.filter("NOT amount <=> `cast`").isEmpty()
    )


def test_iso_dates_are_parsed_without_regex(spark, monkeypatch):
    monkeypatch.setattr(dates, "_DATE_TEXT", "matches no date")
    dates_df = spark.range(3000).selectExpr(
        "date_add(DATE '2019-01-01', int(id)) AS day"
    )
    assert (
        dates_df.filter(
            dates.parse_date(F.col("day").cast("string")) == F.col("day")
        ).count()
        == 3000
    )


def test_parse_date_matches_regex_validated_cast(spark):
    prefixes = ["", " ", "+", "-", "\x01", "0"]
    years = ["202", "2023", "2-23", "20 3", "2\u066023"]
    months = ["", "-", "-3", "-03", "-003", "-13"]
    days = ["", "-", "-5", "-05", "-005", "-32"]
    suffixes = [
        "",
        " ",
        "\n",
        "\x01",
        "\x7f",
        "\x011",
        "\t1",
        "-1",
        "T",
        "T1",
        "t1",
        " 10:30",
        " \n1",
    ]
    df = create_df(
        spark,
        "text string",
        *[
            ("".join(parts),)
            for parts in product(prefixes, years, months, days, suffixes)
        ],
    )
    expected = F.when(
        F.col("text").rlike(dates._DATE_TEXT), F.col("text").try_cast("date")
    )
    assert df.filter(~dates.parse_date(F.col("text")).eqNullSafe(expected)).isEmpty()


def test_canonical_statuses_skip_normalization(spark, monkeypatch):
    monkeypatch.setattr(text, "normalize", never)
    df = create_df(spark, "status string", ("late",), ("shipped",))
    assert collect_sorted_rows(
        cleanse.normalize_values(df.filter(cleanse.passes_rules(SHIPMENTS)), SHIPMENTS)
    ) == [("late",), ("shipped",)]


def test_normalize_word_matches_normalize_for_any_expected_words(spark):
    df = create_df(
        spark,
        "word string",
        *[(word,) for word in ["late", " late", "LATE", "late\t", "Lost", "", None]],
    )
    for expected_words in ([], ["late"], ["LATE", " late"]):
        assert df.filter(
            ~text.normalize_word(F.col("word"), expected_words).eqNullSafe(
                text.normalize("word")
            )
        ).isEmpty()
