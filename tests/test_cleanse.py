from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_tables_equal
from tests.made_up import EARLY, LATE, NAN, create_df, collect_sorted_rows, write_source
from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
    ForeignKey,
)
from tillhouse.operators.checks import DataQualityError
from tillhouse.operators.cleanse import clean, validate_rows, require_convertible
from tillhouse.operators.star import build_date_dimension
from tillhouse.shop import DerivedShop, derive_shop
from tillhouse.sources.raw import read_raw


def clean_prices(spark, *versions):
    df = create_df(
        spark,
        PRODUCTS.schema,
        *[(key, 1, 1, price, load_time) for key, price, load_time in versions],
    )
    return dict(
        collect_sorted_rows(clean(df, PRODUCTS, {}).select("product_id", "price"))
    )


def test_deduplication_keeps_latest_row_and_breaks_ties_by_greatest_value(spark):
    versions = [
        (1, 9.0, EARLY),
        (1, 5.0, LATE),
        (2, 5.0, LATE),
        (2, 7.0, LATE),
        (2, None, LATE),
    ]
    assert clean_prices(spark, *versions) == {1: 5, 2: 7}


def test_invalid_latest_row_does_not_fall_back_to_older_version(spark):
    assert clean_prices(
        spark, (1, 5.0, EARLY), (1, -1.0, LATE), (2, -1.0, EARLY), (2, 5.0, LATE)
    ) == {2: 5}


def test_price_is_validated_before_rounding(spark):
    prices = [0.004, NAN, 0.0, None]
    assert clean_prices(
        spark, *[(key, price, LATE) for key, price in enumerate(prices)]
    ) == {0: 0, 1: None}


def test_string_prices_are_compared_numerically(spark):
    schema = PRODUCTS.schema.replace("double", "string")
    prices = [(1, "0.5"), (2, "9"), (2, "12.5"), (3, "N/A")]
    cleaned_df = clean(
        create_df(spark, schema, *[(key, 1, 1, price, LATE) for key, price in prices]),
        PRODUCTS,
        {},
    )
    assert collect_sorted_rows(cleaned_df.select("product_id", "price")) == [
        (1, Decimal("0.5")),
        (2, Decimal("12.5")),
    ]


def test_undeclared_columns_pass_through_in_original_position(spark):
    schema = f"`memo.text` string, {CUSTOMERS.schema}"
    df = create_df(
        spark, schema, ("old", 1, "Ava", "", EARLY), ("new", 1, None, "2021", LATE)
    )
    assert [tuple(row) for row in clean(df, CUSTOMERS, {}).collect()] == [
        ("new", 1, None, date(2021, 1, 1), LATE)
    ]


def test_order_rejection_cascades_to_child_tables(spark, tmp_path):
    source = write_source(
        tmp_path,
        customers=[(1, "Ava", None, EARLY)],
        products=[(1, 1, 1, 2.0, EARLY)],
        orders=[
            (key, customer_id, 1, "N/A", None, EARLY)
            for key, customer_id in [(1, 1), (2, 404), (3, None)]
        ],
        order_items=[(key, key, 1, 3, 1.005, EARLY) for key in (1, 2, 3)],
        payments=[(key, key, 3.0, EARLY) for key in (1, 2, 3)],
        shipments=[(key, key, " LATE ", EARLY) for key in (1, 2, 3)],
        returns=[(key, key, 1.0, EARLY) for key in (1, 2, 3)],
    )
    shop = derive_shop(spark, source)
    assert [
        collect_sorted_rows(shop.silver(feed).select(feed.key))
        for feed in FEEDS.values()
    ] == [[(1,)]] * 7
    assert collect_sorted_rows(shop.fact()) == [
        (1, 1, 1, 1, None, None, 3, Decimal("1.01"), Decimal("3.03"))
    ]


def test_result_is_independent_of_row_order_partitioning_and_duplicates(spark, messy):
    def read_shuffled_with_duplicates(feed):
        return (
            read_raw(spark, messy, feed)
            .union(read_raw(spark, messy, feed))
            .repartition(5)
        )

    assert_tables_equal(
        DerivedShop(spark, read_shuffled_with_duplicates).fact(),
        derive_shop(spark, messy).fact(),
    )


def test_invalid_row_lists_all_rejection_reasons(spark):
    order_items_df = create_df(
        spark, ORDER_ITEMS.schema, (1, 1, 1, 1, 1.0, LATE), (2, None, 2, 0, None, LATE)
    )
    parents = {
        "orders": create_df(spark, "order_id bigint", (1,)),
        "products": create_df(spark, "product_id bigint", (1,)),
    }
    reasons_df = validate_rows(order_items_df, ORDER_ITEMS, parents).select("reasons")
    assert collect_sorted_rows(reasons_df) == [
        ("",),
        ("bad_price,bad_qty,no_order,no_product",),
    ]


def test_strict_conversion_ignores_superseded_rows(spark):
    versions = [(1, 1, 1, "03/15/2021", None, EARLY), (1, 1, 1, None, None, LATE)]
    require_convertible(create_df(spark, ORDERS.schema, *versions), ORDERS)
    with pytest.raises(DataQualityError, match=r"total_price \(1, first at key 5\)"):
        require_convertible(
            create_df(spark, ORDER_ITEMS.schema, (5, 1, 1, 2, 6e7, LATE)), ORDER_ITEMS
        )


def test_new_feed_requires_only_a_feed_definition(spark):
    vouchers = Feed(
        "vouchers",
        {
            "code": "string",
            "customer_id": "bigint",
            "worth": "double",
            "kind": "string",
        },
        positive=("worth",),
        allowed={"kind": ("gift",)},
        money=("worth",),
        foreign_keys=(ForeignKey("customer_id", "customers"),),
    )
    raw_rows = [
        ("A", 1, 2.5, "Gift", LATE),
        ("B", 2, 2.5, "gift", LATE),
        ("C", 1, 2.5, "x", LATE),
    ]
    df = create_df(spark, vouchers.schema, *raw_rows)
    cleaned_df = clean(
        df, vouchers, {"customers": create_df(spark, "customer_id bigint", (1,))}
    )
    assert collect_sorted_rows(cleaned_df) == [("A", 1, Decimal("2.50"), "gift", LATE)]


def test_date_dimension_covers_inclusive_date_range(spark):
    rows_by_date = {
        row[0]: row for row in collect_sorted_rows(build_date_dimension(spark))
    }
    assert (len(rows_by_date), min(rows_by_date), max(rows_by_date)) == (
        1492,
        date(2020, 1, 1),
        date(2024, 1, 31),
    )
    assert rows_by_date[date(2020, 2, 29)][1:] == (
        2020,
        2,
        29,
        "February",
        "Saturday",
        1,
        "2020-02",
    )
    with pytest.raises(ValueError, match="before its start"):
        build_date_dimension(spark, date(2021, 1, 2), date(2021, 1, 1))
