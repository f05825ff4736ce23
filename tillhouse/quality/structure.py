"""Row count, null, uniqueness and join cardinality reports for the load history in ``source``.

See ``tillhouse.operators.checks`` for versions of these checks that raise on failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.operators.checks import (
    join_report,
    null_report,
    row_count_report,
    uniqueness_report,
)
from tillhouse.operators.frames import prepend_literal_columns, union_by_name
from tillhouse.operators.star import FACT_COLUMNS
from tillhouse.shop import Source, derive_shop, open_shop
from tillhouse.sources.raw import read_history, read_raw

# Foreign keys often assumed to be unique: one payment per order, one return per order item.
_ASSUMED_UNIQUE_KEYS = (("payments", "order_id"), ("returns", "order_item_id"))


def feed_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report each feed's raw row count and whether it is non-empty."""
    return union_by_name(
        prepend_literal_columns(row_count_report(df), table_name=name)
        for name, df in read_history(spark, source).items()
    )


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report each feed column's null count and not-null check result. Empty strings and NaN don't count as null."""
    return union_by_name(
        prepend_literal_columns(
            null_report(df, list(FEEDS[name].columns)), table_name=name
        )
        for name, df in read_history(spark, source).items()
    )


def fact_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each fact table column, which indicate unparseable dates and amounts."""
    return null_report(open_shop(spark, source).fact(), FACT_COLUMNS)


def key_uniqueness_check(spark: SparkSession, source: str) -> DataFrame:
    """Check the uniqueness of each raw feed's key, two assumed-unique foreign keys and the silver product key."""
    history = read_history(spark, source)
    key_columns = [
        *[(feed.name, feed.key) for feed in FEEDS.values()],
        *_ASSUMED_UNIQUE_KEYS,
    ]
    checks = [(f"raw_{name}", history[name], column) for name, column in key_columns]
    checks.append(
        ("silver_products", derive_shop(spark, source).silver(PRODUCTS), PRODUCTS.key)
    )
    return union_by_name(
        prepend_literal_columns(
            uniqueness_report(df, column), table_name=name, column_name=column
        )
        for name, df, column in checks
    )


def star_key_uniqueness(spark: SparkSession, source: Source) -> DataFrame:
    """Check key uniqueness in the fact table and the product and customer dimensions."""
    shop = open_shop(spark, source)
    tables = {
        "fact_order_items": shop.fact(),
        "dim_products": shop.products(),
        "dim_customers": shop.customers(),
    }
    return union_by_name(
        prepend_literal_columns(uniqueness_report(df, df.columns[0]), table_name=name)
        for name, df in tables.items()
    )


def join_row_count_check(spark: SparkSession, source: str) -> DataFrame:
    """Count the order items that a join to orders would drop or duplicate, in the raw and silver layers."""
    shop = derive_shop(spark, source)
    layers = {
        "raw": (read_raw(spark, source, ORDER_ITEMS), read_raw(spark, source, ORDERS)),
        "silver": (shop.silver(ORDER_ITEMS), shop.silver(ORDERS)),
    }
    return union_by_name(
        prepend_literal_columns(join_report(*tables, "order_id"), layer=layer)
        for layer, tables in layers.items()
    )


def raw_join_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that joining the raw tables on each foreign key would drop or duplicate."""
    history = read_history(spark, source)
    return union_by_name(
        prepend_literal_columns(
            join_report(history[feed.name], history[fk.parent], fk.column),
            child_table=feed.name,
            fk_column=fk.column,
        )
        for feed in FEEDS.values()
        for fk in feed.foreign_keys
    )
