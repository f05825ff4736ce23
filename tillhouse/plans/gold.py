"""Gold layer: build the star schema from stored silver tables, validating before each write.

Functions that take a ``source`` first build the silver tables they need from the load history in that
directory. All tables are written under ``target``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STAR_FEEDS
from tillhouse.operators import star
from tillhouse.operators.checks import (
    DataQualityError,
    require_join_preserves_row_count,
    require_unique,
    uniqueness_report,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_sets import key_bit
from tillhouse.plans.layers import (
    TableOutcome,
    Step,
    money_total,
    run_layer,
    run_report,
)
from tillhouse.plans.silver import store_silver
from tillhouse.sources.store import TableStore

FACT = "fact_order_items"
SALES_REPORTING = "sales_reporting"
GOLD_TABLES = (FACT, "dim_products", "dim_customers", "dim_date")
DEFAULT_CALENDAR = (star.CALENDAR_START, star.CALENDAR_END)

_MONTH_KEYS = ("order_month", "signup_month", "year_month")


def build_star_tables(read_silver: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Build the fact table and the product and customer dimensions, each with its key as the first column.

    ``read_silver`` returns the silver DataFrame for a feed name.
    """
    return {
        FACT: star.build_order_items_fact(
            read_silver("order_items"), read_silver("orders")
        ),
        "dim_products": star.build_product_dimension(read_silver("products")),
        "dim_customers": star.build_customer_dimension(read_silver("customers")),
    }


def publish_fact(store: TableStore) -> int:
    """Overwrite the fact table, partitioned by month. Fail if joining orders would drop or duplicate order items."""
    order_items_df = store.read("silver_order_items")
    orders_df = store.read("silver_orders")
    row_count = require_join_preserves_row_count(order_items_df, orders_df, "order_id")
    store.replace(
        FACT,
        star.build_order_items_fact(order_items_df, orders_df),
        partition_by="order_month",
    )
    return row_count


def publish_products(store: TableStore) -> int:
    """Overwrite the product dimension, clustered by key. Fail on duplicate keys."""
    return _publish_dimension(
        store,
        "dim_products",
        star.build_product_dimension(store.read("silver_products")),
        "product_id",
    )


def publish_customers(store: TableStore) -> int:
    """Overwrite the customer dimension, clustered by key. Fail on duplicate keys."""
    return _publish_dimension(
        store,
        "dim_customers",
        star.build_customer_dimension(store.read("silver_customers")),
        "customer_id",
    )


def publish_calendar(store: TableStore, start: date, end: date) -> int:
    """Overwrite the date dimension with one row per day from ``start`` to ``end``, inclusive."""
    store.replace("dim_date", star.build_date_dimension(store.spark, start, end))
    return (end - start).days + 1


def _publish_dimension(
    store: TableStore, table_name: str, df: DataFrame, key: str
) -> int:
    row_count = require_unique(df, key)
    store.replace(table_name, df, cluster_by=key)
    return row_count


def dimension_steps(store: TableStore, calendar: tuple[date, date]) -> dict[str, Step]:
    """Return the steps that overwrite the three dimension tables."""
    return {
        "dim_products": partial(publish_products, store),
        "dim_customers": partial(publish_customers, store),
        "dim_date": partial(publish_calendar, store, *calendar),
    }


def build_gold(
    store: TableStore, calendar: tuple[date, date] = DEFAULT_CALENDAR
) -> list[TableOutcome]:
    """Overwrite all four gold tables. A failed check blocks only that table, but fails the run at the end."""
    return run_layer(
        store.spark,
        "gold",
        {FACT: partial(publish_fact, store), **dimension_steps(store, calendar)},
    )


def publish_sales(store: TableStore) -> int:
    """Overwrite the denormalized reporting table, partitioned by month. Fail if a dimension join fans out.

    Fact rows are left-joined to the product, customer and date dimensions, so unmatched rows get null attributes.
    """
    sales_df = fact_df = store.read(FACT)
    dimensions = {
        "product_id": store.read("dim_products").withColumnRenamed(
            "price", "list_price"
        ),
        "customer_id": store.read("dim_customers"),
        "order_date": store.read("dim_date").withColumnRenamed("date", "order_date"),
    }
    # Only dimensions with duplicate keys can change the row count, so the check avoids joining the others again.
    count_check_df = fact_df
    for join_key, dimension_df in dimensions.items():
        sales_df = lookup_join(sales_df, dimension_df, join_key, "left")
        if not uniqueness_report(dimension_df, join_key).first().passed:
            count_check_df = lookup_join(count_check_df, dimension_df, join_key, "left")
    expected_count = fact_df.count()
    actual_count = count_check_df.count()
    if actual_count != expected_count:
        message = f"the dimensions turn {expected_count} fact rows into {actual_count}"
        raise DataQualityError(
            "row_count", message, expected_rows=expected_count, actual_rows=actual_count
        )
    store.replace(SALES_REPORTING, sales_df, partition_by="order_month")
    return actual_count


def sales_reporting_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the star schema, then write and return the denormalized sales reporting table."""
    warehouse = store_silver(spark, source, target, *STAR_FEEDS)
    build_gold(warehouse)
    publish_sales(warehouse)
    return warehouse.read(SALES_REPORTING)


def gold_run(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the star schema and report each table's row count, distinct key and month counts, and monetary total."""
    warehouse = store_silver(spark, source, target, *STAR_FEEDS)
    return run_report(warehouse, build_gold(warehouse), _profile_table).select(
        "table_name", "status", "row_count", "distinct_keys", "months", "money_total"
    )


def _profile_table(table: DataFrame) -> DataFrame:
    month_count: Column = F.lit(None)
    for month_column in set(_MONTH_KEYS) & set(table.columns):
        month_count = table.agg(F.count_distinct(month_column)).scalar()
    metrics_df = table.agg(F.count("*").alias("row_count"), money_total(table))
    return metrics_df.withColumns(
        {
            "distinct_keys": _count_distinct_keys(table).scalar(),
            "months": month_count.cast("bigint"),
        }
    )


def _count_distinct_keys(table: DataFrame) -> DataFrame:
    """Return the exact distinct count of the first column, using 64-bit bitmaps for integer keys."""
    key = table.columns[0]
    if not isinstance(table.schema[key].dataType, IntegralType):
        return table.agg(F.count_distinct(key))
    bitmaps_df = table.groupBy(F.shiftright(key, 6)).agg(
        F.bit_or(key_bit(key)).alias("bits")
    )
    return bitmaps_df.agg(F.zeroifnull(F.sum(F.bit_count("bits"))))


def fact_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the fact table: one row per cleaned order item, with its order's customer, date and month."""
    warehouse = store_silver(spark, source, target, ORDERS, ORDER_ITEMS)
    publish_fact(warehouse)
    return warehouse.read(FACT)


def dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the product dimension, including products without sales."""
    warehouse = store_silver(spark, source, target, PRODUCTS)
    publish_products(warehouse)
    return warehouse.read("dim_products")


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the customer dimension, including customers without orders."""
    warehouse = store_silver(spark, source, target, CUSTOMERS)
    publish_customers(warehouse)
    return warehouse.read("dim_customers")
