"""Preview individual pipeline steps, each run in isolation on a feed's full load history in ``source``.

Use these to debug unexpected values in the star schema. Each shows the effect of one step, with raw and
transformed values side by side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import (
    CUSTOMERS,
    LOAD_TIME,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
)
from tillhouse.functions.dates import date_names, date_parts, month_key, parse_date
from tillhouse.functions.money import to_money
from tillhouse.functions.text import normalize
from tillhouse.operators import star
from tillhouse.operators.checks import value_counts
from tillhouse.operators.cleanse import normalize_values, latest, passes_rules
from tillhouse.operators.joins import lookup_join, filter_with_parent
from tillhouse.plans.bronze import stamp
from tillhouse.plans.gold import DEFAULT_CALENDAR, publish_calendar
from tillhouse.plans.star_sql import run_sql
from tillhouse.shop import derive_shop
from tillhouse.sources.raw import BACKFILL_CUTS, loaded_before, read_raw
from tillhouse.sources.warehouse import Warehouse

ORDERS_BY_SIGNUP_MONTH = """
SELECT c.signup_month, count(*) AS order_count, min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM silver_orders o JOIN dim_customers c USING (customer_id)
GROUP BY c.signup_month
"""


def latest_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record for each order item, with its row count before deduplication."""
    return latest(
        read_raw(spark, source, ORDER_ITEMS),
        ORDER_ITEMS,
        F.count("*").alias("loaded_rows"),
    )


def positive_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return raw order items with a positive price and quantity."""
    return read_raw(spark, source, ORDER_ITEMS).filter(passes_rules(ORDER_ITEMS))


def allowed_shipments(spark: SparkSession, source: str) -> DataFrame:
    """Return raw shipments with an allowed status, preserving its original spelling."""
    return read_raw(spark, source, SHIPMENTS).filter(passes_rules(SHIPMENTS))


def status_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw shipment status with its row count and normalized value."""
    return value_counts(read_raw(spark, source, SHIPMENTS), "status").withColumn(
        "normalized", normalize("status")
    )


def parsed_order_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw order's date string alongside the parsed date."""
    return read_raw(spark, source, ORDERS).select(
        "order_id",
        F.col("order_date").alias("date_text"),
        parse_date(F.col("order_date")).alias("order_date"),
    )


def order_months(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw order with the month partition its items would be written to."""
    return parsed_order_dates(spark, source).withColumn(
        "order_month", month_key("order_date")
    )


def order_date_parts(spark: SparkSession, source: str) -> DataFrame:
    """Return the year, month, day and quarter of each raw order."""
    return parsed_order_dates(spark, source).withColumns(date_parts("order_date"))


def order_date_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the month and weekday names of each raw order."""
    return parsed_order_dates(spark, source).withColumns(date_names("order_date"))


def rounded_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw payment amount before and after conversion to the money type."""
    return read_raw(spark, source, PAYMENTS).select(
        "payment_id", "amount", to_money(F.col("amount")).alias("money")
    )


def line_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw order item's quantity, rounded price and total, including items that fail validation."""
    order_items_df = normalize_values(read_raw(spark, source, ORDER_ITEMS), ORDER_ITEMS)
    return order_items_df.select("order_item_id", "qty", "price", "total_price")


def customer_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return every raw customer record as it would appear in the customer dimension."""
    return star.build_customer_dimension(
        normalize_values(read_raw(spark, source, CUSTOMERS), CUSTOMERS)
    )


def products_with_load_time(
    spark: SparkSession, source: str, load_time: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return raw products as if reloaded at ``load_time``, keeping the original timestamp as ``first_loaded_at``."""
    return stamp(
        read_raw(spark, source, PRODUCTS).withColumnRenamed(
            LOAD_TIME, "first_loaded_at"
        ),
        load_time,
    )


def payments_of_known_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return raw payments that match any raw order, whether or not the order is valid."""
    order_ids_df = read_raw(spark, source, ORDERS).select("order_id").distinct()
    return filter_with_parent(
        read_raw(spark, source, PAYMENTS), order_ids_df, "order_id"
    )


def ordering_customers(spark: SparkSession, source: str) -> DataFrame:
    """Count raw order rows per customer ID, including null."""
    return value_counts(read_raw(spark, source, ORDERS), "customer_id")


def lines_with_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return raw order items that match a cleaned order, with that order's customer and date."""
    orders_df = (
        derive_shop(spark, source)
        .silver(ORDERS)
        .select("order_id", "customer_id", "order_date")
    )
    return lookup_join(read_raw(spark, source, ORDER_ITEMS), orders_df, "order_id")


def load_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Build a date dimension spanning the first to the last load date of the orders feed."""
    load_date = F.to_date(LOAD_TIME)
    date_range_df = read_raw(spark, source, ORDERS).agg(
        F.min(load_date).alias("first"), F.max(load_date).alias("last")
    )
    return star.add_calendar_attributes(
        date_range_df.select(star.explode_date_range("first", "last").alias("date"))
    )


def calendar_with_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension and return it with daily counts of cleaned orders."""
    warehouse = Warehouse(spark, target)
    publish_calendar(warehouse, *DEFAULT_CALENDAR)
    order_counts_df = value_counts(
        derive_shop(spark, source).silver(ORDERS), "order_date"
    ).toDF("date", "order_count")
    return (
        warehouse.read("dim_date")
        .join(order_counts_df, "date", "left")
        .fillna({"order_count": 0})
    )


def orders_by_signup_month(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders by customer signup month, running SQL over cleaned DataFrames without writing tables."""
    shop = derive_shop(spark, source)
    tables = {"silver_orders": shop.silver(ORDERS), "dim_customers": shop.customers()}
    return run_sql(spark, ORDERS_BY_SIGNUP_MONTH, tables)


def stored_returns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write raw returns to a table and read it back by name."""
    return _write_and_read_table(
        Warehouse(spark, target), "copy_returns", read_raw(spark, source, RETURNS)
    )


def replaced_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write an earlier snapshot of raw customers to a table, then overwrite it with the current snapshot."""
    warehouse = Warehouse(spark, target)
    customers_df = read_raw(spark, source, CUSTOMERS)
    warehouse.replace("copy_customers", loaded_before(customers_df, BACKFILL_CUTS[0]))
    return _write_and_read_table(warehouse, "copy_customers", customers_df)


def shipments_by_load_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write raw shipments to a table partitioned by load month."""
    shipments_df = read_raw(spark, source, SHIPMENTS).withColumn(
        "load_month", month_key(F.to_date(LOAD_TIME))
    )
    return _write_and_read_table(
        Warehouse(spark, target),
        "copy_shipments",
        shipments_df,
        partition_by="load_month",
    )


def clustered_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the latest record per payment to a table clustered by key, so each file holds a sorted key range."""
    payments_df = latest(read_raw(spark, source, PAYMENTS), PAYMENTS)
    return _write_and_read_table(
        Warehouse(spark, target), "copy_payments", payments_df, cluster_by="payment_id"
    )


def _write_and_read_table(
    warehouse: Warehouse, table_name: str, df: DataFrame, **write_options: str
) -> DataFrame:
    warehouse.replace(table_name, df, **write_options)
    return warehouse.read(table_name)
