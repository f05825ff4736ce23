"""Star schema builders: one fact table at order line grain, and three dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_names, date_parts, month_key
from tillhouse.operators.joins import lookup_join

# Inclusive date range of the reporting calendar.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2024, 1, 31)

# Published columns of the fact table and the date dimension.
FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "order_month",
    "qty",
    "price",
    "total_price",
)
CALENDAR_COLUMNS = (
    "date",
    "year",
    "month",
    "day",
    "month_name",
    "day_name",
    "quarter",
    "year_month",
)


def build_order_items_fact(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich each order line with its order's customer, date and month. The price is the one charged on the line."""
    order_headers = orders.select(
        "order_id",
        "customer_id",
        "order_date",
        month_key("order_date").alias("order_month"),
    )
    return lookup_join(order_items, order_headers, "order_id").select(*FACT_COLUMNS)


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension, with list prices."""
    return products.select("product_id", "category_id", "supplier_id", "price")


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, with the signup month."""
    return customers.select(
        "customer_id",
        "city",
        "signup_date",
        month_key("signup_date").alias("signup_month"),
    )


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension. It is independent of the fact table, so it includes days without sales."""
    if start > end:
        raise ValueError(f"the calendar ends on {end}, before its start on {start}")
    return add_calendar_attributes(
        spark.range(0, 1, 1, 1).select(
            explode_date_range(F.lit(start), F.lit(end)).alias("date")
        )
    )


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end))


def add_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive calendar attributes from the ``date`` column."""
    attributes = {
        **date_parts("date"),
        **date_names("date"),
        "year_month": month_key("date"),
    }
    return dates.withColumns(attributes).select(*CALENDAR_COLUMNS)
