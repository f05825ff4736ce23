"""Reports on orders and their lines, payments, shipments and refunds.

Each child table is pre-aggregated per order, so joins are one-to-one. This prevents double counting and
reduces skewed orders before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import (
    LOAD_TIME,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENT_STATUSES,
    SHIPMENTS,
)
from tillhouse.functions.dates import month_key
from tillhouse.functions.money import MONEY_TOTAL, money_or_zero, safe_divide, sum_money
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import add_preceding_aggregates
from tillhouse.shop import Shop, Source, open_shop


def order_totals(shop: Shop, how: str = "inner") -> DataFrame:
    """Return silver orders with ``line_count``, ``units`` and ``revenue``. ``how="left"`` keeps those without lines."""
    totals = (
        shop.silver(ORDER_ITEMS, ORDERS)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("qty").alias("units"),
            sum_money("total_price").alias("revenue"),
        )
    )
    return shop.silver(ORDERS).join(totals, "order_id", how)


def with_refunds(order_lines: DataFrame, shop: Shop, how: str = "left") -> DataFrame:
    """Add ``return_count`` and ``refunded`` to order lines; both are null for a line without returns."""
    refunds = (
        shop.silver(RETURNS, ORDER_ITEMS)
        .groupBy("order_item_id")
        .agg(F.count("*").alias("return_count"), sum_money("refund").alias("refunded"))
    )
    return order_lines.join(refunds, "order_item_id", how)


def count_shipments_per_order(shop: Shop) -> DataFrame:
    """Count shipments by status per ``order_id``. The result is meant to be joined to silver orders."""
    counts = [
        F.count_if(F.col("status") == status).alias(status)
        for status in SHIPMENT_STATUSES
    ]
    return (
        shop.silver(SHIPMENTS, ORDERS)
        .groupBy("order_id")
        .agg(F.count("*").alias("shipment_count"), *counts)
    )


def order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per silver order with its sales, payment, refund and shipment totals.

    ``delivery`` is the order's worst shipment status (late, then shipped, then delivered), or "none".
    """
    shop = open_shop(spark, source)
    sales_totals = (
        with_refunds(shop.silver(ORDER_ITEMS, ORDERS), shop)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("qty").alias("units"),
            F.sum("total_price").alias("revenue"),
            F.sum("return_count").alias("return_count"),
            F.sum("refunded").alias("refunded"),
        )
    )
    payments_by_order = shop.silver(PAYMENTS, ORDERS).groupBy("order_id")
    payment_totals = payments_by_order.agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("paid")
    )
    orders = shop.silver(ORDERS)
    for totals in (sales_totals, payment_totals, count_shipments_per_order(shop)):
        orders = orders.join(totals, "order_id", "left")
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("units").alias("units"),
        money_or_zero("revenue").alias("revenue"),
        F.zeroifnull("payment_count").alias("payment_count"),
        money_or_zero("paid").alias("paid"),
        F.zeroifnull("return_count").alias("return_count"),
        money_or_zero("refunded").alias("refunded"),
        F.zeroifnull("shipment_count").alias("shipment_count"),
        first_matching_label(
            {status: F.col(status) > 0 for status in ("late", "shipped", "delivered")},
            "none",
        ).alias("delivery"),
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose total payments do not exactly match the total of their lines.

    ``finding`` is the first match among no_lines, unpaid, underpaid, double_charged (two payments of the
    same amount) and overpaid.
    """
    shop = open_shop(spark, source)
    payments = (
        shop.silver(PAYMENTS, ORDERS)
        .groupBy("order_id", "amount")
        .agg(F.count("amount").alias("times"), F.sum("amount").alias("subtotal"))
        .groupBy("order_id")
        .agg(
            F.sum("subtotal").alias("received"),
            F.bool_or(F.col("times") > 1).alias("twice"),
        )
    )
    amount_due = money_or_zero("revenue")
    amount_paid = money_or_zero("received")
    finding_conditions = {
        "no_lines": F.isnull("line_count"),
        "unpaid": F.isnull("twice"),
        "underpaid": amount_paid < amount_due,
        "double_charged": F.col("twice"),
    }
    return (
        order_totals(shop, "left")
        .join(payments, "order_id", "left")
        .filter(amount_due != amount_paid)
        .select(
            "order_id",
            amount_due.alias("due"),
            amount_paid.alias("paid"),
            (amount_paid - amount_due).cast(MONEY_TOTAL).alias("difference"),
            first_matching_label(finding_conditions, "overpaid").alias("finding"),
        )
    )


def over_refunded_items(spark: SparkSession, source: Source) -> DataFrame:
    """Find over-refunded lines and the first return, in load order, that took cumulative refunds above the price."""
    shop = open_shop(spark, source)
    line_cols = ["order_item_id", "order_id", "total_price", "return_count", "refunded"]
    over_refunded_lines = (
        with_refunds(shop.silver(ORDER_ITEMS), shop, "inner")
        .filter("refunded > total_price")
        .select(*line_cols)
    )
    returns = lookup_join(
        shop.silver(RETURNS, ORDER_ITEMS), over_refunded_lines, "order_item_id"
    )
    running_refunds = add_preceding_aggregates(
        returns,
        [LOAD_TIME, "return_id"],
        {"earlier": F.col("refund")},
        group=["order_item_id"],
    )
    # Refunds are non-negative, so exactly one return per line crosses the threshold.
    return running_refunds.filter(
        "earlier <= total_price AND earlier + refund > total_price"
    ).select(
        *line_cols,
        (F.col("refunded") - F.col("total_price")).cast(MONEY_TOTAL).alias("excess"),
        F.col("return_id").alias("crossing_return_id"),
    )


def shipment_status_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders, unshipped orders and shipments by status for each store and month.

    ``late_rate`` excludes in-transit shipments, whose outcome is unknown, to avoid understating the rate.
    """
    shop = open_shop(spark, source)
    return (
        shop.silver(ORDERS)
        .join(count_shipments_per_order(shop), "order_id", "left")
        .groupBy("store_id", month_key("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.isnull("shipment_count")).alias("unshipped_orders"),
            *[
                F.zeroifnull(F.sum(status)).alias(status)
                for status in SHIPMENT_STATUSES
            ],
        )
        .withColumn(
            "late_rate", safe_divide("late", F.col("late") + F.col("delivered"))
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate p50, p90 and p99 and the maximum order value per store, excluding orders without lines."""
    quantiles = F.percentile_approx("revenue", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        order_totals(open_shop(spark, source))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("order_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("revenue").alias("max_value"),
        )
    )
