"""Reports that depend on event timing, which is only available from the load history in ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.orders import order_totals
from tillhouse.feeds import (
    CUSTOMERS,
    LOAD_TIME,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
)
from tillhouse.functions.money import sum_money
from tillhouse.functions.text import first_matching_label, normalize
from tillhouse.operators.cleanse import passes_rules
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.shop import derive_shop
from tillhouse.sources.raw import read_raw
from tillhouse.sources.scratch import materialize

# Order lifecycle stages after placement, in their usual sequence.
_MILESTONES = ("paid", "shipped", "delivered", "returned")


def order_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid order's first paid, shipped, delivered and returned load times, and its furthest ``stage``.

    Only valid payments, shipments and returns are included, each with its earliest load time. A correction therefore
    doesn't change the payment time, and a delivered shipment retains its shipped time.
    """
    shop = derive_shop(spark, source)
    load_time = F.col(LOAD_TIME)
    status_times = [
        F.min(F.when(normalize("status") == name, load_time)).alias(f"{name}_at")
        for name in _MILESTONES[1:3]
    ]
    shipments = shop.latest(SHIPMENTS, *status_times).filter(passes_rules(SHIPMENTS))
    payments = shop.latest(PAYMENTS, F.min(load_time).alias("paid_at")).filter(
        passes_rules(PAYMENTS)
    )
    returns = shop.latest(RETURNS, F.min(load_time).alias("returned_at")).filter(
        passes_rules(RETURNS)
    )
    milestones = (
        lookup_join(
            returns,
            shop.silver(ORDER_ITEMS, ORDERS).select("order_item_id", "order_id"),
            "order_item_id",
        )
        .unionByName(payments, allowMissingColumns=True)
        .unionByName(shipments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(*[F.min(f"{name}_at").alias(f"{name}_at") for name in _MILESTONES])
    )
    orders = (
        shop.silver(ORDERS)
        .select("order_id", "store_id", "order_date")
        .join(milestones, "order_id", "left")
    )
    stage = first_matching_label(
        {name: F.isnotnull(f"{name}_at") for name in reversed(_MILESTONES)}, "placed"
    )
    return orders.withColumns(
        {"days_to_delivery": F.datediff("delivered_at", "order_date"), "stage": stage}
    )


def city_revenue_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return sales per city, attributed both by the customer's city at order time and by their current city.

    The customer dimension keeps no history (SCD Type 1), so it attributes all past sales to the current city. Orders
    with no date, or dated before the customer's first load, use the current city for both attributions.
    """
    shop = derive_shop(spark, source)
    history = (
        read_raw(spark, source, CUSTOMERS)
        .withColumn("order_date", F.to_date(LOAD_TIME))
        .drop("signup_date")
    )
    city_history = keep_latest(
        history, ["customer_id", "order_date"], [LOAD_TIME]
    ).withColumnRenamed("city", "home")
    by_day = order_totals(shop).groupBy("customer_id", "order_date")
    sales = materialize(
        by_day.agg(F.count("*").alias("orders"), sum_money("revenue").alias("revenue")),
        "visits",
    )
    enriched = lookup_join(
        as_of_join(sales, city_history, "customer_id", "order_date"),
        shop.customers(),
        "customer_id",
    )

    city_exprs = {
        "then": F.when(F.isnull(LOAD_TIME), F.col("city")).otherwise(F.col("home")),
        "now": F.col("city"),
    }
    unpivoted = enriched.withColumns(city_exprs).unpivot(
        ["orders", "revenue"], list(city_exprs), "view", "city"
    )
    agg_exprs = []
    for view in city_exprs:
        orders, revenue = (
            F.when(F.col("view") == view, F.col(name)) for name in ("orders", "revenue")
        )
        agg_exprs += [
            F.zeroifnull(F.sum(orders)).alias(f"orders_{view}"),
            sum_money(revenue).alias(f"revenue_{view}"),
        ]
    return unpivoted.groupBy("city").agg(*agg_exprs)
