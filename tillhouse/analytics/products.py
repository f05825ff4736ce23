"""Product, pricing and supplier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.orders import with_refunds
from tillhouse.feeds import LOAD_TIME, ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from tillhouse.functions.money import (
    MONEY,
    MONEY_TOTAL,
    money_or_zero,
    safe_divide,
    sum_money,
    to_money,
)
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.cleanse import passes_rules
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.operators.running import add_preceding_aggregates
from tillhouse.shop import Source, derive_shop, open_shop
from tillhouse.sources.raw import read_raw
from tillhouse.sources.scratch import materialize


def top_products_per_category(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return the top products by revenue per category and month, with their revenue share.

    Ties are broken by ascending product ID.
    """
    group_cols = ["order_month", "category_id"]
    totals = (
        open_shop(spark, source)
        .sales()
        .filter(F.isnotnull("order_date"))
        .groupingSets(
            [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
        )
        .agg(sum_money("total_price").alias("revenue"), F.sum("qty").alias("units"))
    )
    # The subtotal row (null product_id) ranks first, so it passes the rank filter. Filtering before computing
    # anything else lets each task keep only its local top rows ahead of the shuffle.
    revenue_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("revenue"), F.asc_nulls_first("product_id")
    )
    top_rows = totals.withColumn("rank", F.row_number().over(revenue_window)).filter(
        F.col("rank") <= top + 1
    )
    return top_rows.select(
        *group_cols,
        (F.col("rank") - 1).alias("position"),
        "product_id",
        "revenue",
        "units",
        safe_divide("revenue", F.first("revenue").over(revenue_window)).alias(
            "revenue_share"
        ),
    ).filter(F.col("position") > 0)


def product_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    The class depends on the cumulative revenue share of higher-ranked products. Products with no sales are
    classified as ``unsold``.
    """
    shop = open_shop(spark, source)
    sales = (
        shop.silver(ORDER_ITEMS, PRODUCTS)
        .groupBy("product_id")
        .agg(sum_money("total_price").alias("sales"))
    )
    products = shop.products().select("product_id").join(sales, "product_id", "left")
    products = products.withColumn("revenue", money_or_zero("sales"))
    running_sum_inputs = {"ahead": F.lit(1), "earlier": F.col("revenue")}
    ranked = add_preceding_aggregates(
        products, [F.desc("revenue"), "product_id"], running_sum_inputs
    )
    total_revenue = ranked.agg(sum_money("revenue")).scalar()
    class_conditions = {
        "unsold": F.isnull("sales"),
        "A": F.col("earlier") * 100 < total_revenue * a_percent,
        "B": F.col("earlier") * 100 < total_revenue * b_percent,
    }
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("ahead") + 1).alias("position"),
        (F.col("earlier") + F.col("revenue"))
        .cast(MONEY_TOTAL)
        .alias("cumulative_revenue"),
        first_matching_label(class_conditions, "C").alias("abc_class"),
    )


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return product counts, sales, buyers, refunds and late orders per supplier."""
    shop = open_shop(spark, source)
    late_orders = (
        shop.silver(SHIPMENTS, ORDERS)
        .filter(F.col("status") == "late")
        .select("order_id", "status")
        .distinct()
    )
    order_lines = lookup_join(
        with_refunds(shop.sales(), shop), late_orders, "order_id", "left"
    )

    # Pre-aggregate each supplier by order and by product in one pass, so distinct counts become plain counts.
    order_cols = ["customer_id", "order_id"]
    pre_aggregated = order_lines.groupingSets(
        [["supplier_id", *order_cols], ["supplier_id", "product_id"]],
        "supplier_id",
        *order_cols,
        "product_id",
    ).agg(
        F.sum("total_price").alias("revenue"),
        F.sum("refunded").alias("refunded"),
        F.count("status").alias("late"),
    )
    is_order_row = F.isnotnull("order_id")
    per_buyer = pre_aggregated.groupBy("supplier_id", "customer_id").agg(
        F.count("product_id").alias("sold_products"),
        F.count("order_id").alias("order_count"),
        F.sum(F.when(is_order_row, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(is_order_row, F.col("refunded"))).alias("refunded"),
        F.count_if(is_order_row & (F.col("late") > 0)).alias("late_orders"),
    )
    return (
        per_buyer.unionByName(
            shop.products().select("supplier_id", "product_id"),
            allowMissingColumns=True,
        )
        .groupBy("supplier_id")
        .agg(
            F.count("product_id").alias("product_count"),
            F.zeroifnull(F.sum("sold_products")).alias("sold_products"),
            F.zeroifnull(F.sum("order_count")).alias("order_count"),
            F.count("customer_id").alias("buyers"),
            sum_money("revenue").alias("revenue"),
            sum_money("refunded").alias("refunded"),
            F.zeroifnull(F.sum("late_orders")).alias("late_orders"),
        )
        .withColumn("refund_share", safe_divide("refunded", "revenue"))
    )


def fact_list_price_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return each order line with the latest list price loaded by the end of its order date, and its discount.

    If that price is invalid (e.g. for a delisted product), there is no fallback to an earlier one.
    """
    product_history = read_raw(spark, source, PRODUCTS).withColumn(
        "order_date", F.to_date(LOAD_TIME)
    )
    list_prices = keep_latest(
        product_history, ["product_id", "order_date"], [LOAD_TIME, *PRODUCTS.attributes]
    ).select(
        "product_id",
        "order_date",
        F.col(LOAD_TIME).alias("listed_at"),
        F.when(passes_rules(PRODUCTS), to_money(F.col("price"))).alias("list_price"),
    )
    order_lines = (
        derive_shop(spark, source)
        .fact()
        .select("order_item_id", "product_id", "order_date", "price")
    )
    priced_lines = as_of_join(
        materialize(order_lines, "sold-lines"), list_prices, "product_id", "order_date"
    )
    return priced_lines.withColumn(
        "unit_discount", (F.col("list_price") - F.col("price")).cast(MONEY)
    )


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate price elasticity per category as the within-product slope of log quantity on log price.

    Uses least squares with product fixed effects. Only each product's variance and covariance are needed,
    so the order lines are scanned once and never joined back to their means.
    """
    shop = open_shop(spark, source)
    log_price = F.log("price")
    log_units = F.log("qty")
    line_count = F.count("*")
    has_price_variation = F.min("price") < F.max("price")
    per_product = (
        shop.silver(ORDER_ITEMS, PRODUCTS)
        .filter(F.col("price") > 0)
        .groupBy("product_id")
        .agg(
            line_count.alias("line_count"),
            F.when(
                has_price_variation, line_count * F.covar_pop(log_price, log_units)
            ).alias("covariation"),
            F.when(has_price_variation, line_count * F.var_pop(log_price)).alias(
                "variation"
            ),
        )
    )
    return (
        per_product.join(shop.products(), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("variation").alias("varied_products"),
            safe_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )
