"""Revenue reports by period, category, city and promotion.

Order lines with a null total contribute 0 to revenue but are included in counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.orders import order_totals, with_refunds
from tillhouse.functions.dates import month_key, month_index
from tillhouse.functions.money import MONEY_TOTAL, money_or_zero, safe_divide, sum_money
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
    explode_date_range,
)
from tillhouse.shop import Source, open_shop
from tillhouse.sources.scratch import materialize


def monthly_revenue_growth(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Return sales, year-to-date revenue, and month-over-month and year-over-year ratios for every calendar month."""
    sales = (
        order_totals(open_shop(spark, source))
        .filter(F.col("order_date").between(start, end))
        .groupBy(month_key("order_date").alias("year_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    months = (
        build_date_dimension(spark, start, end)
        .select("year", "year_month")
        .distinct()
        .join(sales, "year_month", "left")
    )

    # The unpartitioned window is safe because there is only one row per calendar month.
    month_window = Window.orderBy("year_month")
    ytd_window = Window.partitionBy("year").orderBy("year_month")
    return months.withColumn("revenue", money_or_zero("revenue")).select(
        "year_month",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("order_count", "buyers", "units")
        ],
        "revenue",
        F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL).alias("revenue_ytd"),
        safe_divide("revenue", F.lag("revenue", 1).over(month_window)).alias(
            "month_ratio"
        ),
        safe_divide("revenue", F.lag("revenue", 12).over(month_window)).alias(
            "year_ratio"
        ),
    )


def daily_revenue_calendar(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Return daily revenue, rolling revenue and days since the last sale for every category and calendar date."""
    shop = open_shop(spark, source)
    date_spine = (
        shop.products()
        .select("category_id")
        .distinct()
        .withColumn("date", explode_date_range(F.lit(start), F.lit(end)))
    )
    sales = shop.sales().filter(F.col("order_date").between(start, end))
    order_lines = sales.select(
        "category_id",
        F.col("order_date").alias("date"),
        "total_price",
        F.lit(1).alias("line"),
    )
    daily = (
        date_spine.unionByName(order_lines, allowMissingColumns=True)
        .groupBy("category_id", "date")
        .agg(
            F.count("line").alias("line_count"),
            sum_money("total_price").alias("revenue"),
        )
    )

    date_window = Window.partitionBy("category_id").orderBy("date")
    last_sale = F.max(F.when(F.col("line_count") > 0, F.col("date"))).over(date_window)

    def rolling_sum(days: int) -> Column:
        return (
            F.sum("revenue")
            .over(date_window.rowsBetween(1 - days, 0))
            .cast(MONEY_TOTAL)
        )

    return daily.withColumns(
        {
            "revenue_7d": rolling_sum(7),
            "revenue_28d": rolling_sum(28),
            "days_since_sale": F.datediff("date", last_sale),
        }
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales for every combination of year, category and customer city, including all subtotals.

    ``level`` is a grouping bitmask that distinguishes subtotals from null values: it adds 4 when year is rolled up,
    2 for category and 1 for city.

    Each order has exactly one year and one city. After its lines are pre-aggregated per category and overall, order
    counts are additive, which avoids a distinct count over eight copies of the fact table.
    """
    shop = open_shop(spark, source)
    order_cols = ["order_id", "customer_id", "year"]
    order_aggregates = (
        shop.sales()
        .withColumn("year", F.year("order_date"))
        .groupingSets(
            [[*order_cols, "category_id"], order_cols], *order_cols, "category_id"
        )
        .agg(
            F.grouping("category_id").alias("whole_order"),
            F.count("*").alias("line_count"),
            F.sum("qty").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("line_count", "order_count", "units", "revenue")
    ]
    base_aggregates = (
        lookup_join(
            order_aggregates,
            shop.customers().select("customer_id", "city"),
            "customer_id",
        )
        .withColumn("order_count", F.lit(1))
        .groupBy("whole_order", "category_id", "year", "city")
        .agg(*sum_exprs)
    )

    category_cols = ["whole_order", "category_id"]
    grouping_sets = [
        [*category_cols, *dimensions]
        for dimensions in (["year", "city"], ["year"], ["city"], [])
    ]
    level = F.grouping("year") * 4 + F.col("whole_order") * 2 + F.grouping("city")
    return (
        base_aggregates.groupingSets(grouping_sets, *category_cols, "year", "city")
        .agg(level.cast("int").alias("level"), *sum_exprs)
        .withColumn("revenue", money_or_zero("revenue"))
        .select(
            "level",
            "year",
            "category_id",
            "city",
            "line_count",
            "order_count",
            "units",
            "revenue",
        )
    )


def net_revenue_after_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue net of refunds per month and category. Refunds are attributed to the month of the sale."""
    shop = open_shop(spark, source)
    return (
        with_refunds(shop.sales(), shop)
        .groupBy("order_month", "category_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("return_count").alias("returned_lines"),
            sum_money("total_price").alias("gross_revenue"),
            sum_money("refunded").alias("refunded"),
        )
        .withColumn(
            "net_revenue",
            (F.col("gross_revenue") - F.col("refunded")).cast(MONEY_TOTAL),
        )
        .withColumn("return_rate", safe_divide("returned_lines", "line_count"))
    )


def promotion_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per promotion and its order value relative to non-promoted orders.

    Each order is benchmarked against the mean value of non-promoted orders in the same store and month, to control
    for store and seasonal effects. ``value_ratio`` covers only the orders that have a benchmark, which are counted
    in ``compared_orders``.
    """
    benchmark_keys = ["store_id", "month"]
    is_promoted = F.isnotnull("promotion_id")
    totals = (
        order_totals(open_shop(spark, source), "left")
        .dropna(subset=["store_id", "order_date"])
        .withColumn("month", month_index("order_date"))
        .groupBy(
            *benchmark_keys,
            "promotion_id",
            F.when(is_promoted, F.col("customer_id")).alias("buyer"),
        )
        .agg(F.count("*").alias("orders"), sum_money("revenue").alias("value"))
    )
    totals = materialize(totals, "promotion-cells")
    benchmarks = totals.filter(~is_promoted).select(
        *benchmark_keys, safe_divide("value", "orders").alias("benchmark")
    )

    def sum_benchmarked(metric: str) -> Column:
        return F.sum(F.when(F.isnotnull("benchmark"), F.col(metric)))

    return (
        lookup_join(totals.filter(is_promoted), benchmarks, benchmark_keys, "left")
        .groupBy("promotion_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("buyer").alias("buyers"),
            sum_money("value").alias("revenue"),
            F.zeroifnull(sum_benchmarked("orders")).alias("compared_orders"),
            safe_divide(
                sum_benchmarked("value"), F.sum(F.col("benchmark") * F.col("orders"))
            ).alias("value_ratio"),
        )
    )
