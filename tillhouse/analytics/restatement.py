"""Reconcile current monthly revenue with the revenue reported at month-end close.

Instead of rebuilding the fact table for every close, each version of a key gets a validity range: the months at whose
close it was the latest. An order can only be reported in the month of its order date, so each feed is read once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, LOAD_TIME, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from tillhouse.functions.dates import month_key
from tillhouse.functions.money import money_or_zero, sum_money
from tillhouse.operators.cleanse import normalize_values, passes_rules
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star import CALENDAR_END, CALENDAR_START, build_date_dimension
from tillhouse.shop import derive_shop
from tillhouse.sources.raw import read_raw

_EFFECTIVE_IN_MONTH = "since <= month AND (until IS NULL OR month < until)"


def revenue_restatement(
    spark: SparkSession,
    source: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    closing_days: int = 5,
) -> DataFrame:
    """Build a monthly bridge from reported to current revenue, split into added, removed and corrected order lines.

    A month closes after the first ``closing_days`` days of the next month. Months are reconciled independently, so a
    line that changes month counts as removed from one and added to the other.
    """
    first_month = start.replace(day=1)
    last_month = end.replace(day=1)
    valid_from = F.greatest(
        _truncate_to_month(F.date_sub(F.to_date(LOAD_TIME), closing_days)),
        F.lit(first_month),
    )

    def read_history(feed: Feed) -> DataFrame:
        return (
            read_raw(spark, source, feed)
            .withColumn("since", valid_from)
            .filter(F.col("since") <= last_month)
        )

    def build_versions(feed: Feed, *columns: str) -> DataFrame:
        """Return the latest row per key and closing month, if valid, with its validity range ``[since, until)``."""
        monthly = keep_latest(
            read_history(feed), [feed.key, "since"], [LOAD_TIME, *feed.attributes]
        )
        versions = monthly.withColumn(
            "until", F.lead("since").over(Window.partitionBy(feed.key).orderBy("since"))
        )
        return normalize_values(versions.filter(passes_rules(feed)), feed).select(
            feed.key, *columns, "since", "until"
        )

    def filter_effective(df: DataFrame) -> DataFrame:
        return df.filter(_EFFECTIVE_IN_MONTH).drop("since", "until")

    orders = filter_effective(
        build_versions(ORDERS, "customer_id", "order_date").withColumn(
            "month", _truncate_to_month("order_date")
        )
    )
    customers = (
        read_history(CUSTOMERS)
        .groupBy("customer_id")
        .agg(F.min("since").alias("known_since"))
    )
    orders = (
        lookup_join(orders, customers, "customer_id")
        .filter("known_since <= month")
        .select("order_id", "month")
    )
    lines = filter_effective(
        lookup_join(
            build_versions(ORDER_ITEMS, "order_id", "product_id", "total_price"),
            orders,
            "order_id",
        )
    )
    reported = filter_effective(
        lookup_join(lines, build_versions(PRODUCTS), "product_id")
    )

    current = (
        derive_shop(spark, source)
        .fact()
        .withColumn("month", _truncate_to_month("order_date"))
    )
    months = (
        build_date_dimension(spark, first_month, last_month)
        .filter("day = 1")
        .select(F.col("date").alias("month"))
    )
    return _build_revenue_bridge(
        months,
        *(
            df.filter(F.col("month").between(first_month, last_month))
            for df in (reported, current)
        ),
    )


def _truncate_to_month(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def _build_revenue_bridge(
    months: DataFrame, reported: DataFrame, current: DataFrame
) -> DataFrame:
    snapshots = [
        df.select(
            "month", "order_item_id", money_or_zero("total_price").alias(snapshot_name)
        )
        for snapshot_name, df in (("then", reported), ("now", current))
    ]
    grouped_lines = union_by_name([*snapshots, months], fill=True).groupBy(
        "month", "order_item_id"
    )
    old_amount = F.col("then")
    new_amount = F.col("now")
    added = F.when(old_amount.isNull(), new_amount)
    removed = F.when(new_amount.isNull(), old_amount)
    return (
        grouped_lines.agg(
            F.max(old_amount).alias("then"), F.max(new_amount).alias("now")
        )
        .groupBy(month_key("month").alias("year_month"))
        .agg(
            sum_money(old_amount).alias("reported_revenue"),
            F.count(added).alias("added_lines"),
            sum_money(added).alias("added_revenue"),
            F.count(removed).alias("removed_lines"),
            sum_money(removed).alias("removed_revenue"),
            sum_money(new_amount - old_amount).alias("corrected_revenue"),
            sum_money(new_amount).alias("current_revenue"),
        )
    )
