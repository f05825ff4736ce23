"""Customer RFM, retention and activity reports. Skewed keys, such as a guest account, are not special-cased."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.orders import order_totals
from tillhouse.feeds import ORDERS
from tillhouse.functions.dates import month_index
from tillhouse.functions.money import MONEY_TOTAL, money_or_zero, safe_divide, sum_money
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import add_preceding_aggregates
from tillhouse.operators.sketches import distinct_estimate, distinct_sketch
from tillhouse.operators.star import CALENDAR_END, CALENDAR_START, build_date_dimension
from tillhouse.shop import Shop, Source, open_shop
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def compute_customer_rfm(
    shop: Shop, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Compute ``recency_days`` (as of the day after ``end``), ``frequency`` and ``spend`` per buyer in the period."""
    return (
        order_totals(shop)
        .filter(F.col("order_date").between(start, end))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(end + timedelta(days=1)), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            sum_money("revenue").alias("spend"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Assign each buyer quintile scores from 1 (worst) to 5 (best) for recency, frequency and spend.

    Ranks are exact, and ties receive the same score.
    """
    buyers = materialize(
        compute_customer_rfm(open_shop(spark, source), start, end), "buyers"
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    metrics = {
        score_col: metric.cast(MONEY_TOTAL) for score_col, metric in metrics.items()
    }
    histogram = (
        buyers.select(*alias_columns(metrics))
        .unpivot([], None, "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = add_preceding_aggregates(
        histogram, ["merit"], {"worse": F.col("count")}, group=["measure"]
    )
    quintile = (
        F.call_function("div", F.col("worse") * 5, F.lit(buyers.count())).cast("int")
        + 1
    )
    for score_col, metric in metrics.items():
        score_lookup = ranked.filter(F.col("measure") == score_col).select(
            "merit", quintile.alias(score_col)
        )
        buyers = lookup_join(
            buyers.withColumn("merit", metric), score_lookup, "merit"
        ).drop("merit")
    return buyers


def signup_cohort_retention(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Compute monthly retention and cumulative revenue per signup cohort, through the month of ``end``."""
    shop = open_shop(spark, source)
    first_month = month_index(F.lit(start))
    last_month = month_index(F.lit(end))
    customers = shop.customers().select(
        "customer_id", "signup_month", month_index("signup_date").alias("joined")
    )
    customers = customers.filter(F.col("joined").between(first_month, last_month))
    cohorts = (
        customers.groupBy("signup_month", "joined")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "months_since",
            F.explode(F.sequence(F.lit(0), last_month - F.col("joined"))),
        )
    )
    activity = (
        lookup_join(
            order_totals(shop), customers.select("customer_id", "joined"), "customer_id"
        )
        .groupBy(
            "joined",
            (month_index("order_date") - F.col("joined")).alias("months_since"),
        )
        .agg(
            F.count_distinct("customer_id").alias("active"),
            sum_money("revenue").alias("spent"),
        )
    )
    cumulative_window = Window.partitionBy("signup_month").orderBy("months_since")
    return cohorts.join(activity, ["joined", "months_since"], "left").select(
        "signup_month",
        "months_since",
        "cohort_size",
        F.zeroifnull("active").alias("active_customers"),
        safe_divide(F.zeroifnull("active"), "cohort_size").alias("retention"),
        money_or_zero("spent").alias("revenue"),
        money_or_zero(F.sum("spent").over(cumulative_window)).alias(
            "cumulative_revenue"
        ),
    )


def repeat_purchase_gaps(
    spark: SparkSession, source: Source, lapse_days: int = 180
) -> DataFrame:
    """Number each customer's dated orders and label them first, repeat, or won_back (gap over ``lapse_days``)."""
    orders = (
        open_shop(spark, source)
        .silver(ORDERS)
        .select("order_id", "customer_id", "order_date")
    )
    sequenced_orders = add_preceding_aggregates(
        orders.filter(F.isnotnull("order_date")),
        ["order_date", "order_id"],
        sums={"earlier_orders": F.lit(1)},
        maxima={"previous_date": F.col("order_date")},
        group=["customer_id"],
    )
    gap_days = F.datediff("order_date", "previous_date")
    return sequenced_orders.select(
        *orders.columns,
        (F.col("earlier_orders") + 1).alias("order_number"),
        gap_days.alias("gap_days"),
        first_matching_label(
            {"first": gap_days.isNull(), "won_back": gap_days > lapse_days}, "repeat"
        ).alias("kind"),
    )


def rolling_active_customers(
    spark: SparkSession,
    source: Source,
    spans: Sequence[int] = (1, 7, 30, 90),
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Compute daily exact distinct counts of customers who ordered in each trailing window, as ``active_<span>d``.

    Each order opens an activity interval that ends after the span or at the customer's next order. The intervals
    don't overlap, so the count is a running sum of start and end events, and its cost is independent of the span.
    """
    orders = open_shop(spark, source).silver(ORDERS)
    orders_in_range = orders.filter(
        F.col("order_date").between(start - timedelta(days=max(spans)), end)
    )
    # Deduplicate by customer and day so that even a skewed window partition is bounded by the number of days.
    customer_days = orders_in_range.select("customer_id", "order_date").distinct()
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    customer_days = customer_days.withColumn(
        "next", F.lead("order_date").over(customer_window)
    )

    exploded_spans = F.explode(F.lit(list(spans))).alias("span")
    start_event = F.struct(F.col("order_date").alias("date"), F.lit(1).alias("step"))
    end_event = F.struct(
        F.least(F.date_add("order_date", "span"), "next").alias("date"),
        F.lit(-1).alias("step"),
    )
    events = customer_days.select("order_date", "next", exploded_spans).select(
        "span", F.inline(F.array(start_event, end_event))
    )
    date_spine = build_date_dimension(spark, start, end).select(
        exploded_spans, "date", F.lit(0).alias("step")
    )
    daily_active = (
        events.unionByName(date_spine)
        .groupBy("span", "date")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "active", F.sum("step").over(Window.partitionBy("span").orderBy("date"))
        )
        .filter(F.col("date").between(start, end))
    )
    counts = {
        f"active_{span}d": F.max(F.when(F.col("span") == span, F.col("active")))
        for span in spans
    }
    return daily_active.groupBy("date").agg(*alias_columns(counts))


def buyer_sketches(shop: Shop) -> DataFrame:
    """Return the line count and a mergeable HyperLogLog sketch of buyers per category and month."""
    dated_sales = shop.sales().filter(F.isnotnull("order_date"))
    return dated_sales.groupBy("category_id", "order_month").agg(
        F.count("*").alias("line_count"), distinct_sketch("customer_id").alias("buyers")
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall, using only the monthly sketches."""
    periods = F.array("order_month", F.substring("order_month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            distinct_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the monthly sketches to ``buyer_sketches`` and use them to estimate distinct buyers per period."""
    warehouse = Warehouse(spark, target)
    warehouse.replace("buyer_sketches", buyer_sketches(open_shop(spark, source)))
    return estimate_buyers_by_period(warehouse.read("buyer_sketches"))
