"""Streaming jobs for order lines: live revenue and data quality monitoring."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.feeds import LOAD_TIME, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.functions.dates import month_key
from tillhouse.functions.money import MONEY, line_total, sum_money, to_money
from tillhouse.operators.cleanse import (
    any_of,
    latest_in_place,
    passes_rules,
    value_rule_violations,
)
from tillhouse.operators.frames import alias_columns, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star import explode_date_range
from tillhouse.plans.bronze import BATCH_ID
from tillhouse.plans.silver import store_silver
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.sources.upsert import stored_rows, upsert
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import (
    is_batch_committed,
    foreach_batch_writer,
    split_load_history,
    replay,
)

LIVE_REVENUE = "live_revenue"
BOOKED_LINES = "live_revenue_lines"
LINE_QUALITY = "line_quality_windows"

_BOOKING_SCHEMA = (
    f"struct<order_month: string, category_id: bigint, units: int, revenue: {MONEY}>"
)


def track_revenue(
    warehouse: Warehouse, lines: DataFrame, clean_tables: TableStore
) -> DataStreamWriter:
    """Maintain ``live_revenue`` by month and category, using the silver orders and products as of each micro-batch.

    ``live_revenue_lines`` holds each line's latest record, its current contribution (``booked``) and the previous one
    to retract (``undone``). Each batch applies the delta to the totals, so they are never fully recomputed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(warehouse, LIVE_REVENUE, batch_id):
            return
        keys_df = batch_df.select(ORDER_ITEMS.key)
        existing_dfs = stored_rows(warehouse, BOOKED_LINES, keys_df)
        if is_batch_committed(warehouse, BOOKED_LINES, batch_id):
            bookings_df = union_by_name(existing_dfs)
        else:
            versions_df = union_by_name(
                [
                    batch_df.withColumn("booked", F.lit(None).cast(_BOOKING_SCHEMA)),
                    *existing_dfs,
                ],
                fill=True,
            )
            latest_df = latest_in_place(
                versions_df, ORDER_ITEMS, before=(F.max("booked"), F.col("booked"))
            )
            latest_df = latest_df.select(
                *batch_df.columns, F.col("before").alias("undone")
            )
            bookings_df = materialize(
                _add_bookings(latest_df, clean_tables), "bookings", compact=True
            )
            upsert(warehouse, BOOKED_LINES, keys_df, bookings_df, {BATCH_ID: batch_id})
        entry_dfs = [
            _signed_entries(bookings_df, "booked", 1),
            _signed_entries(bookings_df, "undone", -1),
        ]
        if warehouse.exists(LIVE_REVENUE):
            entry_dfs.append(warehouse.read(LIVE_REVENUE))
        warehouse.replace(
            LIVE_REVENUE,
            _aggregate_entries(union_by_name(entry_dfs)),
            notes={BATCH_ID: batch_id},
        )

    return foreach_batch_writer(lines, warehouse, "track_revenue", process_batch)


def _add_bookings(lines: DataFrame, clean_tables: TableStore) -> DataFrame:
    """Add a ``booked`` struct of month, category, units and revenue; null for lines that fail silver validation."""
    orders_df = clean_tables.read("silver_orders").select(
        "order_id", F.struct("order_date").alias("order")
    )
    products_df = clean_tables.read("silver_products").select(
        "product_id", F.struct("category_id").alias("product")
    )
    enriched_df = lookup_join(
        lookup_join(lines, orders_df, "order_id", "left"),
        products_df,
        "product_id",
        "left",
    )
    is_valid = passes_rules(ORDER_ITEMS) & F.isnotnull("order") & F.isnotnull("product")
    booking = F.struct(
        month_key("order.order_date").alias("order_month"),
        "product.category_id",
        F.col("qty").alias("units"),
        line_total(F.col("qty"), to_money(F.col("price"))).alias("revenue"),
    )
    return enriched_df.select(*lines.columns, F.when(is_valid, booking).alias("booked"))


def _signed_entries(lines: DataFrame, column: str, sign: int) -> DataFrame:
    signed_measures = {
        "line_count": F.lit(sign),
        "units": F.col("units") * sign,
        "revenue": F.col("revenue") * sign,
    }
    return (
        lines.filter(F.isnotnull(column))
        .select(f"{column}.*")
        .withColumns(signed_measures)
    )


def _aggregate_entries(entries_df: DataFrame) -> DataFrame:
    totals_df = entries_df.groupBy("order_month", "category_id").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )
    return totals_df.filter(F.col("line_count") > 0)


def stream_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Replay all order lines through ``track_revenue`` and return the totals."""
    job = partial(
        track_revenue, clean_tables=store_silver(spark, source, None, ORDERS, PRODUCTS)
    )
    return replay(job, split_load_history(spark, source, ORDER_ITEMS)).read(
        LIVE_REVENUE
    )


def watch_line_quality(
    warehouse: Warehouse,
    lines: DataFrame,
    days: int = 7,
    alert_share: Fraction = Fraction(1, 20),
) -> DataStreamWriter:
    """Maintain ``line_quality_windows``: violation counts and an alert flag per sliding window of ``days`` load dates.

    Each batch is pre-aggregated by day, so a line is counted once rather than once per window, and the counts are
    added to the stored windows. A state store would write a file per shuffle partition and batch for these few rows.
    """
    violations = value_rule_violations(ORDER_ITEMS)
    violations["null_reference"] = any_of(
        F.isnull(fk.column) for fk in ORDER_ITEMS.foreign_keys
    )
    violations["bad_rows"] = any_of(violations.values())
    counts = {
        "row_count": F.count("*"),
        **{name: F.count_if(condition) for name, condition in violations.items()},
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(warehouse, LINE_QUALITY, batch_id):
            return
        daily_df = batch_df.groupBy(F.to_date(LOAD_TIME).alias("day")).agg(
            *alias_columns(counts)
        )
        count_dfs = [
            daily_df.select(
                explode_date_range(F.date_sub("day", days - 1), "day").alias(
                    "window_start"
                ),
                *counts,
            )
        ]
        if warehouse.exists(LINE_QUALITY):
            count_dfs.append(warehouse.read(LINE_QUALITY).drop("alert"))
        windows_df = (
            union_by_name(count_dfs)
            .groupBy("window_start")
            .agg(*[F.sum(name).alias(name) for name in counts])
        )
        exceeds_threshold = (
            F.col("bad_rows") * alert_share.denominator
            > F.col("row_count") * alert_share.numerator
        )
        warehouse.replace(
            LINE_QUALITY,
            windows_df.withColumn("alert", exceeds_threshold),
            notes={BATCH_ID: batch_id},
        )

    return foreach_batch_writer(lines, warehouse, "watch_line_quality", process_batch)


def stream_quality_windows(spark: SparkSession, source: str) -> DataFrame:
    """Replay all order lines through ``watch_line_quality`` and return the windows."""
    return replay(
        watch_line_quality, split_load_history(spark, source, ORDER_ITEMS)
    ).read(LINE_QUALITY)
