"""Streaming order jobs: upsert the silver table and finalize daily totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.feeds import CUSTOMERS, LOAD_TIME, ORDERS
from tillhouse.functions.dates import parse_date
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.cleanse import clean_rows, latest
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import find_orphans
from tillhouse.plans.bronze import BATCH_ID
from tillhouse.plans.silver import store_silver
from tillhouse.sources.scratch import materialize, stored_briefly
from tillhouse.sources.store import TableStore
from tillhouse.sources.upsert import rows_near, upsert
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import (
    is_batch_committed,
    append_idempotently,
    foreach_batch_writer,
    split_load_history,
    replay,
)

OPEN_ORDERS = "open_day_orders"
CLOSED_DAYS = "closed_day_totals"
COUNTED_ORDERS = "closed_day_orders"
CORRECTIONS = "order_corrections"

_OPEN_FROM = "open_from"


def upsert_orders(
    warehouse: Warehouse, orders: DataFrame, clean_tables: TableStore
) -> DataStreamWriter:
    """Upsert orders into ``silver_orders`` so that it matches a full refresh of all rows received so far.

    The streaming state holds each order's latest raw row, valid or not, so a late-arriving older row can neither
    overwrite an order nor restore a deleted one. Each order is validated against ``silver_customers`` as of the
    time one of its rows arrives.
    """

    def write_batch(latest_df: DataFrame, _: int) -> None:
        clean_df = clean_rows(
            latest_df, ORDERS, {CUSTOMERS.name: clean_tables.read("silver_customers")}
        )
        upsert(warehouse, "silver_orders", latest_df.select(ORDERS.key), clean_df)

    return foreach_batch_writer(
        latest(orders, ORDERS), warehouse, "upsert_orders", write_batch, "update"
    )


def stream_silver_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Replay all orders through ``upsert_orders`` and return the stored table."""
    job = partial(
        upsert_orders, clean_tables=store_silver(spark, source, None, CUSTOMERS)
    )
    return replay(job, split_load_history(spark, source, ORDERS)).read("silver_orders")


def close_days(
    warehouse: Warehouse, orders: DataFrame, allowance_days: int = 3
) -> DataStreamWriter:
    """Publish each day's order totals once and route late-arriving rows to a corrections table.

    A day stays open for rows loaded up to ``allowance_days`` later. Its totals are then appended to
    ``closed_day_totals`` and never change. A row goes to ``order_corrections`` instead if it has no parseable date,
    is dated more than ``allowance_days`` before or after its load date, or arrives after its day was closed.

    Each order is counted on only one day. A newer row can reassign it while that day is open, but not after it
    closes. Days close based on load time, because a watermark on the order date would close every day as soon as
    a far-future placeholder date arrived.
    """
    order_date = parse_date(F.col("order_date"))
    load_date = F.to_date(LOAD_TIME)
    min_allowed_date = F.date_sub(load_date, allowance_days)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(warehouse, OPEN_ORDERS, batch_id):
            return
        previous_open_from = F.lit(warehouse.notes(OPEN_ORDERS).get(_OPEN_FROM)).cast(
            "date"
        )
        correction_conditions = {
            "no_date": order_date.isNull(),
            "day_closed": order_date < F.greatest(min_allowed_date, previous_open_from),
            "future_date": order_date > F.date_add(load_date, allowance_days),
        }
        routed_df = batch_df.withColumns(
            {"day": order_date, "reason": first_matching_label(correction_conditions)}
        )
        open_from = batch_df.agg(
            F.greatest(F.max(min_allowed_date), previous_open_from).cast("string")
        ).first()[0]
        is_closed = F.col("day") < F.lit(open_from).cast("date")

        on_time_df = routed_df.filter(F.isnull("reason")).drop("reason")
        on_time_df = on_time_df.withColumn(
            "open_until", F.date_add("day", allowance_days)
        )
        if warehouse.exists(OPEN_ORDERS):
            on_time_df = on_time_df.unionByName(warehouse.read(OPEN_ORDERS))
        with stored_briefly(warehouse.spark, on_time_df) as pending_df:
            counted_df = _assign_order_days(pending_df).filter(is_closed)
            if warehouse.exists(COUNTED_ORDERS):
                existing_df = rows_near(
                    warehouse, COUNTED_ORDERS, pending_df.select(ORDERS.key)
                )
                counted_df = find_orphans(
                    counted_df,
                    existing_df.filter(F.col(BATCH_ID) < batch_id),
                    ORDERS.key,
                )
            counted_df = materialize(
                counted_df.withColumn(BATCH_ID, F.lit(batch_id)), "counted-orders"
            )
            upsert(warehouse, COUNTED_ORDERS, counted_df.select(ORDERS.key), counted_df)
            totals_df = _count_by_day(pending_df.filter(is_closed), counted_df)
            append_idempotently(
                warehouse,
                batch_id,
                {
                    CLOSED_DAYS: totals_df,
                    CORRECTIONS: routed_df.filter(F.isnotnull("reason")),
                },
            )
            # Commit this table last so that a retry after a partial failure starts from the same open days.
            warehouse.replace(
                OPEN_ORDERS,
                pending_df.filter(~is_closed),
                notes={BATCH_ID: batch_id, _OPEN_FROM: open_from},
            )

    return foreach_batch_writer(orders, warehouse, "close_days", write_batch)


def _assign_order_days(on_time_df: DataFrame) -> DataFrame:
    """Assign each order the ``day`` of its first row that was not superseded while that day was open.

    Rows are first deduplicated by order and load date, which limits skew: the window sees at most one row per
    order per calendar day.
    """
    daily_df = on_time_df.withColumn("loaded_on", F.to_date(LOAD_TIME))
    daily_df = keep_latest(
        daily_df, [ORDERS.key, "loaded_on"], [LOAD_TIME, *ORDERS.attributes]
    )
    next_load_date = F.lead("loaded_on").over(
        Window.partitionBy(ORDERS.key).orderBy("loaded_on")
    )
    effective_df = daily_df.withColumn("next_load", next_load_date).filter(
        "next_load IS NULL OR next_load > open_until"
    )
    return effective_df.groupBy(ORDERS.key).agg(
        F.min_by("day", "loaded_on").alias("day")
    )


def _count_by_day(rows_df: DataFrame, orders: DataFrame) -> DataFrame:
    combined_df = union_by_name(
        [
            rows_df.select("day", F.lit(1).alias("row")),
            orders.select("day", ORDERS.key),
        ],
        fill=True,
    )
    return combined_df.groupBy("day").agg(
        F.count(ORDERS.key).alias("orders"), F.count("row").alias("rows")
    )


def day_totals(warehouse: Warehouse) -> DataFrame:
    """Return each order date's open or closed state and its counts of orders, on-time rows and corrections."""
    open_from = F.lit(warehouse.notes(OPEN_ORDERS)[_OPEN_FROM]).cast("date")
    pending_df = warehouse.read(OPEN_ORDERS)
    uncounted_df = find_orphans(
        _assign_order_days(pending_df), warehouse.read(COUNTED_ORDERS), ORDERS.key
    )
    corrections_df = warehouse.read(CORRECTIONS).select("day", "reason")
    state_conditions = {"no_date": F.isnull("day"), "closed": F.col("day") < open_from}
    return (
        union_by_name(
            [
                warehouse.read(CLOSED_DAYS),
                _count_by_day(pending_df, uncounted_df),
                corrections_df,
            ],
            fill=True,
        )
        .groupBy(
            F.col("day").alias("order_date"),
            first_matching_label(state_conditions, "open").alias("state"),
        )
        .agg(
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            F.zeroifnull(F.sum("rows")).alias("on_time_rows"),
            F.count("reason").alias("correction_rows"),
        )
    )


def stream_late_row_routing(spark: SparkSession, source: str) -> DataFrame:
    """Replay all orders through ``close_days`` and return the totals. Every row is either on time or a correction."""
    return day_totals(replay(close_days, split_load_history(spark, source, ORDERS)))
