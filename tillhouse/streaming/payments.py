"""Streaming payment jobs: deduplicate records, quarantine invalid rows and match payments to orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.feeds import LOAD_TIME, ORDERS, PAYMENTS
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.cleanse import (
    get_violation_names,
    flag_violations,
    passes_rules,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.bronze import BATCH_ID
from tillhouse.plans.silver import store_silver
from tillhouse.sources.scratch import stored_briefly
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import (
    append_idempotently,
    foreach_batch_writer,
    split_load_history,
    replay,
)

DISTINCT_PAYMENTS = "distinct_payments"
ACCEPTED_PAYMENTS = "accepted_payments"
QUARANTINED_PAYMENTS = "quarantined_payments"
PAYMENT_MATCHES = "payment_matches"
PAYMENT_MATCH_INPUTS = "payment_match_inputs"


def drop_redeliveries(warehouse: Warehouse, payments: DataFrame) -> DataStreamWriter:
    """Deduplicate payments across batches, appending each record's first occurrence to ``distinct_payments``.

    ``dropDuplicates`` would shuffle all duplicates of a record to one task, whereas an aggregation combines them
    before the shuffle. A record is new if the first and last batches that contained it are the same.
    """
    dedup_columns = list(PAYMENTS.columns)
    grouped_payments = payments.withColumn("batch_time", F.current_timestamp()).groupBy(
        *dedup_columns
    )
    new_df = (
        grouped_payments.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        .filter("is_new")
        .select(*dedup_columns)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(warehouse, batch_id, {DISTINCT_PAYMENTS: batch_df})

    return foreach_batch_writer(
        new_df, warehouse, "drop_redeliveries", write_batch, "update"
    )


def stream_drop_redeliveries(spark: SparkSession, source: str) -> DataFrame:
    """Replay all payments through ``drop_redeliveries`` and return the deduplicated records."""
    return (
        replay(drop_redeliveries, split_load_history(spark, source, PAYMENTS))
        .read(DISTINCT_PAYMENTS)
        .drop(BATCH_ID)
    )


def route_payments(
    warehouse: Warehouse, payments: DataFrame, clean_tables: TableStore
) -> DataStreamWriter:
    """Append every payment row to ``accepted_payments`` or, with its first violation, to ``quarantined_payments``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = first_matching_label(
            {name: F.col(name) for name in get_violation_names(PAYMENTS)}
        ).alias("reason")
        flagged_df = flag_violations(
            batch_df, PAYMENTS, {ORDERS.name: clean_tables.read("silver_orders")}
        )
        with stored_briefly(
            warehouse.spark, flagged_df.select(*batch_df.columns, reason)
        ) as validated_df:
            accepted_df = validated_df.filter(F.isnull("reason")).drop("reason")
            quarantined_df = validated_df.filter(F.isnotnull("reason"))
            append_idempotently(
                warehouse,
                batch_id,
                {ACCEPTED_PAYMENTS: accepted_df, QUARANTINED_PAYMENTS: quarantined_df},
            )

    return foreach_batch_writer(payments, warehouse, "route_payments", write_batch)


def routed_payments(warehouse: Warehouse) -> DataFrame:
    """Return the union of accepted and quarantined payments, with each row's ``route`` and ``reason``."""
    accepted_df = warehouse.read(ACCEPTED_PAYMENTS).withColumn(
        "route", F.lit("accepted")
    )
    quarantined_df = warehouse.read(QUARANTINED_PAYMENTS).withColumn(
        "route", F.lit("quarantined")
    )
    routed_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return routed_df.select(*PAYMENTS.columns, LOAD_TIME, "route", "reason")


def stream_payment_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Replay all payments through ``route_payments`` and return each row with its route."""
    job = partial(
        route_payments, clean_tables=store_silver(spark, source, None, ORDERS)
    )
    return routed_payments(replay(job, split_load_history(spark, source, PAYMENTS)))


def match_payments(
    warehouse: Warehouse,
    orders: DataFrame,
    payments: DataFrame,
    days_before: int = 2,
    days_after: int = 7,
) -> DataStreamWriter:
    """Join order rows to their valid payments within a load-time range and append the pairs to ``payment_matches``.

    Either side may arrive first, and arbitrarily late. A stream-stream join would need unbounded state for both
    streams and would send all rows of a hot order key to one task. Instead, the rows received so far are stored in
    a table, and each batch joins only the date range it could match.
    """
    inputs_df = orders.select("order_id", LOAD_TIME).unionByName(
        payments.filter(passes_rules(PAYMENTS)).select(
            "order_id", LOAD_TIME, "payment_id"
        ),
        allowMissingColumns=True,
    )
    inputs_df = inputs_df.filter(F.isnotnull("order_id")).withColumn(
        "day", F.unix_date(F.to_date(LOAD_TIME))
    )
    find_matches = partial(
        _match_payments_to_orders, days_before=days_before, days_after=days_after
    )
    max_lag_days = max(days_before, days_after)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = batch_df.filter(F.lit(False))
        if warehouse.exists(PAYMENT_MATCH_INPUTS):
            min_day, max_day = batch_df.agg(
                F.min("day") - max_lag_days, F.max("day") + max_lag_days
            ).first()
            is_candidate = (F.col(BATCH_ID) < batch_id) & F.col("day").between(
                F.lit(min_day), F.lit(max_day)
            )
            existing_df = (
                warehouse.read(PAYMENT_MATCH_INPUTS).filter(is_candidate).drop(BATCH_ID)
            )
        append_idempotently(
            warehouse,
            batch_id,
            {PAYMENT_MATCH_INPUTS: batch_df.distinct().subtract(existing_df)},
        )
        new_df = (
            warehouse.read(PAYMENT_MATCH_INPUTS)
            .filter(F.col(BATCH_ID) == batch_id)
            .drop(BATCH_ID)
        )
        matches_df = find_matches(new_df, new_df.unionByName(existing_df)).unionByName(
            find_matches(existing_df, new_df)
        )
        append_idempotently(warehouse, batch_id, {PAYMENT_MATCHES: matches_df})

    return foreach_batch_writer(inputs_df, warehouse, "match_payments", write_batch)


def _match_payments_to_orders(
    order_loads: DataFrame, payment_loads: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Range join on order ID and time bucket to avoid comparing a payment with every row of its order."""
    day = F.col("day")
    bucket_width = days_before + days_after + 1
    buckets = F.sequence(
        F.floor((day - days_before) / bucket_width),
        F.floor((day + days_after) / bucket_width),
    )
    orders = order_loads.filter(F.isnull("payment_id")).select(
        "order_id",
        F.col(LOAD_TIME).alias("order_loaded_at"),
        day.alias("order_day"),
        F.explode(buckets).alias("period"),
    )
    payments = payment_loads.filter(F.isnotnull("payment_id")).withColumn(
        "period", F.floor(day / bucket_width)
    )
    payment_lag = F.col(LOAD_TIME) - F.col("order_loaded_at")
    return (
        lookup_join(payments, orders, ["order_id", "period"])
        .filter(
            payment_lag.between(
                F.make_dt_interval(F.lit(-days_before)),
                F.make_dt_interval(F.lit(days_after)),
            )
        )
        .select(
            "order_id",
            "order_loaded_at",
            "payment_id",
            F.col(LOAD_TIME).alias("payment_loaded_at"),
            (day - F.col("order_day")).alias("lag_days"),
        )
    )


def stream_order_payment_match(spark: SparkSession, source: str) -> DataFrame:
    """Replay all orders and payments through ``match_payments`` and return the matches."""
    warehouse = replay(
        match_payments,
        split_load_history(spark, source, ORDERS),
        split_load_history(spark, source, PAYMENTS),
    )
    return warehouse.read(PAYMENT_MATCHES).drop(BATCH_ID)
