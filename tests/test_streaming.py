"""Tests for streaming jobs with out-of-order input and crashes during a micro-batch."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_tables_equal, run_duckdb_query
from tests.faults import CrashingWarehouse
from tests.made_up import (
    EARLY,
    create_df,
    split_into_random_batches,
    collect_sorted_rows,
)
from tillhouse.expected import load_expected_sql
from tillhouse.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
)
from tillhouse.plans.silver import store_silver
from tillhouse.sources.raw import read_deliveries, read_raw
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import lines, orders, payments, shipments, uploads
from tillhouse.streaming.inbox import start_inbox_stream
from tillhouse.streaming.runtime import append_idempotently


@pytest.fixture
def run_with_crash(spark, warehouse, tmp_path):
    """Process two batches. The second crashes right after committing the given table and is then retried."""

    def run(job, table, *inputs):
        input_dirs = [str(tmp_path / f"inbox{index}") for index in range(len(inputs))]

        def process_available(target):
            streams = [
                spark.readStream.schema(batches[0].schema).parquet(path)
                for batches, path in zip(inputs, input_dirs)
            ]
            job(target, *streams).trigger(availableNow=True).start().awaitTermination()

        for index in (0, 1):
            for batches, input_dir in zip(inputs, input_dirs):
                batches[index].write.parquet(input_dir, "append")
            if index:
                with pytest.raises(StreamingQueryException, match=table):
                    process_available(
                        CrashingWarehouse(
                            warehouse, table, RuntimeError, after_publishing=True
                        )
                    )
            process_available(warehouse)

    return run


@pytest.fixture
def shuffled(spark, messy):
    return lambda feed: split_into_random_batches(read_raw(spark, messy, feed), 2)


@pytest.fixture
def assert_as_replayed(messy):
    return lambda actual, query: assert_tables_equal(
        actual, run_duckdb_query(load_expected_sql(query), messy)
    )


@pytest.fixture(scope="module")
def silver(spark, messy):
    return store_silver(spark, messy, None, CUSTOMERS, PRODUCTS, ORDERS)


def test_uploads_are_ingested_exactly_once(
    spark, warehouse, messy, run_with_crash, assert_as_replayed
):
    run_with_crash(
        uploads.ingest_uploads,
        "bronze_orders",
        split_into_random_batches(read_deliveries(spark, messy), 2),
    )
    assert_as_replayed(uploads.upload_totals(warehouse), uploads.stream_bronze_ingest)


def test_redelivered_payments_are_deduplicated(
    warehouse, shuffled, run_with_crash, assert_as_replayed
):
    run_with_crash(
        payments.drop_redeliveries, payments.DISTINCT_PAYMENTS, shuffled(PAYMENTS)
    )
    assert_as_replayed(
        warehouse.read(payments.DISTINCT_PAYMENTS).drop("batch_id"),
        payments.stream_drop_redeliveries,
    )


def test_payments_are_routed_exactly_once(
    warehouse, silver, shuffled, run_with_crash, assert_as_replayed
):
    job = partial(payments.route_payments, clean_tables=silver)
    run_with_crash(job, payments.ACCEPTED_PAYMENTS, shuffled(PAYMENTS))
    assert_as_replayed(
        payments.routed_payments(warehouse), payments.stream_payment_quarantine
    )


@pytest.mark.parametrize(
    "table", [payments.PAYMENT_MATCH_INPUTS, payments.PAYMENT_MATCHES]
)
def test_payment_matches_are_emitted_exactly_once(
    warehouse, shuffled, run_with_crash, assert_as_replayed, table
):
    run_with_crash(payments.match_payments, table, shuffled(ORDERS), shuffled(PAYMENTS))
    assert_as_replayed(
        warehouse.read(payments.PAYMENT_MATCHES).drop("batch_id"),
        payments.stream_order_payment_match,
    )


@pytest.mark.parametrize("table", [lines.LIVE_REVENUE, lines.BOOKED_LINES])
def test_revenue_corrections_are_applied_exactly_once(
    warehouse, silver, shuffled, run_with_crash, assert_as_replayed, table
):
    job = partial(lines.track_revenue, clean_tables=silver)
    run_with_crash(job, table, shuffled(ORDER_ITEMS))
    assert_as_replayed(warehouse.read(lines.LIVE_REVENUE), lines.stream_monthly_revenue)


def test_late_arriving_lines_update_their_windows(
    warehouse, shuffled, run_with_crash, assert_as_replayed
):
    run_with_crash(lines.watch_line_quality, lines.LINE_QUALITY, shuffled(ORDER_ITEMS))
    assert_as_replayed(warehouse.read(lines.LINE_QUALITY), lines.stream_quality_windows)


def test_shipment_tracking_handles_out_of_order_events(
    warehouse, shuffled, run_with_crash, assert_as_replayed
):
    run_with_crash(
        shipments.track_parcels, shipments.PARCEL_STATES, shuffled(SHIPMENTS)
    )
    assert_as_replayed(
        shipments.parcel_states(warehouse), shipments.stream_shipment_tracking
    )


def order_loads(spark, *rows):
    """Create an orders DataFrame from (order ID, date string, load day in March 2023) tuples."""
    return create_df(
        spark,
        ORDERS.schema,
        *[
            (order_id, 1, 1, date_str, None, datetime(2023, 3, load_day))
            for order_id, date_str, load_day in rows
        ],
    )


@pytest.mark.parametrize(
    "table", [orders.COUNTED_ORDERS, orders.CLOSED_DAYS, orders.OPEN_ORDERS]
)
def test_closed_day_totals_are_immutable(spark, warehouse, run_with_crash, table):
    create_batch = partial(order_loads, spark)
    first_batch = create_batch(
        (1, "2023-03-01", 2),
        (1, "2023-3-1", 4),
        (2, "2023-03-01", 5),
        (3, "2023-03-04", 5),
        (4, "2099-12-31", 5),
    )
    second_batch = create_batch(
        (5, "2023-03-01", 2), (3, "2023-03-04", 6), (6, "2023-03-04", 7), (7, "N/A", 9)
    )
    run_with_crash(orders.close_days, table, [first_batch, second_batch])
    assert collect_sorted_rows(orders.day_totals(warehouse)) == [
        (None, "no_date", 0, 0, 1),
        (date(2023, 3, 1), "closed", 1, 2, 2),
        (date(2023, 3, 4), "closed", 2, 3, 0),
        (date(2099, 12, 31), "open", 0, 0, 1),
    ]
    assert warehouse.read(orders.OPEN_ORDERS).isEmpty()


def test_order_with_corrected_date_is_not_double_counted(
    spark, warehouse, run_with_crash
):
    first_batch = order_loads(spark, (1, "2023-03-01", 2), (2, "2023-03-01", 2))
    second_batch = order_loads(
        spark, (1, "2023-03-02", 4), (2, "2023-03-05", 5), (3, "2023-03-20", 20)
    )
    run_with_crash(orders.close_days, orders.CLOSED_DAYS, [first_batch, second_batch])
    counts_by_day = {
        row.order_date.day: row.order_count
        for row in orders.day_totals(warehouse).collect()
    }
    assert counts_by_day == {1: 1, 2: 1, 5: 0, 20: 1}
    assert [
        (order_id, order_date.day)
        for order_id, order_date, _ in collect_sorted_rows(
            warehouse.read(orders.COUNTED_ORDERS)
        )
    ] == [(1, 2), (2, 1)]


def test_running_stream_sees_parent_rows_committed_after_start(
    spark, warehouse, tmp_path
):
    def write_order_and_payment(order_id):
        publisher.replace("silver_orders", spark.range(order_id + 1).toDF("order_id"))
        payment = create_df(spark, PAYMENTS.schema, (order_id, order_id, 1.0, EARLY))
        payment.write.parquet(str(tmp_path / "raw_payments.parquet"), "append")

    publisher = Warehouse(spark, warehouse.root, "publisher")
    write_order_and_payment(1)
    query = start_inbox_stream(
        "route_payments", str(tmp_path), warehouse, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_order_and_payment(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        payments.routed_payments(warehouse).select("order_id", "route")
    ) == [(1, "accepted"), (2, "accepted")]


def test_state_store_defaults_to_rocksdb_unless_configured(spark, warehouse, tmp_path):
    def get_state_store_provider(session):
        shipments.track_parcels(
            warehouse,
            session.readStream.schema(SHIPMENTS.schema).parquet(str(tmp_path)),
        )
        return session.conf.get(conf_key)

    conf_key = "spark.sql.streaming.stateStore.providerClass"
    custom_session = spark.newSession()
    custom_session.conf.set(conf_key, "example.OwnProvider")
    assert get_state_store_provider(spark.newSession()).endswith(
        "RocksDBStateStoreProvider"
    )
    assert get_state_store_provider(custom_session) == "example.OwnProvider"


def test_idempotent_append_fails_after_checkpoint_reset(spark, warehouse):
    for batch_id in (0, 1, 1):
        append_idempotently(warehouse, batch_id, {"ticks": spark.range(1)})
    with pytest.raises(ValueError, match="checkpoint has been reset"):
        append_idempotently(warehouse, 0, {"ticks": spark.range(1)})
    assert collect_sorted_rows(warehouse.read("ticks")) == [(0, 0), (0, 1)]
