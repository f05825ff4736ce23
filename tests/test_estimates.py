"""Tests that compare approximate queries and samples with exact results."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_tables_equal, run_duckdb_query
from tests.made_up import EARLY, collect_sorted_rows, write_source
from tillhouse.analytics.customers import approx_distinct_buyers
from tillhouse.analytics.orders import approx_order_value_quantiles
from tillhouse.feeds import ORDER_ITEMS, ORDERS
from tillhouse.operators.checks import DataQualityError
from tillhouse.operators.sketches import (
    build_bloom_filter,
    bloom_size,
    distinct_estimate,
    distinct_sketch,
    filter_bloom_misses,
)
from tillhouse.plans.sample import (
    consistent_customer_sample,
    is_sampled,
    require_no_orphans,
)
from tillhouse.quality.profiles import (
    approx_feed_cardinality,
    approx_hot_keys,
    approx_orphan_screen,
    find_missing_parent_keys,
)
from tillhouse.sources.raw import read_raw


@pytest.fixture(params=["generated", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, source):
    return [tuple(row.values()) for row in run_duckdb_query(sql, source).to_pylist()]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_cardinality_estimates_are_within_tolerance(spark, source):
    actual = approx_feed_cardinality(spark, source).collect()
    assert len(actual) == 26
    for table, column, non_null_count, estimate in actual:
        [(count, distinct_count)] = query_exact_rows(
            f"SELECT count({column}), count(DISTINCT {column}) FROM raw_{table}", source
        )
        assert (non_null_count, estimate) == (count, approx_count(distinct_count))


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 300_000, 1, 1)
    duplicated_df = spark.range(300_000).union(spark.range(300_000))
    first, second = (
        df.agg(distinct_estimate(distinct_sketch("id"))).first()[0]
        for df in (unique_df, duplicated_df)
    )
    assert first == second == approx_count(300_000)


def test_distinct_buyer_estimates_are_within_tolerance_for_every_period(spark, source):
    sql = """
        WITH $layers
        SELECT category_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([order_month, order_month[:4], 'all']) AS period FROM sales WHERE order_date IS NOT NULL)
        GROUP BY ALL ORDER BY ALL NULLS FIRST
    """
    expected = [
        (*row[:3], approx_count(row[3])) for row in query_exact_rows(sql, source)
    ]
    assert collect_sorted_rows(approx_distinct_buyers(spark, source)) == expected


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, source):
    sql = """
        WITH $layers
        SELECT store_id, list(worth)
        FROM (SELECT order_id, coalesce(sum(total_price), 0) AS worth FROM fact_order_items GROUP BY ALL)
        JOIN silver_orders USING (order_id) GROUP BY ALL
    """
    values_by_store = dict(query_exact_rows(sql, source))
    for store_id, count, *quantiles, max_value in approx_order_value_quantiles(
        spark, source
    ).collect():
        values = values_by_store.pop(store_id)
        assert (count, max_value) == (len(values), max(values))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * count - 1
            )
    assert not values_by_store


def test_reports_all_hot_keys_and_no_low_frequency_keys(spark, source):
    hot_keys = {
        row[:3]: row[3:] for row in collect_sorted_rows(approx_hot_keys(spark, source))
    }
    columns = {
        "orders": ["customer_id", "store_id", "promotion_id"],
        "order_items": ["order_id", "product_id"],
    }
    for table, column in [
        (table, column) for table in columns for column in columns[table]
    ]:
        sql = f"SELECT {column}, count(*) FROM raw_{table} WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(query_exact_rows(sql, source))
        total = sum(counts.values())
        for value, count in counts.items():
            if reported := hot_keys.pop((table, column, value), None):
                assert count >= total / 200 and reported == (
                    pytest.approx(count, abs=total / 200),
                    total,
                )
            else:
                assert count < total / 100
    assert not hot_keys


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, source):
    sql = """
        SELECT order_id, count(*), min(ingestion_timestamp) FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
        WHERE order_id IS NOT NULL GROUP BY ALL
    """
    expected = set(query_exact_rows(sql, source))
    actual = set(collect_sorted_rows(approx_orphan_screen(spark, source)))
    assert actual <= expected
    assert len(expected - actual) <= max(3, 0.03 * len(expected))


def test_non_broadcast_bloom_filter_matches_broadcast_result(spark, warehouse, messy):
    broadcast_df = approx_orphan_screen(spark, messy, warehouse.root)
    joined_df = find_missing_parent_keys(
        warehouse, ORDERS, read_raw(spark, messy, ORDER_ITEMS), broadcast_words=0
    )
    assert_tables_equal(joined_df, broadcast_df)


def test_all_non_null_keys_are_orphans_when_parent_table_is_empty(spark, tmp_path):
    source = write_source(
        tmp_path,
        order_items=[(1, order_id, 1, 1, 1.0, EARLY) for order_id in (7, 7, None)],
    )
    assert collect_sorted_rows(approx_orphan_screen(spark, source)) == [(7, 2, EARLY)]


def test_bloom_filter_false_positive_rate_is_under_one_percent_at_capacity(spark):
    num_words = bloom_size(100_000)
    misses_df = filter_bloom_misses(
        spark.range(200_000),
        "id",
        build_bloom_filter(spark.range(100_000), "id", num_words),
        num_words,
    )
    min_id, count = misses_df.selectExpr("min(id)", "count(*)").first()
    assert min_id >= 100_000 and count > 99_000


def test_sample_includes_all_records_of_sampled_customers(spark, warehouse, generated):
    actual = consistent_customer_sample(spark, generated, warehouse.root).toArrow()
    [(customer_count,)] = query_exact_rows(
        "SELECT count(DISTINCT customer_id) FROM raw_customers", generated
    )
    assert (
        abs(actual.num_rows - customer_count / 10)
        <= 1.5 * math.sqrt(customer_count) + 1
    )

    sample_predicate = f"customer_id IN {actual['customer_id'].to_pylist()}"
    customer_filter = "WHERE customer_id = c.customer_id"
    sql = f"""
        WITH $layers
        SELECT customer_id, (SELECT count(*) FROM silver_orders {customer_filter}) AS order_count,
            (SELECT count(*) FROM fact_order_items {customer_filter}) AS line_count,
            (SELECT count(*) FROM silver_payments JOIN silver_orders USING (order_id) {customer_filter}) AS payment_count,
            (SELECT count(*) FROM silver_shipments JOIN silver_orders USING (order_id) {customer_filter}) AS shipment_count,
            (SELECT count(*) FROM silver_returns JOIN fact_order_items USING (order_item_id) {customer_filter}) AS return_count
        FROM silver_customers c WHERE {sample_predicate}
    """
    assert_tables_equal(actual, run_duckdb_query(sql, generated))
    expected_products = run_duckdb_query(
        f"WITH $layers SELECT DISTINCT product_id FROM fact_order_items WHERE {sample_predicate}",
        generated,
    )
    assert_tables_equal(
        warehouse.read("silver_products").select("product_id"), expected_products
    )

    warehouse.replace(
        "silver_products", warehouse.read("silver_products").filter("false")
    )
    with pytest.raises(DataQualityError, match="order_items.product_id"):
        require_no_orphans(warehouse)


def test_sampling_is_uniform_across_id_ranges_and_independent_of_other_customers(spark):
    def sample_ids(customer_count):
        return {
            row.id
            for row in spark.range(customer_count)
            .filter(is_sampled("id", 0.1, 1))
            .collect()
        }

    small_sample = sample_ids(10_000)
    large_sample = sample_ids(20_000)
    assert small_sample == {key for key in large_sample if key < 10_000}
    assert len(small_sample) == pytest.approx(1000, abs=150) and len(
        large_sample - small_sample
    ) == pytest.approx(1000, abs=150)
