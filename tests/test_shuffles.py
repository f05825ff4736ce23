"""Tests that large tables are shuffled only when necessary."""

from __future__ import annotations

from datetime import date

import pytest

from tests.faults import CrashingWarehouse, SimulatedCrash
from tests.made_up import LATE, collect_sorted_rows
from tests.shuffles import (
    ZERO_BROADCAST_THRESHOLD_CONF,
    ORDER_LINE_COUNT,
    count_full_shuffles,
    full_shuffles_of_writes,
    plan_nodes,
    write_shop_source,
)
from tillhouse.feeds import LOAD_TIME
from tillhouse.learning import recommendations, segments
from tillhouse.plans import gold, refresh, rollback, silver, star_sql
from tillhouse.plans.layers import collect_outcomes
from tillhouse.sources.csv_feeds import CsvFeeds
from tillhouse.sources.raw import read_history
from tillhouse.streaming.lines import stream_monthly_revenue

# Order lines are shuffled once to join with orders and once to partition by month.
FACT_BUILD_SHUFFLES = 2


@pytest.fixture
def shop(configure, tmp_path) -> str:
    configure(ZERO_BROADCAST_THRESHOLD_CONF)
    return write_shop_source(tmp_path)


@pytest.fixture
def feeds(spark, shop, tmp_path) -> CsvFeeds:
    csv_feeds = CsvFeeds(str(tmp_path / "feeds"))
    for name, df in read_history(spark, shop).items():
        csv_feeds.write(name, df.drop(LOAD_TIME))
    return csv_feeds


def test_rollback_shuffles_only_affected_rows(spark, shop):
    with full_shuffles_of_writes() as shuffles:
        report = rollback.load_rollback(spark, shop, start=LATE, end=date.max)
    # Checksumming the rebuilt fact table requires one more join of order lines to orders.
    assert sum(shuffles) + count_full_shuffles(report) == FACT_BUILD_SHUFFLES + 1
    assert collect_sorted_rows(report.groupBy("change").count()) == [
        ("restored", 22),
        ("reverted", 2),
    ]


def test_customer_segmentation_does_not_shuffle_order_lines(spark, shop):
    with full_shuffles_of_writes() as shuffles:
        segments_df = segments.customer_segments(spark, shop)
    assert sum(shuffles) == 0
    assert collect_sorted_rows(segments_df.select("spend")) == [
        (180,),
        (200,),
        (400,),
        (800,),
        (1600,),
        (1608,),
        (3200,),
    ]


def test_fact_distinct_key_count_avoids_full_shuffle(spark, shop):
    report = gold.gold_run(spark, shop)
    assert count_full_shuffles(report) == 0
    assert collect_sorted_rows(report.select("distinct_keys")) == [
        (1,),
        (7,),
        (1492,),
        (ORDER_LINE_COUNT - 10,),
    ]


def test_scoring_partition_count_scales_with_candidate_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 1000)
    popularity = spark.range(40).selectExpr(
        "id AS product_id", "id AS rank", "1 / (id + 2) AS reach"
    )
    rules = spark.range(1).selectExpr(
        "id AS product_id", "39L AS implied_id", "0.5D AS confidence"
    )
    warehouse.replace(recommendations.POPULARITY_TABLE, popularity)
    warehouse.replace(recommendations.RULES_TABLE, rules)
    recommendations_df = recommendations.recommend(
        warehouse, spark.range(1000).selectExpr("id AS customer_id", "0L AS product_id")
    )
    partition_counts = [
        node.numPartitions()
        for node in plan_nodes(recommendations_df)
        if node.nodeName() == "Exchange"
    ]
    assert max(partition_counts) == 14


def test_streaming_revenue_shuffles_lines_only_for_order_and_product_joins(spark, shop):
    with full_shuffles_of_writes() as shuffles:
        totals = stream_monthly_revenue(spark, shop)
    assert sum(shuffles) == 2
    assert collect_sorted_rows(totals.select("order_month", "units")) == [
        ("2023-01", ORDER_LINE_COUNT // 2 - 10),
        ("2023-02", ORDER_LINE_COUNT // 2 + 4),
    ]


def test_silver_build_and_row_counts_do_not_shuffle_order_lines(spark, shop):
    with full_shuffles_of_writes() as shuffles:
        log = silver.silver_cleaning_log(spark, shop, earlier_runs=[])
    assert sum(shuffles) == 0
    counts = log.filter("table_name = 'order_items'").select(
        "rows_before", "rows_after"
    )
    assert collect_sorted_rows(counts) == [
        (ORDER_LINE_COUNT, ORDER_LINE_COUNT - 10),
        (ORDER_LINE_COUNT, ORDER_LINE_COUNT),
        (ORDER_LINE_COUNT + 1, ORDER_LINE_COUNT),
    ]


def test_reporting_table_count_skips_joins_to_valid_dimensions(
    spark, shop, monkeypatch
):
    dataframe_cls, shuffles = type(spark.range(0)), []
    original_count = dataframe_cls.count

    def count_spy(df):
        shuffles.append(count_full_shuffles(df.groupBy().count()))
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    assert gold.sales_reporting_table(spark, shop).count() == ORDER_LINE_COUNT - 10
    assert sum(shuffles) == 0


def test_resumed_refresh_shuffles_lines_only_for_fact_build(spark, feeds, warehouse):
    with pytest.raises(SimulatedCrash):
        refresh.full_refresh(
            spark, feeds, CrashingWarehouse(warehouse, "silver_order_items")
        )
    with full_shuffles_of_writes() as shuffles:
        refresh.full_refresh(spark, feeds, warehouse, resume=True)
    assert sum(shuffles) == FACT_BUILD_SHUFFLES
    assert warehouse.read(gold.FACT).count() == ORDER_LINE_COUNT


def test_full_refresh_shuffles_lines_only_for_fact_build(spark, feeds, warehouse):
    with full_shuffles_of_writes() as shuffles:
        refresh.full_refresh(spark, feeds, warehouse)
    assert sum(shuffles) == FACT_BUILD_SHUFFLES
    assert collect_sorted_rows(warehouse.read(gold.FACT).groupBy("qty").count()) == [
        (1, ORDER_LINE_COUNT - 1),
        (5, 1),
    ]


def test_sql_over_star_shuffles_lines_only_for_fact_build(spark, shop):
    with full_shuffles_of_writes() as shuffles:
        result_df = star_sql.sql_over_star(spark, shop)
    assert sum(shuffles) == FACT_BUILD_SHUFFLES
    assert collect_sorted_rows(result_df.select("day_name", "line_count")) == [
        ("Sunday", ORDER_LINE_COUNT // 2),
        ("Thursday", ORDER_LINE_COUNT // 2 - 10),
    ]


def test_silver_build_with_failed_table_cleans_others_without_full_shuffle(
    spark, shop, warehouse
):
    history = read_history(spark, shop)
    del history["payments"]
    with full_shuffles_of_writes() as shuffles:
        outcomes = collect_outcomes(silver.build_silver, warehouse, history)
    assert sum(shuffles) == 0
    assert [outcome.actual_rows for outcome in outcomes] == [
        7,
        1,
        40,
        ORDER_LINE_COUNT - 10,
        None,
        1,
        1,
    ]


def test_silver_run_and_report_do_not_shuffle_order_lines(spark, shop):
    with full_shuffles_of_writes() as shuffles:
        report = silver.silver_run(spark, shop)
    assert sum(shuffles) + count_full_shuffles(report) == 0
    assert (ORDER_LINE_COUNT + 1, ORDER_LINE_COUNT - 10) in collect_sorted_rows(
        report.select("rows_in", "row_count")
    )
