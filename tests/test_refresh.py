"""End-to-end pipeline tests on seven small synthetic CSV files."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import assert_tables_equal
from tests.faults import CrashingWarehouse, SimulatedCrash
from tests.made_up import (
    EARLY,
    LATE,
    create_df,
    collect_sorted_rows,
    write_feeds,
    write_source,
)
from tillhouse.analytics.orders import order_summary
from tillhouse.analytics.products import supplier_scorecard
from tillhouse.analytics.revenue import revenue_cube
from tillhouse.cli import main
from tillhouse.operators.checks import DataQualityError
from tillhouse.plans.gold import FACT, SALES_REPORTING, build_gold, publish_sales
from tillhouse.plans.layers import (
    RunFailedError,
    collect_outcomes,
    run_layer,
    run_report,
)
from tillhouse.plans.refresh import LAYER_TABLES, full_refresh
from tillhouse.plans.silver import build_silver
from tillhouse.plans.star_sql import run_sql, sql_over_star
from tillhouse.quality.rejections import row_count_audit
from tillhouse.sources.raw import read_history
from tillhouse.sources.warehouse import Warehouse

FACT_ROWS = [
    (1, 1, 1, 1, date(2023, 3, 15), "2023-03", 3, Decimal("1.01"), Decimal("3.03"))
]


def get_failures(outcomes):
    return {
        outcome.stored_name: outcome.error or outcome.status
        for outcome in outcomes
        if outcome.status != "ok"
    }


def test_cli_builds_and_queries_star_schema(spark, tmp_path, capsys):
    feeds_dir = write_feeds(tmp_path / "feeds")
    target = str(tmp_path / "ware house")
    assert (
        main(
            [
                "refresh",
                feeds_dir,
                target,
                "--quarantine",
                "--calendar",
                "2023-03-01",
                "2023-03-31",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count(" ok ") == 18
    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(warehouse.read(FACT)) == FACT_ROWS
    assert warehouse.read("dim_date").count() == 31
    assert collect_sorted_rows(
        warehouse.read("quarantine_shipments").select("status", "reasons")
    ) == [("lost", "bad_status")]

    assert (
        main(
            [
                "sql",
                target,
                "SELECT day_name FROM fact_order_items JOIN dim_date ON date = order_date",
            ]
        )
        == 0
    )
    assert "Wednesday" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "net_revenue_after_returns",
                target,
                "--output",
                str(tmp_path / "net"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "net")).first().net_revenue == Decimal(
        "2.02"
    )
    assert main(["silver", target, "--strict"]) == 1
    assert "signup_date (1, first at key 2)" in capsys.readouterr().out


def test_catalog_managed_tables_support_overwrite_audit_and_reports(
    spark, tmp_path, capsys
):
    spark.sql("CREATE DATABASE retail")
    target = "catalog:spark_catalog.retail"
    assert (
        main(
            [
                "refresh",
                write_feeds(tmp_path / "feeds"),
                target,
                "--table-format",
                "orc",
            ]
        )
        == 0
    )
    assert main(["gold", target, "--table-format", "orc"]) == 0
    fact_df = spark.sql("SELECT total_price, order_month FROM retail.fact_order_items")
    assert collect_sorted_rows(fact_df) == [(Decimal("3.03"), "2023-03")]
    assert (
        spark.sql("SHOW TABLES IN retail").filter("tableName NOT LIKE '%_log'").count()
        == 18
    )

    assert main(["verify", target]) == 0
    assert (
        main(["run", "row_count_audit", target])
        == main(["run", "order_summary", target])
        == 0
    )
    assert "fk_customer_id" in capsys.readouterr().out


def test_tables_are_readable_by_name_after_rerun_and_from_another_database(
    spark, tmp_path
):
    feeds_dir = write_feeds(tmp_path / "feeds")
    root = str(tmp_path / "warehouse")
    for _ in range(2):
        outcomes = full_refresh(spark, feeds_dir, Warehouse(spark, root, "shop"))
    Warehouse.open(spark, root, "shop_elsewhere")
    assert len(outcomes) == sum(map(len, LAYER_TABLES.values())) == 18
    for database in ("shop", "shop_elsewhere"):
        row_counts = [
            spark.table(f"{database}.{outcome.stored_name}").count()
            for outcome in outcomes
        ]
        assert row_counts == [outcome.actual_rows for outcome in outcomes]


def test_invalid_feeds_are_reported_together_and_block_downstream_layers(
    spark, warehouse, tmp_path
):
    feeds_dir = write_feeds(
        tmp_path / "feeds", products=None, returns="return_id,order_item_id,refund\n"
    )
    with pytest.raises(
        RunFailedError, match="bronze_products.*bronze_returns"
    ) as exc_info:
        full_refresh(spark, feeds_dir, warehouse)
    report_df = (
        run_report(warehouse, exc_info.value.outcomes)
        .groupBy("layer", "status")
        .sum("row_count")
    )
    assert collect_sorted_rows(report_df) == [
        ("bronze", "failed", None),
        ("bronze", "ok", 11),
        ("gold", "not_run", None),
        ("silver", "not_run", None),
    ]
    assert not warehouse.exists("silver_customers")


def test_run_is_not_resumed_if_later_run_modified_bronze(spark, warehouse, tmp_path):
    feeds_dir = write_feeds(tmp_path / "feeds")
    for table, load_time in [("silver_customers", EARLY), ("bronze_orders", LATE)]:
        with pytest.raises(SimulatedCrash):
            full_refresh(
                spark, feeds_dir, CrashingWarehouse(warehouse, table), load_time
            )
    full_refresh(spark, feeds_dir, warehouse, resume=True)
    assert collect_sorted_rows(
        warehouse.read("silver_orders").select("ingestion_timestamp")
    ) == [(LATE,)]


def test_unexpected_error_fails_one_table_and_skips_downstream_tables(spark):
    steps = {
        "root": lambda: 1 // 0,
        "other": lambda: 1,
        "child": lambda: 1,
        "grandchild": lambda: 1,
    }
    outcomes = collect_outcomes(
        run_layer,
        spark,
        "gold",
        steps,
        {"child": ["other", "root"], "grandchild": ["child"]},
    )
    assert [(outcome.status, outcome.culprit) for outcome in outcomes] == [
        ("failed", None),
        ("ok", None),
        ("skipped", "root"),
        ("skipped", "child"),
    ]


@pytest.fixture
def published(spark, warehouse, messy):
    build_silver(warehouse, read_history(spark, messy))
    build_gold(warehouse)
    return warehouse


def test_reports_match_for_stored_and_derived_tables(spark, published, messy):
    for report in (order_summary, revenue_cube, supplier_scorecard):
        assert_tables_equal(report(spark, published.root), report(spark, messy))


def test_parent_failure_preserves_existing_rows_in_downstream_tables(
    spark, published, empty
):
    history = read_history(spark, empty)
    del history["products"]
    outcomes = collect_outcomes(build_silver, published, history)
    expected_failures = {
        "silver_products": "missing_table",
        "silver_order_items": "missing_parent",
        "silver_returns": "missing_parent",
    }
    assert get_failures(outcomes) == expected_failures
    assert {
        outcome.stored_name
        for outcome in outcomes
        if not published.read(outcome.stored_name).isEmpty()
    } == set(expected_failures)


def test_failed_quality_check_blocks_table_write(published):
    for name in ("silver_orders", "silver_customers"):
        published.append(name, published.read(name))
    assert get_failures(collect_outcomes(build_gold, published)) == {
        FACT: "row_count",
        "dim_customers": "repeated_keys",
    }
    table_dirs = [
        Path(published.root.removeprefix("file:"), name)
        for name in (FACT, "dim_customers", "dim_products")
    ]
    assert [len(list(table_dir.iterdir())) for table_dir in table_dirs] == [1, 1, 2]


def test_dimension_join_fan_out_blocks_sales_reporting_table(published):
    published.append("dim_products", published.read("dim_products"))
    with pytest.raises(DataQualityError, match="fact rows into"):
        publish_sales(published)
    assert not published.exists(SALES_REPORTING)


def test_query_for_year_beyond_default_calendar_counts_all_lines(spark, tmp_path):
    order_dates = ["2023-12-31", "2024-01-31", "2024-02-01", "2024-12-31"]
    source = write_source(
        tmp_path,
        customers=[(1, "Ava", None, EARLY)],
        products=[(1, 1, 1, 2.0, EARLY)],
        orders=[
            (key, 1, 1, order_date, None, EARLY)
            for key, order_date in enumerate(order_dates)
        ],
        order_items=[(key, key, 1, 1, 2.0, EARLY) for key in range(4)],
    )
    assert (
        sum(row.line_count for row in sql_over_star(spark, source, year=2024).collect())
        == 3
    )


def test_run_sql_uses_supplied_tables_and_preserves_session_views(spark):
    spark.range(5).createOrReplaceTempView("stock")
    query = """
        WITH marked AS (SELECT '{x}' AS mark, * FROM stock) SELECT * FROM marked WHERE sku > :low ORDER BY sku DESC;
    """
    result_df = run_sql(
        spark,
        query,
        {"stock": create_df(spark, "sku int", (1,), (2,), (3,))},
        {"low": 1},
    )
    assert [tuple(row) for row in result_df.collect()] == [("{x}", 3), ("{x}", 2)]
    assert [row.viewName for row in spark.sql("SHOW VIEWS").collect()] == ["stock"]
    assert spark.table("stock").count() == 5
    spark.catalog.dropTempView("stock")
