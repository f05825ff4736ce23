"""Test physical plan properties that timing on small inputs cannot reveal."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, run_duckdb_query
from tillhouse.analytics import customers, orders, products, revenue
from tillhouse.expected import load_expected_sql
from tillhouse.feeds import ORDER_ITEMS, ORDERS
from tillhouse.learning.recommendations import POPULARITY_TABLE, RULES_TABLE, recommend
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star import build_date_dimension
from tillhouse.plans.star_sql import SALES_BY_WEEKDAY, run_sql, sql_over_star
from tillhouse.quality import arrivals, rejections, structure, uploads
from tillhouse.shop import derive_shop

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        arrivals.late_arrival_profile,
        customers.rolling_active_customers,
        customers.signup_cohort_retention,
        orders.order_summary,
        products.fact_list_price_as_of,
        products.supplier_scorecard,
        rejections.orphan_keys_report,
        rejections.row_count_audit,
        revenue.daily_revenue_calendar,
        revenue.revenue_cube,
        structure.join_row_count_check,
        uploads.csv_type_inference,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, configure, generated, query
):
    configure(NO_BROADCAST_CONF)
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", get_executed_plan(query(spark, generated))
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, how, kind
):
    configure(NO_BROADCAST_CONF)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    sku_expr = f"CAST(if(id < 30000, 0, id) AS {kind}) AS sku"
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        sku_expr, "xxhash64(id) AS load"
    )
    # Only even keys match, so every join type returns rows and stays in the final plan.
    lookup_df = (
        spark.range(0, 80_000, 2)
        .selectExpr(f"CAST(id AS {kind}) AS sku")
        .groupBy("sku")
        .count()
    )
    joined_df = lookup_join(skewed_df, lookup_df, "sku", how)
    aggregated_df = joined_df.groupBy("sku").agg(*map(F.max, joined_df.columns[1:]))
    aggregated_df.collect()
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize(
    "query",
    [
        orders.order_summary,
        products.fact_list_price_as_of,
        rejections.orphan_keys_report,
    ],
)
def test_results_are_correct_with_forced_shuffle_and_skew_joins(
    spark, configure, messy, query
):
    configure(NO_BROADCAST_CONF)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_tables_equal(
        query(spark, messy), run_duckdb_query(load_expected_sql(query), messy)
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, generated):
    plan = get_executed_plan(derive_shop(spark, generated).latest(ORDER_ITEMS))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_parent_without_rules_is_pruned_to_key_column(spark, generated):
    assert "ReadSchema: struct<customer_id:bigint>" in get_executed_plan(
        derive_shop(spark, generated).silver(ORDERS)
    )


def test_parent_scan_is_pruned_after_last_validated_column(spark, generated):
    read_schema = "ReadSchema: struct<order_id:bigint,customer_id:bigint,ingestion_timestamp:timestamp_ntz>"
    assert read_schema in get_executed_plan(
        derive_shop(spark, generated).silver(ORDER_ITEMS)
    )


def test_top_products_limit_is_applied_before_shuffle(spark, generated):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(products.top_products_per_category(spark, generated)),
    )


def test_file_validation_avoids_shuffle_and_splits_content_once(spark, generated):
    plan = get_executed_plan(
        uploads.feed_file_validation(spark, generated).where("status = 'ok'")
    )
    assert "Exchange" not in plan
    assert plan.count("split(content") == 1


def test_year_filter_prunes_month_partitions(spark, configure, messy):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2023-01[^]]*<= 2023-12",
        get_executed_plan(sql_over_star(spark, messy)),
    )


def collect_shuffle_joins(df):
    """Execute the query and return each shuffle join's output row count, keyed by its plan description."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    joins = {}
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if re.match("SortMergeJoin|ShuffledHashJoin", node.nodeName()):
            joins[node.simpleString(10)] = node.metrics().apply("numOutputRows").value()
    return joins


def test_skewed_customer_is_aggregated_before_dimension_join(spark, configure):
    configure(NO_BROADCAST_CONF)
    date_literal = "DATE '2023-03-01'"
    fact_exprs = [
        "if(id < 30000, 0, id) AS customer_id",
        "0L AS product_id",
        f"{date_literal} AS order_date",
        "1.0 AS total_price",
    ]
    tables = {
        "fact_order_items": spark.range(30_100).selectExpr(
            *fact_exprs, "'2023-03' AS order_month"
        ),
        "dim_customers": spark.range(40_000).selectExpr(
            "id AS customer_id", f"{date_literal} AS signup_date"
        ),
        "dim_products": F.broadcast(
            spark.range(1).selectExpr("id AS product_id", "id AS category_id")
        ),
        "dim_date": F.broadcast(
            build_date_dimension(spark, date(2023, 3, 1), date(2023, 3, 2))
        ),
    }
    assert list(
        collect_shuffle_joins(
            run_sql(spark, SALES_BY_WEEKDAY, tables, {"year": 2023})
        ).values()
    ) == [101]


def test_popular_product_candidates_bypass_shuffle_joins(spark, configure, warehouse):
    configure(NO_BROADCAST_CONF)
    warehouse.replace(
        POPULARITY_TABLE,
        spark.range(40).selectExpr(
            "id AS product_id", "id AS rank", "1 / (id + 2) AS reach"
        ),
    )
    warehouse.replace(
        RULES_TABLE,
        spark.range(1).selectExpr(
            "id AS product_id", "39L AS implied_id", "0.5D AS confidence"
        ),
    )
    lines_df = spark.range(1000).selectExpr("id AS customer_id", "id % 3 AS product_id")
    assert max(collect_shuffle_joins(recommend(warehouse, lines_df)).values()) == 1000
    assert_tables_equal(
        recommend(warehouse, lines_df, common_ranks=4), recommend(warehouse, lines_df)
    )
