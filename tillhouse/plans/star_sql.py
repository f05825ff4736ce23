"""Analytical SQL queries over stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import STAR_FEEDS
from tillhouse.plans.gold import DEFAULT_CALENDAR, GOLD_TABLES, build_gold
from tillhouse.plans.silver import store_silver
from tillhouse.sources.store import TableStore

# Filter on order_month rather than order_date to enable partition pruning. Order items are pre-aggregated
# per customer before joining dim_customers, so a hot key such as a guest account cannot skew the join.
SALES_BY_WEEKDAY = """
WITH per_customer AS (
    SELECT d.quarter, d.day_name, p.category_id, f.customer_id, count(*) AS lines, sum(f.total_price) AS spent
    FROM fact_order_items f
    JOIN dim_date d ON d.date = f.order_date
    JOIN dim_products p ON p.product_id = f.product_id
    WHERE f.order_month >= format_string('%04d-01', :year) AND f.order_month <= format_string('%04d-12', :year)
    GROUP BY d.quarter, d.day_name, p.category_id, f.customer_id
)
SELECT quarter, day_name, category_id,
       sum(lines) AS line_count,
       count(*) AS buyers,
       CAST(coalesce(sum(spent), 0) AS DECIMAL(20, 2)) AS revenue,
       CAST(coalesce(sum(spent) FILTER (WHERE year(signup_date) = :year), 0) AS DECIMAL(20, 2)) AS new_customer_revenue
FROM per_customer JOIN dim_customers USING (customer_id)
GROUP BY quarter, day_name, category_id
"""


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query that references ``tables`` by name, binding ``:name`` markers to ``parameters``.

    The tables are exposed as CTEs scoped to this query, so the session's own tables and views are neither
    shadowed for other queries nor modified.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", dict(parameters or {}), **tables
    )


def query_store(
    store: TableStore,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Iterable[str] = GOLD_TABLES,
) -> DataFrame:
    """Run a query over stored tables, defaulting to the star schema tables."""
    return run_sql(
        store.spark, query, {name: store.read(name) for name in tables}, parameters
    )


def sql_over_star(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    query: str = SALES_BY_WEEKDAY,
    year: int = 2023,
) -> DataFrame:
    """Build the star schema from a load history and run a query for one year.

    The default query returns sales by quarter, weekday and category, including revenue from that year's new
    customers. The date dimension is extended to cover the year so that the join drops no sales.
    """
    warehouse = store_silver(spark, source, target, *STAR_FEEDS)
    date_bounds = [*DEFAULT_CALENDAR, date(year, 1, 1), date(year, 12, 31)]
    build_gold(warehouse, (min(date_bounds), max(date_bounds)))
    return query_store(warehouse, query, {"year": year})
