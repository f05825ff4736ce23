"""Test the ML models on held-out data and on synthetic cases with known results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, run_duckdb_query
from tests.made_up import create_df, collect_sorted_rows
from tillhouse.feeds import ORDERS
from tillhouse.learning.anomalies import (
    fit_anomaly_model,
    order_anomaly_scores,
    score_orders,
)
from tillhouse.learning.classifier import apply_classifier, fit_classifier
from tillhouse.learning.demand import category_demand_forecast, forecast_demand
from tillhouse.learning.recommendations import (
    POPULARITY_TABLE,
    RULES_TABLE,
    product_recommendations,
)
from tillhouse.learning.risks import (
    customer_churn_model,
    late_shipment_model,
    return_risk_model,
)
from tillhouse.learning.segments import (
    RFM_COLUMNS,
    assign_segments,
    customer_segments,
    fit_segments,
)
from tillhouse.shop import StoredShop, derive_shop

RETURNED_SQL = """
    SELECT order_item_id, order_item_id IN (SELECT order_item_id FROM silver_returns) AS returned
    FROM fact_order_items WHERE year(order_date) = 2023
"""
LATE = """
    SELECT shipment_id, status = 'late' AS is_late FROM silver_shipments JOIN silver_orders USING (order_id)
    WHERE status <> 'shipped' AND year(order_date) = 2023
"""
CHURNED_SQL = """
    SELECT customer_id, (min(ago) FILTER (ago > 0))::INT AS recency_days, NOT bool_or(ago BETWEEN -179 AND 0) AS churned
    FROM (SELECT customer_id, DATE '2023-07-01' - order_date AS ago FROM silver_orders)
    GROUP BY customer_id HAVING recency_days <= 365
"""


def roc_auc(labels, probabilities):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("model", "truth", "least_area", "calibration"),
    [
        (return_risk_model, RETURNED_SQL, 0.6, 0.03),
        (late_shipment_model, LATE, 0.6, 0.05),
        (customer_churn_model, CHURNED_SQL, 0.67, 0.12),
    ],
    ids=["returns", "lateness", "churn"],
)
def test_risk_models_meet_holdout_auc_and_calibration_targets(
    spark, generated, model, truth, least_area, calibration
):
    predictions = model(spark, generated).toArrow()
    assert_tables_equal(
        predictions.drop("probability"),
        run_duckdb_query(f"WITH $layers {truth}", generated),
    )
    labels, probabilities = (column.to_pandas() for column in predictions.columns[-2:])
    assert probabilities.between(0, 1).all()
    assert roc_auc(labels, probabilities) >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=calibration)


def test_churn_model_does_not_leak_future_data(spark, warehouse, generated):
    warehouse.replace(
        "silver_orders",
        derive_shop(spark, generated).silver(ORDERS).where("order_date < '2023-07-01'"),
    )
    pre_cutoff_scores, full_history_scores = (
        dict(
            customer_churn_model(spark, source)
            .select("customer_id", "probability")
            .collect()
        )
        for source in (StoredShop(warehouse), generated)
    )
    assert pre_cutoff_scores == pytest.approx(full_history_scores, abs=1e-6)


@pytest.mark.parametrize(
    ("outcomes", "expected"), [([], 0.0), ([False, False], 0.0), ([True], 1.0)]
)
def test_classifier_falls_back_to_base_rate_without_both_classes(
    spark, warehouse, outcomes, expected
):
    train_df = create_df(
        spark, "hit boolean, size double", *[(label, 1.0) for label in outcomes]
    )
    fit_classifier(warehouse, "coin", train_df, "hit", ["size"], [])
    assert collect_sorted_rows(
        apply_classifier(warehouse, "coin", create_df(spark, "size double", (None,)))
    ) == [(None, expected)]


def test_null_and_unseen_features_get_intermediate_scores(spark, warehouse):
    rows = [
        (i < positives, 1.0, store)
        for store, positives in [(1, 10), (2, 90)]
        for i in range(100)
    ]
    train_df = create_df(spark, "hit boolean, size double, store int", *rows)
    fit_classifier(warehouse, "coin", train_df, "hit", ["size"], ["store"])
    test_df = create_df(
        spark, "store int, size double", (None, None), (1, 1.0), (2, 1.0), (3, 1.0)
    )
    missing, low, high, unseen = [
        row[-1]
        for row in collect_sorted_rows(apply_classifier(warehouse, "coin", test_df))
    ]
    assert low < 0.3 < missing < 0.7 < high and 0.3 < unseen < 0.7


def test_segments_are_compact_stable_and_deterministic(spark, generated):
    result = customer_segments(spark, generated).toArrow()
    customers_pdf = result.to_pandas()
    log_rfm = np.log1p(customers_pdf[list(RFM_COLUMNS)].astype(float).to_numpy())
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert_tables_equal(customer_segments(spark, generated), result)


def test_segments_are_independent_of_parallelism(
    spark, generated, configure, monkeypatch
):
    results = []
    for cores in (4, 16):
        configure({"spark.sql.shuffle.partitions": str(cores)})
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        results.append(customer_segments(spark, generated).toArrow())
    assert_tables_equal(*results)


def test_new_customers_are_assigned_to_nearest_stored_segment(spark, warehouse):
    schema = "customer_id bigint, recency_days int, frequency bigint, spend double"
    fit_segments(
        warehouse,
        create_df(spark, schema, (1, 5, 1, 10.0), (2, 5, 1, 10.0), (3, 5, 40, 9000.0)),
    )
    assigned_df = assign_segments(
        warehouse, create_df(spark, schema, (4, 900, 2, 15.0), (5, 1, 30, 5000.0))
    )
    assert collect_sorted_rows(assigned_df.select("customer_id", "segment")) == [
        (4, 0),
        (5, 1),
    ]


def purchases(source, start_date, end_date):
    query = f"""
        WITH $layers
        SELECT customer_id, list(product_id) AS products
        FROM sales WHERE order_date BETWEEN '{start_date}' AND '{end_date}' GROUP BY ALL
    """
    return {
        row["customer_id"]: set(row["products"])
        for row in run_duckdb_query(query, source).to_pylist()
    }


@pytest.mark.parametrize("name", ["generated", "messy"])
def test_recommendations_match_brute_force_and_meet_holdout_hit_rate(
    request, spark, warehouse, name
):
    source = request.getfixturevalue(name)
    recommended = defaultdict(list)
    for customer, rank, product, _ in collect_sorted_rows(
        product_recommendations(spark, source, warehouse.root)
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])

    train = purchases(source, "2020-01-01", "2022-12-31")
    holdout = purchases(source, "2023-01-01", "2024-01-31")
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert [
        product
        for _, product in collect_sorted_rows(
            warehouse.read(POPULARITY_TABLE).select("rank", "product_id")
        )
    ] == popular
    rules = defaultdict(dict)
    for product, consequent, confidence in warehouse.read(RULES_TABLE).collect():
        rules[product][consequent] = confidence

    hits = baseline_hits = 0
    for customer, purchased in train.items():
        confidence_sums = Counter()
        for product in purchased:
            confidence_sums.update(rules[product])
        scores = {
            key: round(
                buyer_counts[key] / len(train) + confidence_sums[key] / len(purchased),
                12,
            )
            for key in popular
            if key not in purchased
        }
        assert (
            recommended[customer]
            == sorted(scores, key=lambda product: (-scores[product], product))[:10]
        )
        hits += not holdout.get(customer, set()).isdisjoint(recommended[customer])
        baseline_hits += not holdout.get(customer, set()).isdisjoint(list(scores)[:10])
    assert set(recommended) == set(train)
    assert hits >= 0.9 * baseline_hits


def test_forecast_outperforms_seasonal_naive_baseline(spark, generated):
    result = category_demand_forecast(spark, generated).toArrow()
    expected_sql = """
        WITH $layers,
        grid AS (
            SELECT DISTINCT category_id, DATE '2024-01-01' + unnest(range(31))::INT AS date
            FROM sales WHERE category_id IS NOT NULL AND year(order_date) BETWEEN 2020 AND 2023
        )
        SELECT category_id, date, count(DISTINCT order_id) FILTER (order_date = date) AS actual,
               count(DISTINCT order_id) FILTER (order_date = date - 364) AS baseline
        FROM grid JOIN sales USING (category_id) GROUP BY category_id, date
    """
    assert_tables_equal(
        result.drop("forecast"), run_duckdb_query(expected_sql, generated)
    )
    daily_pdf = result.to_pandas()
    assert (daily_pdf.forecast >= 0).all()
    assert np.linalg.norm(
        daily_pdf.forecast - daily_pdf.actual
    ) <= 0.95 * np.linalg.norm(daily_pdf.baseline - daily_pdf.actual)


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    monday = date(2024, 1, 1)
    train_dates = [monday - timedelta(days=offset) for offset in range(1, 736)]
    rows = [(1, day, 30 if day.weekday() == 5 else 10) for day in train_dates] + [
        (1, monday, 9999),
        (2, monday, 5),
    ]
    forecast_df = forecast_demand(
        create_df(spark, "category_id bigint, date date, demand bigint", *rows),
        monday,
        7,
    )
    assert [row[-1] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [10, 10, 10, 10, 10, 30, 10]
    )


def test_injected_anomalies_get_highest_scores(spark, warehouse):
    rng, orders = random.Random(3), []
    for order_id in range(500):
        line_count = rng.randint(1, 5)
        units = line_count + rng.randint(0, line_count)
        revenue = Decimal(units * rng.randint(5, 40))
        orders.append(
            (
                order_id,
                line_count,
                units,
                revenue,
                rng.choice([1, 1, 2]),
                revenue,
                rng.choice([0, 0, 0, 1]) * revenue / 2,
            )
        )
    anomalies = {
        "paid_against_due": (-1, 2, 3, Decimal(60), 1, Decimal(6000), Decimal(0)),
        "refund_share": (-2, 2, 3, Decimal(60), 1, Decimal(60), Decimal(600)),
        "units_per_line": (-3, 1, 200, Decimal(4000), 1, Decimal(4000), Decimal(0)),
    }
    schema = (
        "order_id int, line_count int, units int, revenue decimal(20,2), payment_count int, "
        "paid decimal(20,2), refunded decimal(20,2)"
    )
    orders_df = create_df(spark, schema, *orders, *anomalies.values())
    fit_anomaly_model(warehouse, orders_df)
    top_scored = score_orders(warehouse, orders_df).orderBy(F.desc("score")).take(3)
    assert {row.main_signal: row.order_id for row in top_scored} == {
        signal: row[0] for signal, row in anomalies.items()
    }


def test_every_order_with_lines_is_ranked_by_anomaly_score(spark, messy):
    ranked = order_anomaly_scores(spark, messy).toArrow().sort_by("position")
    orders_with_lines = run_duckdb_query(
        "WITH $layers SELECT DISTINCT order_id FROM sales", messy
    )
    assert_tables_equal(ranked.select(["order_id"]), orders_with_lines)
    assert ranked["position"].to_pylist() == list(range(1, ranked.num_rows + 1))
    scores = ranked["score"].to_numpy()
    assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()
