"""Test report edge cases on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.made_up import EARLY, LATE, collect_sorted_rows, write_source
from tillhouse.analytics import (
    customers,
    orders,
    products,
    restatement,
    revenue,
    timelines,
)
from tillhouse.quality import arrivals, rejections, uploads

CENT = Decimal("0.01")


def customer(key, signup=None, city="Ava", loaded=EARLY):
    return key, city, signup, loaded


def product(key, category=1, price=1.0):
    return key, category, 1, price, EARLY


def order(key, day="2023-03-01", buyer=1, promotion=None, loaded=EARLY):
    return key, buyer, 1, day and str(day), promotion, loaded


def line(key, order_id, price, product_id=1, qty=1, loaded=EARLY):
    return key, order_id, product_id, qty, price, loaded


def load_time_after(days):
    return EARLY + timedelta(days=days)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given rows and collects the selected columns.

    The customers and products feeds each default to a single row with ID 1.
    """

    def run_query(query, columns, where="true", **rows_by_feed):
        source = write_source(
            tmp_path,
            **{"customers": [customer(1)], "products": [product(1)], **rows_by_feed},
        )
        return collect_sorted_rows(
            query(spark, source).filter(where).select(*columns.split())
        )

    return run_query


def test_payments_are_reconciled_to_the_cent(report):
    payments = [
        (1, 1, 10.0),
        (1, 1, 10.0),
        (2, 2, 9.99),
        (3, 3, 10.01),
        (4, 4, 10.0),
        (5, 4, 10.0),
        (6, 6, 1.0),
    ]
    payments += [(7, 7, 4.0), (8, 7, 4.0)]
    assert report(
        orders.payment_reconciliation,
        "order_id difference finding",
        orders=map(order, range(1, 9)),
        order_items=[line(key, key, 10.0) for key in (1, 2, 3, 4, 5, 7)],
        payments=[(*payment, EARLY) for payment in payments],
    ) == [
        (2, -CENT, "underpaid"),
        (3, CENT, "overpaid"),
        (4, 10, "double_charged"),
        (5, -10, "unpaid"),
        (6, 1, "no_lines"),
        (7, -2, "underpaid"),
    ]


def test_refund_equal_to_line_total_is_not_over_refund(report):
    assert report(
        orders.over_refunded_items,
        "order_item_id return_count excess crossing_return_id",
        orders=[order(1)],
        order_items=[line(1, 1, 10.0), line(2, 1, 10.0)],
        returns=[
            (1, 1, 10.0, EARLY),
            (2, 2, 0.01, LATE),
            (3, 2, 6.0, EARLY),
            (4, 2, 4.0, EARLY),
        ],
    ) == [(2, 3, CENT, 2)]


def test_promotion_is_compared_only_to_same_month_baseline(report):
    order_rows = [
        order(1),
        order(2, "2023-03-31"),
        order(3, promotion=7),
        order(4, "2023-04-01", promotion=7),
    ]
    assert report(
        revenue.promotion_performance,
        "promotion_id order_count revenue compared_orders value_ratio",
        orders=[*order_rows, order(5, "2022-03-01", promotion=8)],
        order_items=[line(1, 1, 20.0), line(3, 3, 15.0), line(4, 4, 100.0)],
    ) == [(7, 2, 115, 1, 1.5), (8, 1, 0, 0, None)]


def test_abc_class_boundaries_are_exactly_80_and_95_percent(report):
    assert report(
        products.product_abc_classes,
        "product_id abc_class",
        products=map(product, range(1, 7)),
        orders=[order(1)],
        order_items=[
            line(key, 1, price, key)
            for key, price in enumerate([60.0, 20.0, 10.0, 5.0, 5.0], start=1)
        ],
    ) == [(1, "A"), (2, "A"), (3, "B"), (4, "B"), (5, "C"), (6, "unsold")]


def test_elasticity_ignores_differences_between_products(report):
    sales = [
        (1, 1.0, 4),
        (1, 2.0, 1),
        (2, 100.0, 40),
        (2, 200.0, 10),
        (3, 5.0, 1),
        (3, 5.0, 9),
    ]
    assert report(
        products.price_elasticity,
        "category_id varied_products elasticity",
        products=[product(1), product(2), product(3, category=2)],
        orders=[order(1)],
        order_items=[
            line(key, 1, price, product_id, qty)
            for key, (product_id, price, qty) in enumerate(sales)
        ],
    ) == [(1, 2, pytest.approx(-2)), (2, 0, None)]


def test_tied_customers_get_equal_rfm_scores(report):
    order_dates = [
        "2024-01-31",
        "2024-01-31",
        "2024-01-01",
        "2020-01-01",
        "2023-02-01",
        "2024-02-01",
    ]
    assert report(
        customers.customer_rfm_scores,
        "customer_id recency_days r_score f_score m_score",
        customers=map(customer, range(6)),
        orders=[
            order(key, order_date, key) for key, order_date in enumerate(order_dates)
        ],
        order_items=[line(key, key, key + 1.0) for key in range(6)],
    ) == [
        (0, 1, 4, 1, 1),
        (1, 1, 4, 1, 2),
        (2, 31, 3, 1, 3),
        (3, 1492, 1, 1, 4),
        (4, 365, 2, 1, 5),
    ]


def test_cohort_retention_uses_calendar_months_without_gaps(report):
    assert report(
        customers.signup_cohort_retention,
        "signup_month months_since retention cumulative_revenue",
        customers=[
            customer(1, "2023-11-30"),
            customer(2, "2023-11-01"),
            customer(3, "2024-02-01"),
        ],
        orders=[order(1, "2023-10-31"), order(2, "2023-11-01"), order(3, "2024-01-01")],
        order_items=[line(key, key, float(key)) for key in (1, 2, 3)],
    ) == [("2023-11", 0, 0.5, 2), ("2023-11", 1, 0, 2), ("2023-11", 2, 0.5, 5)]


def test_customer_is_won_back_after_181_days_but_not_180(report):
    order_dates = [
        date(2022, 1, 1) + timedelta(days=offset) for offset in (0, 0, 180, 361)
    ]
    assert report(
        customers.repeat_purchase_gaps,
        "order_id gap_days kind",
        orders=map(order, range(5), [*order_dates, None]),
    ) == [
        (0, None, "first"),
        (1, 0, "repeat"),
        (2, 180, "repeat"),
        (3, 181, "won_back"),
    ]


def test_revenue_growth_resets_ytd_in_january_and_avoids_division_by_zero(report):
    assert report(
        revenue.monthly_revenue_growth,
        "year_month revenue_ytd month_ratio year_ratio",
        "year_month BETWEEN '2020-12' AND '2021-02'",
        orders=map(
            order, range(4), ["2019-12-31", "2020-01-01", "2020-12-31", "2021-01-01"]
        ),
        order_items=[
            line(key, key, price) for key, price in enumerate([99.0, 10.0, 20.0, 5.0])
        ],
    ) == [
        ("2020-12", 30, None, None),
        ("2021-01", 5, 0.25, 0.5),
        ("2021-02", 5, 0, None),
    ]


def test_arrival_delays_use_calendar_days_and_nearest_rank_percentiles(report):
    assert report(
        arrivals.late_arrival_profile,
        "children never_arrived waited median_days p95_days max_days",
        "child_table = 'orders'",
        customers=[
            customer(days, loaded=load_time_after(days).replace(hour=0))
            for days in range(21)
        ],
        orders=[order(key, buyer=key) for key in range(22)] + [order(22, buyer=None)],
    ) == [(22, 1, 20, 10, 19, 20)]


def test_load_volumes_at_50_and_175_percent_of_baseline_are_normal(report):
    volumes = [4] * 28 + [2, 1, 0, 7, 8]
    assert report(
        arrivals.load_volume_anomalies,
        "row_count verdict",
        "table_name = 'payments' AND baseline IS NOT NULL",
        payments=[
            (1, 1, 1.0, load_time_after(day))
            for day, row_count in enumerate(volumes)
            for _ in range(row_count)
        ],
    ) == [(0, "missing"), (1, "low"), (2, "normal"), (7, "normal"), (8, "high")]


def test_rejected_line_is_attributed_to_first_cause(report):
    sales = [
        (404, 0.0, 404),
        (404, 1.0, 404),
        (2, 2.0, 404),
        (1, 3.0, None),
        (1, 4.0, 2),
        (1, 5.0, 1),
    ]
    assert report(
        rejections.lost_revenue_by_cause,
        "revenue cause",
        products=[product(1), product(2, price=0.0)],
        orders=[order(1), order(2, buyer=404)],
        order_items=[line(key, *values) for key, values in enumerate(sales)],
    ) == [
        (None, "bad_line"),
        (1, "unknown_order"),
        (2, "unknown_customer"),
        (3, "unknown_product"),
        (4, "bad_product"),
        (5, "kept"),
    ]


def test_schema_drift_reports_case_mismatch_as_missing_and_extra_column(report):
    headers = [
        '"payment_id",order_id,amount',
        "payment_id,order_id,amount",
        "payment_id,Order_ID,amount,z,z",
    ]
    headers += ["amount,order_id,payment_id", ""]
    assert report(
        uploads.schema_drift_report,
        "missing_columns extra_columns reordered breaking files",
        feed_files=[
            (key, "payments", EARLY, header) for key, header in enumerate(headers)
        ],
    ) == [
        ("", "", False, False, 2),
        ("", "", True, False, 1),
        ("order_id", "Order_ID,z", False, True, 1),
    ]


def test_milestone_keeps_earliest_timestamp_unless_record_is_invalidated(report):
    assert report(
        timelines.order_milestones,
        "order_id paid_at shipped_at days_to_delivery stage",
        orders=[order(1, EARLY.date()), order(2)],
        payments=[
            (1, 1, 1.0, EARLY),
            (1, 1, 2.0, LATE),
            (2, 2, 1.0, EARLY),
            (2, 2, 0.0, LATE),
        ],
        shipments=[
            (1, 1, "shipped", load_time_after(1)),
            (1, 1, " Delivered", load_time_after(3)),
        ],
    ) == [
        (1, EARLY, load_time_after(1), 3, "delivered"),
        (2, None, None, None, "placed"),
    ]


def test_city_change_is_effective_from_load_date(report):
    assert report(
        timelines.city_revenue_as_of,
        "city revenue_then revenue_now",
        customers=[customer(1), customer(1, city="Bel", loaded=load_time_after(10))],
        orders=[order(days, load_time_after(days).date()) for days in (-1, 9, 10)],
        order_items=[line(1, -1, 100.0), line(2, 9, 1.0), line(3, 10, 10.0)],
    ) == [("Ava", 1, 0), ("Bel", 110, 111)]


def test_month_closes_at_start_of_sixth_day_of_next_month(report):
    cutoff = load_time_after(5).replace(hour=0)
    lines = [
        line(1, 1, 1.0, loaded=cutoff - timedelta(microseconds=1)),
        line(2, 1, 10.0, loaded=cutoff),
    ]
    lines += [
        line(3, 1, 100.0),
        line(3, 1, 150.0, loaded=cutoff),
        line(4, 1, 1000.0),
        line(4, 1, 0.0, loaded=cutoff),
    ]
    assert report(
        restatement.revenue_restatement,
        "reported_revenue added_revenue removed_revenue corrected_revenue current_revenue",
        "year_month = '2022-04'",
        orders=[order(1, "2022-04-30")],
        order_items=lines,
    ) == [(1101, 10, 1000, 50, 161)]
