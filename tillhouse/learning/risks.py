"""Risk models for product returns, late shipments and customer churn.

Each job trains on an earlier period, stores its model under ``target`` and scores a later period with the stored
model. The true label is returned with each probability, so the result also serves as a backtest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.orders import with_refunds
from tillhouse.feeds import ORDERS, SHIPMENTS
from tillhouse.learning.classifier import apply_classifier, fit_classifier
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.shop import Source, open_shop
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

_ACTIVITY_WINDOW_DAYS = (30, 90, 180, 365, 730)


def return_risk_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_year: int = 2020,
    scored_year: int = 2023,
) -> DataFrame:
    """Predict the return probability of each order line in ``scored_year`` from its price, quantity and category."""
    shop = open_shop(spark, source)
    year = F.year("order_date")
    numeric_features = {"log_price": F.log1p("price"), "log_units": F.log("qty")}
    examples = with_refunds(
        shop.sales().filter(year.between(first_year, scored_year)), shop
    ).select(
        "order_item_id",
        F.isnotnull("return_count").alias("returned"),
        (year == scored_year).alias("scored"),
        *alias_columns(numeric_features),
        "category_id",
    )
    predictions = _backtest(
        Warehouse(spark, target),
        "return_risk",
        examples,
        "returned",
        list(numeric_features),
        ["category_id"],
    )
    return predictions.select("order_item_id", "returned", "probability")


def late_shipment_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_year: int = 2020,
    scored_year: int = 2023,
) -> DataFrame:
    """Predict the probability that each shipment ordered in ``scored_year`` is late, using order-time features.

    Shipments still in transit have no label and are excluded.
    """
    shop = open_shop(spark, source)
    year = F.year("order_date")
    orders = shop.silver(ORDERS).filter(year.between(first_year, scored_year))
    shipments = shop.silver(SHIPMENTS, ORDERS).filter(
        F.col("status").isin("late", "delivered")
    )
    categorical_features = {
        "store_id": F.col("store_id"),
        "month": F.month("order_date"),
        "weekday": F.weekday("order_date"),
        "promoted": F.isnotnull("promotion_id"),
    }
    examples = lookup_join(
        shipments.select("shipment_id", "order_id", "status"), orders, "order_id"
    ).select(
        "shipment_id",
        (F.col("status") == "late").alias("is_late"),
        (year == scored_year).alias("scored"),
        *alias_columns(categorical_features),
    )
    predictions = _backtest(
        Warehouse(spark, target),
        "late_shipment",
        examples,
        "is_late",
        [],
        list(categorical_features),
    )
    return predictions.select("shipment_id", "is_late", "probability")


def customer_churn_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    trained_at: date = date(2023, 1, 1),
    scored_at: date = date(2023, 7, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Predict the churn probability of each customer who ordered in the year before ``scored_at``.

    Churn means no orders within ``horizon_days``. Features are recency, tenure and order counts before the cutoff.
    """
    if (scored_at - trained_at).days < horizon_days:
        raise ValueError("the training outcomes would reach into the scored period")
    orders = open_shop(spark, source).silver(ORDERS)
    orders_by_cutoff = orders.select(
        "customer_id",
        "order_date",
        F.explode(F.lit([trained_at, scored_at])).alias("cutoff"),
    )
    days_before_cutoff = F.datediff("cutoff", "order_date")
    prior_order_age = F.when(days_before_cutoff > 0, days_before_cutoff)
    numeric_features = {
        "log_recency": F.log(F.min(prior_order_age)),
        "log_tenure": F.log(F.max(prior_order_age)),
        **{
            f"log_orders_{window_days}d": F.log1p(
                F.count_if(prior_order_age <= window_days)
            )
            for window_days in _ACTIVITY_WINDOW_DAYS
        },
    }
    examples = (
        orders_by_cutoff.groupBy(
            "customer_id", (F.col("cutoff") == scored_at).alias("scored")
        )
        .agg(
            F.min(prior_order_age).alias("recency_days"),
            (F.count_if(days_before_cutoff.between(1 - horizon_days, 0)) == 0).alias(
                "churned"
            ),
            *alias_columns(numeric_features),
        )
        .filter(F.col("recency_days") <= 365)
    )
    predictions = _backtest(
        Warehouse(spark, target),
        "customer_churn",
        examples,
        "churned",
        list(numeric_features),
        [],
    )
    return predictions.select("customer_id", "recency_days", "churned", "probability")


def _backtest(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    examples = materialize(examples, "examples")
    is_holdout: Column = F.col("scored")
    fit_classifier(
        warehouse,
        name,
        examples.filter(~is_holdout),
        label_col,
        numeric_cols,
        categorical_cols,
    )
    return apply_classifier(warehouse, name, examples.filter(is_holdout))
