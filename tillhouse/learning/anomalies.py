"""Anomaly detection for orders that pass all rule-based checks.

Normal orders are modelled as a multivariate Gaussian over a few log-transformed signals, and each order is scored
by its Mahalanobis distance. Because the model captures the covariance between signals, it also detects unusual
combinations of individually normal values, such as a single cheap line with several payments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.orders import order_summary
from tillhouse.operators.frames import alias_columns, create_local_dataframe
from tillhouse.operators.running import add_preceding_aggregates
from tillhouse.shop import Source
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

MODEL_TABLE = "model_normal_orders"
METRIC_COLUMNS = ("line_count", "units", "revenue", "payment_count", "paid", "refunded")

# Added to the covariance diagonal so that the matrix stays invertible when a signal is constant in training.
_MIN_VARIANCE = 1e-4


def _signal_expressions() -> dict[str, Column]:
    return {
        "many_lines": F.log("line_count"),
        "units_per_line": F.log("units") - F.log("line_count"),
        "unit_price": F.log1p("revenue") - F.log("units"),
        "many_payments": F.log1p("payment_count"),
        "paid_against_due": F.log1p("paid") - F.log1p("revenue"),
        "refund_share": F.log1p(
            F.col("refunded").cast("double") / (F.col("revenue") + 1)
        ),
    }


def fit_anomaly_model(warehouse: Warehouse, orders: DataFrame) -> None:
    """Fit the model in a single pass and store each signal's mean and row of the inverse covariance matrix."""
    signal_names = list(_signal_expressions())
    means, covariance = (
        orders.select(*alias_columns(_signal_expressions()))
        .agg(
            F.array(*[F.zeroifnull(F.avg(name)) for name in signal_names]),
            F.array(
                *[
                    F.array(
                        *[
                            F.zeroifnull(F.covar_pop(*sorted((a, b))))
                            for b in signal_names
                        ]
                    )
                    for a in signal_names
                ]
            ),
        )
        .first()
    )
    precision = np.linalg.inv(
        np.array(covariance) + _MIN_VARIANCE * np.eye(len(signal_names))
    )
    model_rows = [
        {"signal": name, "mean": mean, "precision": dict(zip(signal_names, row))}
        for name, mean, row in zip(signal_names, means, precision.tolist())
    ]
    schema = "signal string, mean double, precision map<string, double>"
    warehouse.replace(
        MODEL_TABLE,
        create_local_dataframe(warehouse.spark, model_rows, schema).coalesce(1),
    )


def score_orders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add each order's ``score`` under the stored model, and the ``main_signal`` that contributes most to it."""
    model_rows = sorted(warehouse.read(MODEL_TABLE).collect())
    signals = _signal_expressions()
    centred = orders.withColumns(
        {row.signal: signals[row.signal] - row.mean for row in model_rows}
    )
    contributions = {
        row.signal: F.col(row.signal)
        * sum(F.col(other) * weight for other, weight in sorted(row.precision.items()))
        for row in model_rows
    }
    top_contribution = F.greatest(
        *[
            F.struct(F.col(name).alias("part"), F.lit(name).alias("signal"))
            for name in contributions
        ]
    )
    return centred.withColumns(contributions).select(
        *orders.columns,
        F.round(
            F.sqrt(F.greatest(sum(map(F.col, contributions)), F.lit(0.0))), 6
        ).alias("score"),
        top_contribution["signal"].alias("main_signal"),
    )


def order_anomaly_scores(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rank clean, non-empty orders by anomaly score (highest at ``position`` 1) and include their metrics."""
    warehouse = Warehouse(spark, target)
    orders = (
        order_summary(spark, source)
        .filter(F.col("line_count") > 0)
        .select("order_id", *METRIC_COLUMNS)
    )
    orders = materialize(orders, "orders")
    fit_anomaly_model(warehouse, orders)
    ranked = add_preceding_aggregates(
        score_orders(warehouse, orders),
        [F.desc("score"), "order_id"],
        {"ahead": F.lit(1)},
    )
    return ranked.select(
        "order_id",
        (F.col("ahead") + 1).alias("position"),
        "score",
        "main_signal",
        *METRIC_COLUMNS,
    )
