"""Month-ahead forecast of daily demand per category.

The forecast is level * seasonal factor * weekday factor. The level is the category's mean daily demand over the
last year. Both factors are pooled across categories, because a single category's daily demand is too noisy.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.star import CALENDAR_START, explode_date_range
from tillhouse.shop import Source, open_shop
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

FORECASTS_TABLE = "demand_forecasts"

# 52 weeks, so that a one-year lag falls on the same weekday.
_SEASONAL_PERIOD_DAYS = 364


def daily_demand(sales: DataFrame) -> DataFrame:
    """Return ``demand``, the number of distinct orders, per ``category_id`` and ``date``."""
    valid_sales = sales.dropna(subset=["category_id", "order_date"])
    grouped = valid_sales.groupBy("category_id", F.col("order_date").alias("date"))
    return grouped.agg(F.count_distinct("order_id").alias("demand"))


def forecast_demand(
    demand: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return each category's ``forecast`` for ``horizon_days`` days from ``start_date``, using only earlier demand."""
    history = demand.filter(F.col("date") < start_date).withColumn(
        "age", F.datediff(F.lit(start_date), "date")
    )
    age, order_count = F.col("age"), F.col("demand")

    level = (
        F.zeroifnull(F.sum(F.when(age <= _SEASONAL_PERIOD_DAYS, order_count)))
        / _SEASONAL_PERIOD_DAYS
    ).alias("level")
    forecast_dates = explode_date_range(
        F.lit(start_date), F.lit(start_date + timedelta(days=horizon_days - 1))
    )
    grid = (
        history.groupBy("category_id")
        .agg(level)
        .withColumn("date", forecast_dates)
        .withColumn("weekday", F.weekday("date"))
    )

    # Ratio of mean demand in the same period last year to that of the year preceding it. This captures both
    # seasonality and trend, and needs about two years of history.
    same_period_mean = (
        F.sum(
            F.when(
                age.between(
                    _SEASONAL_PERIOD_DAYS - horizon_days + 1, _SEASONAL_PERIOD_DAYS
                ),
                order_count,
            )
        )
        / horizon_days
    )
    preceding_year_mean = (
        F.sum(
            F.when(
                age.between(_SEASONAL_PERIOD_DAYS + 1, 2 * _SEASONAL_PERIOD_DAYS),
                order_count,
            )
        )
        / _SEASONAL_PERIOD_DAYS
    )
    seasonal_factor = history.agg(
        F.when(
            F.max(age) > 2 * _SEASONAL_PERIOD_DAYS - horizon_days,
            safe_divide(same_period_mean, preceding_year_mean),
        )
    ).scalar()

    weekday_totals = history.groupBy(F.weekday("date").alias("weekday")).agg(
        F.sum(order_count).alias("on_weekday")
    )
    weekday_factor = safe_divide(
        F.zeroifnull("on_weekday") * 7, history.agg(F.sum(order_count)).scalar()
    )
    forecast = F.col("level") * F.coalesce(seasonal_factor, F.lit(1.0)) * weekday_factor
    return grid.join(weekday_totals, "weekday", "left").select(
        "category_id", "date", forecast.alias("forecast")
    )


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date = CALENDAR_START,
    month: date = date(2024, 1, 1),
) -> DataFrame:
    """Store the forecast for a month, and return it with the ``actual`` demand and last year's as a ``baseline``."""
    warehouse = Warehouse(spark, target)
    demand = materialize(
        daily_demand(
            open_shop(spark, source).sales().filter(F.col("order_date") >= start)
        ),
        "demand",
    )
    days_in_month = calendar.monthrange(month.year, month.month)[1]
    warehouse.replace(
        FORECASTS_TABLE, forecast_demand(demand, month.replace(day=1), days_in_month)
    )

    join_keys = ["category_id", "date"]
    last_year = demand.select(
        "category_id",
        F.date_add("date", _SEASONAL_PERIOD_DAYS).alias("date"),
        F.col("demand").alias("baseline"),
    )
    joined = (
        warehouse.read(FORECASTS_TABLE)
        .join(demand, join_keys, "left")
        .join(last_year, join_keys, "left")
    )
    actual = F.zeroifnull("demand").alias("actual")
    baseline = F.zeroifnull("baseline").alias("baseline")
    return joined.select(*join_keys, actual, baseline, "forecast")
