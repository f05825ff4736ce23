"""Checks for issues that row-level rules cannot detect: distribution drift and inconsistent spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, LOAD_TIME
from tillhouse.functions.money import safe_divide
from tillhouse.operators.checks import value_counts
from tillhouse.operators.frames import prepend_literal_columns, union_by_name
from tillhouse.operators.star import explode_date_range
from tillhouse.shop import Source, open_shop
from tillhouse.sources.raw import read_raw


def value_drift(
    spark: SparkSession, source: str, days: int = 28, tolerance: float = 0.1
) -> DataFrame:
    """Measure distribution drift per numeric column and load date against a baseline of the preceding ``days``.

    This catches a feed that switches to cents, or loses half its prices, while its row count looks normal. ``shift``
    is the total variation distance: the fraction of the day's rows that would have to change magnitude bucket to match
    the baseline. ``drifted`` is true if it exceeds ``tolerance`` plus a margin for sampling error.
    """
    magnitudes_df = union_by_name(
        prepend_literal_columns(
            read_raw(spark, source, feed)
            .select(
                LOAD_TIME,
                *[_binary_magnitude(F.col(name)).alias(name) for name in feed.positive],
            )
            .unpivot(LOAD_TIME, None, "column_name", "magnitude"),
            table_name=feed.name,
        )
        for feed in FEEDS.values()
        if feed.positive
    )
    histogram_df = magnitudes_df.groupBy(
        "table_name", "column_name", F.to_date(LOAD_TIME).alias("day"), "magnitude"
    ).count()

    group_columns = ["table_name", "column_name", "load_date"]
    is_current_day = F.col("day") == F.col("load_date")
    comparison_df = (
        histogram_df.withColumn(
            "load_date", explode_date_range("day", F.date_add("day", days))
        )
        .groupBy(*group_columns, "magnitude")
        .agg(
            F.sum(F.when(is_current_day, F.col("count")).otherwise(0)).alias("now"),
            F.sum(F.when(is_current_day, 0).otherwise(F.col("count"))).alias("before"),
        )
        .withColumn("row_count", F.sum("now").over(Window.partitionBy(*group_columns)))
        .withColumn(
            "baseline_rows", F.sum("before").over(Window.partitionBy(*group_columns))
        )
    )
    frequency_diff = F.abs(
        safe_divide("now", "row_count") - safe_divide("before", "baseline_rows")
    )
    sampling_margin = 2 * F.sqrt(
        safe_divide(F.lit(1), "row_count") + safe_divide(F.lit(1), "baseline_rows")
    )
    return (
        comparison_df.filter(F.col("row_count") > 0)
        .groupBy(*group_columns, "row_count", "baseline_rows")
        .agg((F.sum(frequency_diff) / 2).alias("shift"))
        .withColumn(
            "drifted", (F.col("shift") > tolerance + sampling_margin).eqNullSafe(True)
        )
    )


def _binary_magnitude(number: Column) -> Column:
    """Return the number of binary digits in the integer part, or 0 for null, NaN and values outside (0, 1e15)."""
    return F.when(
        (number > 0) & (number < 1e15), F.length(F.bin(F.floor(number)))
    ).otherwise(0)


def city_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Map each city spelling to the ``preferred`` one, which is the most common among that city's customers.

    Matching ignores case, extra whitespace and Unicode normalization form, but is accent-sensitive. The customer
    dimension keeps raw city values, so join this mapping on ``city`` to aggregate a city's sales into one row.
    """
    spellings_df = value_counts(
        open_shop(spark, source).customers().filter(F.isnotnull("city")),
        "city",
        "customers",
    )
    normalized_city = F.trim(F.regexp_replace("city", r"(?U)\s+", " "))
    spellings_df = spellings_df.withColumn(
        "place", F.collate(normalized_city, "UNICODE_CI")
    )
    cities_df = spellings_df.groupBy("place").agg(
        F.min(F.struct(-F.col("customers"), "city"))["city"].alias("preferred"),
        F.count("*").alias("spellings"),
        F.sum("customers").alias("city_customers"),
    )
    return spellings_df.join(cities_df, "place").drop("place")
