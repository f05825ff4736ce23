"""Data arrival reports: nightly load volumes, duplicate loads and late-arriving parent records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, LOAD_TIME, Feed
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.cleanse import latest
from tillhouse.operators.frames import (
    prepend_literal_columns,
    create_local_dataframe,
    union_by_name,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star import explode_date_range
from tillhouse.sources.raw import read_history


def load_volume_anomalies(
    spark: SparkSession, source: str, low: float = 0.5, high: float = 1.75
) -> DataFrame:
    """Count the rows loaded per feed and day, and classify the volume as missing, low, high or normal.

    The baseline is the median for the same weekday over the previous four weeks, which is robust to one outlier.
    The ``low`` and ``high`` thresholds are multiples of the baseline.
    """
    loads_df = union_by_name(
        prepend_literal_columns(
            df.select(F.to_date(LOAD_TIME).alias("day")), table_name=name
        )
        for name, df in read_history(spark, source).items()
    )
    daily_counts_df = loads_df.groupBy("table_name", "day").agg(
        F.count("*").alias("rows")
    )
    range_end = F.coalesce(
        F.date_sub(
            F.lead("day").over(Window.partitionBy("table_name").orderBy("day")), 1
        ),
        "day",
    )
    gap_filled_df = (
        daily_counts_df.withColumn("until", range_end)
        .withColumn("load_date", explode_date_range("day", "until"))
        .withColumn(
            "row_count",
            F.when(F.col("load_date") == F.col("day"), F.col("rows")).otherwise(0),
        )
    )

    date_window = Window.partitionBy("table_name").orderBy("load_date")
    lagged_counts = [
        F.lag("row_count", 7 * weeks_ago).over(date_window)
        for weeks_ago in (1, 2, 3, 4)
    ]
    median = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    ) / 2
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    verdict_conditions = {
        "no_baseline": F.zeroifnull(baseline) == 0,
        "missing": row_count == 0,
        "low": row_count < low * baseline,
        "high": row_count > high * baseline,
    }
    baseline_df = gap_filled_df.select(
        "table_name", "load_date", "row_count", median.alias("baseline")
    )
    return baseline_df.withColumn(
        "verdict", first_matching_label(verdict_conditions, "normal")
    )


def find_duplicate_loads(
    spark: SparkSession, source: str, share: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Count the distinct rows per feed and load date that were already delivered on an earlier date.

    ``repeats_previous`` is true if a day contains at least ``share`` of the previous load date's rows. This explains
    a doubled load, and it matters because resent rows conflict with corrections in the same load.
    """

    def get_last_seen_dates(name: str, df: DataFrame) -> DataFrame:
        # Deduplicate per record and day so that even the most duplicated record's window has at most one row per date.
        daily_records_df = df.select(
            *FEEDS[name].columns, F.to_date(LOAD_TIME).alias("load_date")
        ).distinct()
        last_seen = F.lag("load_date").over(
            Window.partitionBy(*FEEDS[name].columns).orderBy("load_date")
        )
        return prepend_literal_columns(
            daily_records_df.select("load_date", last_seen.alias("last_seen")),
            table_name=name,
        )

    loads_df = (
        union_by_name(
            get_last_seen_dates(name, df)
            for name, df in read_history(spark, source).items()
        )
        .groupBy("table_name", "load_date", "last_seen")
        .agg(F.count("*").alias("rows"), F.count("last_seen").alias("resent"))
        .groupBy("table_name", "load_date")
        .agg(
            F.sum("rows").alias("distinct_rows"),
            F.sum("resent").alias("resent_rows"),
            F.max(F.struct("last_seen", "resent")).alias("nearest"),
        )
    )
    previous_load = F.lag(F.struct("load_date", "distinct_rows")).over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    overlap = F.when(
        F.col("nearest.last_seen") == previous_load["load_date"],
        F.col("nearest.resent"),
    ).otherwise(0)
    is_duplicate = (
        overlap * share.denominator >= previous_load["distinct_rows"] * share.numerator
    ).eqNullSafe(True)
    return loads_df.withColumns(
        {"from_previous_load": overlap, "repeats_previous": is_duplicate}
    ).drop("nearest")


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report, per foreign key, how many child records arrived before their parent and the delay in days.

    This shows how long an incremental load must retain orphan records. The delay runs from the child's first
    load to the parent's. Quantiles are exact, computed from a histogram with one row per delay in days.
    """
    history = read_history(spark, source)
    foreign_keys = [(feed, fk) for feed in FEEDS.values() for fk in feed.foreign_keys]
    group_columns = ["child_table", "fk_column"]
    histogram_df = (
        union_by_name(
            _parent_arrival_delays(history, feed)
            for feed in FEEDS.values()
            if feed.foreign_keys
        )
        .groupBy(*group_columns, "days")
        .agg(F.count("*").alias("children"))
        .withColumn("waited", F.when(F.col("days") > 0, F.col("children")))
        .withColumn(
            "reached",
            F.sum("waited").over(Window.partitionBy(*group_columns).orderBy("days")),
        )
        .withColumn(
            "all_waited", F.sum("waited").over(Window.partitionBy(*group_columns))
        )
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("all_waited") * percent, F.col("days")
            )
        )

    profile_df = histogram_df.groupBy(*group_columns).agg(
        F.sum("children").alias("children"),
        F.sum(F.when(F.isnull("days"), F.col("children"))).alias("never_arrived"),
        F.sum("waited").alias("waited"),
        delay_percentile(50).alias("median_days"),
        delay_percentile(95).alias("p95_days"),
        delay_percentile(100).alias("max_days"),
    )
    declared_fks = [
        {"child_table": feed.name, "fk_column": fk.column} for feed, fk in foreign_keys
    ]
    report_df = create_local_dataframe(
        spark, declared_fks, "child_table string, fk_column string"
    ).join(profile_df, group_columns, "left")
    return report_df.fillna(0, ["children", "never_arrived", "waited"])


def _parent_arrival_delays(history: Mapping[str, DataFrame], feed: Feed) -> DataFrame:
    """Return the parent's delay in ``days`` per child and non-null foreign key: 0 if on time, null if never loaded."""
    first_load_date = F.to_date(F.min(LOAD_TIME))
    keys_only_feed = replace(feed, positive=(), allowed={}).decisive()
    child_df = latest(
        history[feed.name].select(*keys_only_feed.columns, LOAD_TIME),
        keys_only_feed,
        first_load_date.alias("own_day"),
    )
    delays = []
    for fk in feed.foreign_keys:
        parent_df = (
            history[fk.parent].groupBy(fk.column).agg(first_load_date.alias(fk.parent))
        )
        child_df = lookup_join(child_df, parent_df, fk.column, "left")
        days = F.datediff(fk.parent, "own_day")
        delay = F.struct(
            F.lit(fk.column).alias("fk_column"),
            F.when(days < 0, 0).otherwise(days).alias("days"),
        )
        delays.append(F.when(F.isnotnull(fk.column), delay))
    return prepend_literal_columns(
        child_df.select(F.inline(F.array(*delays))).filter(F.isnotnull("fk_column")),
        child_table=feed.name,
    )
