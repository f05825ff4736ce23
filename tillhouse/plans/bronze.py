"""Bronze layer: ingest raw feeds after structural validation.

A feed must be non-empty, have all required columns and have no null or unparseable keys. No other checks run here:
duplicates and invalid values are kept, so silver can be rebuilt under new rules without re-ingesting the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, LOAD_TIME, Feed
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.checks import (
    DataQualityError,
    find_missing_columns,
    require_columns,
    require_zero_null_counts,
    require_non_empty,
    require_positive_row_count,
)
from tillhouse.operators.cleanse import numeric_cast_expressions, cast_numeric_columns
from tillhouse.plans.layers import OK, TableOutcome, run_layer, run_report, utc_now
from tillhouse.plans.run_log import next_attempt
from tillhouse.sources.csv_feeds import CsvFeeds
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse

BATCH_ID = "batch_id"


def stamp(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the same load timestamp to every row, defaulting to the current UTC time."""
    return df.withColumn(LOAD_TIME, timestamp_ntz_literal(load_time or utc_now()))


def validate_batch(df: DataFrame, feed: Feed) -> tuple[DataFrame, int]:
    """Validate a batch and return it with its row count.

    Checks for empty input, missing columns and null or unparseable keys, in that order. The same pass checks
    numeric casts: a column is cast to its declared type only if every value converts. Otherwise it is left
    unchanged, so invalid values are preserved rather than silently converted to null.
    """
    if find_missing_columns(df, feed.columns):
        require_non_empty(df)
        require_columns(df, feed.columns)
    casts = numeric_cast_expressions(df, feed)
    row_count, null_key_count, *cast_failures = df.agg(
        F.count("*"),
        F.count("*") - F.count(casts.get(feed.key, feed.key)),
        *[F.count(name) - F.count(cast_expr) for name, cast_expr in casts.items()],
    ).first()
    require_positive_row_count(row_count)
    require_zero_null_counts({feed.key: null_key_count})
    return (
        df.withColumns(
            {
                name: casts[name]
                for name, failures in zip(casts, cast_failures)
                if not failures
            }
        ),
        row_count,
    )


def ingest(
    store: TableStore, files: CsvFeeds, feed: Feed, load_time: datetime | None = None
) -> int:
    """Validate one CSV feed and overwrite ``bronze_<feed>``. The table is left unchanged if validation fails."""
    if not files.has(store.spark, feed.name):
        raise DataQualityError("missing_file", f"{files.folder} has no {feed.name}.csv")
    validated_df, row_count = validate_batch(files.read(store.spark, feed.name), feed)
    store.replace(f"bronze_{feed.name}", stamp(validated_df, load_time))
    return row_count


def build_bronze(
    store: TableStore,
    files: CsvFeeds,
    load_time: datetime | None = None,
    feeds: Iterable[Feed] = FEEDS.values(),
) -> list[TableOutcome]:
    """Ingest all feeds with one load timestamp. A failed feed doesn't block others, but fails the run at the end."""
    load_time = load_time or utc_now()
    steps = {
        feed.name: partial(ingest, store, files, feed, load_time) for feed in feeds
    }
    return run_layer(store.spark, "bronze", steps)


def bronze_report(store: TableStore, outcomes: list[TableOutcome]) -> DataFrame:
    """Report each feed's status and its counts of stored rows, distinct rows and null values."""
    return run_report(store, outcomes, _profile_table).select(
        "table_name", "status", "row_count", "distinct_rows", "null_cells"
    )


def _profile_table(table: DataFrame) -> DataFrame:
    columns = [f"cell_{index}" for index in range(len(table.columns))]
    nulls_per_row: Column = sum(F.isnull(column).cast("int") for column in columns)
    return (
        table.toDF(*columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .agg(
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.zeroifnull(F.sum(F.col("copies") * nulls_per_row)).alias("null_cells"),
        )
    )


def append_batch(warehouse: Warehouse, feed: Feed, df: DataFrame, batch_id: int) -> int:
    """Write a batch as one partition of ``bronze_<feed>`` and return its row count.

    Reloading a batch ID overwrites only that partition, so retries are idempotent. String columns are stored without
    casting. New source columns are kept, and are null in batches that lack them. Unparseable keys are treated as null
    during validation.
    """
    require_columns(df, feed.columns)
    row_count, null_key_count = (
        cast_numeric_columns(df, feed)
        .agg(F.count("*"), F.count_if(F.isnull(feed.key)))
        .first()
    )
    require_zero_null_counts({feed.key: null_key_count})
    batch_df = df.withColumn(BATCH_ID, F.lit(batch_id))
    warehouse.replace_partitions(f"bronze_{feed.name}", batch_df, BATCH_ID, [batch_id])
    return row_count


def load_batches(
    warehouse: Warehouse,
    batches: Mapping[str, DataFrame],
    run_id: int,
    feeds: Iterable[Feed] = FEEDS.values(),
) -> list[TableOutcome]:
    """Append each feed's batch for a run and log the outcomes.

    Missing or empty feeds fail. Calling again with the same ``run_id`` retries
    only the feeds that haven't been loaded yet.
    """

    def load_feed(feed: Feed) -> int:
        if feed.name not in batches:
            raise DataQualityError(
                "missing_feed", f"run {run_id} has no batch of {feed.name}"
            )
        require_non_empty(batches[feed.name])
        return append_batch(warehouse, feed, batches[feed.name], run_id)

    attempt = next_attempt(warehouse, run_id)
    loaded_feeds = {
        outcome.table_name for outcome in attempt.earlier if outcome.status == OK
    }
    steps = {
        feed.name: partial(load_feed, feed)
        for feed in feeds
        if feed.name not in loaded_feeds
    }
    return attempt.run(lambda: run_layer(warehouse.spark, "bronze", steps))
