"""Readers for the load history: all raw rows ingested from each feed.

The source is either a directory with one Parquet table per feed, ``raw_<feed>.parquet``, or the bronze layer of a
warehouse or of a database specified as ``catalog:<database>``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, LOAD_TIME, Feed
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.cleanse import cast_numeric_columns
from tillhouse.sources.warehouse import open_store

DELIVERY_SCHEMA = (
    "file_id bigint, feed string, arrived_at timestamp_ntz, content string"
)

# Default cutoff dates for splitting the load history into backfill batches.
BACKFILL_CUTS = (date(2023, 1, 1), date(2024, 1, 1))


def read_raw(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read all raw rows of a feed with its declared schema."""
    store = open_store(spark, source)
    if store.exists(f"bronze_{feed.name}"):
        return cast_to_feed_schema(store.read(f"bronze_{feed.name}"), feed)
    return spark.read.schema(feed.schema).parquet(f"{source}/raw_{feed.name}.parquet")


def cast_to_feed_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Select and cast columns to match the feed's schema. Values that can't be cast become null."""
    return cast_numeric_columns(df, feed).select(
        *[F.col(name).cast(dtype) for name, dtype in feed.columns.items()], LOAD_TIME
    )


def read_history(
    spark: SparkSession, source: str, feeds: Iterable[Feed] = FEEDS.values()
) -> dict[str, DataFrame]:
    """Read all raw rows of the given feeds, keyed by feed name."""
    return {feed.name: read_raw(spark, source, feed) for feed in feeds}


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read the uploaded CSV files, one per row, from ``feed_files.parquet``."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{source}/feed_files.parquet")


def loaded_before(df: DataFrame, cutoff: date | datetime | str) -> DataFrame:
    """Filter to rows loaded before ``cutoff``."""
    return df.filter(F.col(LOAD_TIME) < timestamp_ntz_literal(cutoff))


def is_loaded_since(cutoff: date | datetime | str) -> Column:
    """Return a predicate matching rows loaded at or after ``cutoff``."""
    return F.col(LOAD_TIME) >= timestamp_ntz_literal(cutoff)


def loaded_since(df: DataFrame, cutoff: date | datetime | str) -> DataFrame:
    """Filter to rows loaded at or after ``cutoff``."""
    return df.filter(is_loaded_since(cutoff))


def split_by_time(
    df: DataFrame, cutoffs: Sequence[date | datetime], column: str = LOAD_TIME
) -> list[DataFrame]:
    """Split ``df`` into consecutive, non-overlapping periods. Each cutoff is the inclusive start of a period."""
    periods = []
    for cutoff in cutoffs:
        periods.append(df.filter(F.col(column) < timestamp_ntz_literal(cutoff)))
        df = df.filter(F.col(column) >= timestamp_ntz_literal(cutoff))
    return [*periods, df]
