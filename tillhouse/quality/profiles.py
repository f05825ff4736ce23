"""Approximate profiles of the load history in ``source``, for feeds too large to count exactly every night."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, LOAD_TIME, ORDER_ITEMS, ORDERS, Feed
from tillhouse.operators.frames import prepend_literal_columns, union_by_name
from tillhouse.operators.sketches import (
    build_bloom_filter,
    bloom_size,
    distinct_estimate,
    distinct_sketch,
    filter_bloom_misses,
)
from tillhouse.sources.raw import read_history, read_raw
from tillhouse.sources.warehouse import Warehouse

# Join and grouping keys of the large tables.
_JOIN_COLUMNS = {
    "orders": ["customer_id", "store_id", "promotion_id"],
    "order_items": ["order_id", "product_id"],
}

# Broadcast threshold for Bloom filters: 16 MB, enough for 8 million keys.
_MAX_BROADCAST_WORDS = 2_000_000


def approx_feed_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Compute the non-null count and approximate distinct count of each feed column in a single pass."""

    def profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("value_count"),
                distinct_estimate(distinct_sketch(name)).alias("distinct_estimate"),
            )
            for name in feed.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    history = read_history(spark, source)
    return union_by_name(
        prepend_literal_columns(profile_columns(history[name], feed), table_name=name)
        for name, feed in FEEDS.items()
    )


def approx_hot_keys(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """Find hot join keys, such as a guest account or a best seller, and estimate their row counts.

    Every value with a frequency of at least ``share`` is returned, and none below half of that. Tasks exchange
    frequent-items sketches, sized to keep the error below a tenth of ``share``.
    """
    key_values_df = union_by_name(
        prepend_literal_columns(
            read_raw(spark, source, FEEDS[name]).unpivot(
                [], columns, "column_name", "value"
            ),
            table_name=name,
        )
        for name, columns in _JOIN_COLUMNS.items()
    )
    top_k = F.call_function(
        "approx_top_k",
        "value",
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(40 / share)),
    )
    return (
        key_values_df.filter(F.isnotnull("value"))
        .groupBy("table_name", "column_name")
        .agg(top_k.alias("commonest"), F.count("*").alias("value_count"))
        .select(
            "table_name",
            "column_name",
            F.inline("commonest").alias("key_value", "rows_estimate"),
            "value_count",
        )
        .filter(F.col("rows_estimate") >= 0.75 * share * F.col("value_count"))
    )


def store_key_filter(warehouse: Warehouse, feed: Feed, df: DataFrame) -> None:
    """Write a Bloom filter of a feed's keys to ``key_filter_<feed>``, using about two bytes per key."""
    num_words = bloom_size(
        df.agg(distinct_estimate(distinct_sketch(feed.key))).first()[0]
    )
    warehouse.replace(
        f"key_filter_{feed.name}",
        build_bloom_filter(df, feed.key, num_words),
        notes={"words": num_words},
    )


def find_missing_parent_keys(
    warehouse: Warehouse,
    parent: Feed,
    child_df: DataFrame,
    broadcast_words: int = _MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return referenced parent keys absent from the stored Bloom filter, with their row count and first load time.

    A small filter is broadcast, so only the unmatched rows are shuffled. A larger one is joined
    after aggregating the child rows to one row per key.
    """
    filter_table = f"key_filter_{parent.name}"
    bloom_df = warehouse.read(filter_table)
    num_words = warehouse.notes(filter_table)["words"]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(parent.key).agg(
            F.count("*").alias("line_rows"), F.min(LOAD_TIME).alias("first_seen")
        )

    if num_words <= broadcast_words:
        return aggregate_by_key(
            filter_bloom_misses(child_df, parent.key, F.broadcast(bloom_df), num_words)
        )
    return filter_bloom_misses(
        aggregate_by_key(child_df), parent.key, bloom_df, num_words
    )


def approx_orphan_screen(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find orders referenced by order items but never loaded. None are falsely reported; under 1% are missed."""
    warehouse = Warehouse(spark, target)
    store_key_filter(warehouse, ORDERS, read_raw(spark, source, ORDERS))
    return find_missing_parent_keys(
        warehouse, ORDERS, read_raw(spark, source, ORDER_ITEMS)
    )
