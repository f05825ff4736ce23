"""Slowly changing dimensions (SCD Type 2): every version of a record with its validity period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CUSTOMERS, LOAD_TIME, PRODUCTS, Feed
from tillhouse.operators.changes import validity_periods
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.frames import union_by_name
from tillhouse.parallel import run_concurrently
from tillhouse.sources.raw import BACKFILL_CUTS, read_raw, split_by_time
from tillhouse.sources.scratch import scratch_scope, stored_briefly
from tillhouse.sources.upsert import stored_rows, upsert
from tillhouse.sources.warehouse import Warehouse


def merge_history(
    warehouse: Warehouse,
    feed: Feed,
    batch_df: DataFrame,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge a batch into ``history_<feed>``, versioning changes to ``tracked_columns``, and return the table.

    ``sightings_<feed>`` retains observations even when nothing changed, because a late-arriving record can turn
    one into a change. Batches can therefore be split at any point, arrive out of order and be replayed.
    Versions are recomputed only for the keys in the batch.
    """
    observations_table = f"sightings_{feed.name}"
    history_table = f"history_{feed.name}"
    with scratch_scope(warehouse.spark):
        existing_dfs = stored_rows(
            warehouse, observations_table, batch_df.select(feed.key)
        )
        observations_df = union_by_name(
            [batch_df.select(feed.key, LOAD_TIME, *tracked_columns), *existing_dfs]
        )
        with stored_briefly(
            warehouse.spark,
            keep_latest(observations_df, [feed.key, LOAD_TIME], tracked_columns),
        ) as deduped_df:
            keys_df = deduped_df.select(feed.key)
            upserts = [
                lambda: upsert(warehouse, observations_table, keys_df, deduped_df),
                lambda: upsert(
                    warehouse,
                    history_table,
                    keys_df,
                    validity_periods(deduped_df, feed.key, LOAD_TIME, tracked_columns),
                ),
            ]
            run_concurrently(warehouse.spark, upserts)
    return warehouse.read(history_table)


def dim_customers_scd2(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cuts: Sequence[date] = BACKFILL_CUTS[:1],
) -> DataFrame:
    """Backfill and return each customer's city history. Returning to a previous city creates a new version."""
    return _backfill(Warehouse(spark, target), source, CUSTOMERS, ["city"], cuts)


def dim_products_scd2(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cuts: Sequence[date] = BACKFILL_CUTS[:1],
) -> DataFrame:
    """Backfill and return each product's category, supplier and raw price history, including delistings."""
    return _backfill(
        Warehouse(spark, target), source, PRODUCTS, PRODUCTS.attributes, cuts
    )


def _backfill(
    warehouse: Warehouse,
    source: str,
    feed: Feed,
    tracked_columns: Sequence[str],
    cuts: Sequence[date],
) -> DataFrame:
    *earlier_batches, last_batch_df = split_by_time(
        read_raw(warehouse.spark, source, feed), cuts
    )
    for batch_df in earlier_batches:
        merge_history(warehouse, feed, batch_df, tracked_columns)
    return merge_history(warehouse, feed, last_batch_df, tracked_columns)
