"""Sample the silver tables into a small development dataset that preserves referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, PRODUCTS, Feed
from tillhouse.operators.checks import DataQualityError
from tillhouse.operators.frames import prepend_literal_columns, union_by_name
from tillhouse.operators.joins import lookup_join, filter_with_parent, find_orphans
from tillhouse.plans.layers import run_layer
from tillhouse.shop import Shop, Source, open_shop
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return a predicate that selects about ``fraction`` of all keys, deterministically for a given key and seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) < fraction * 2**53


def copy_sample(
    shop: Shop, sample_store: TableStore, fraction: float, seed: int
) -> None:
    """Write the sampled customers, all their dependent records and the products they bought, then check for orphans."""
    # Map each table to the upstream sampled table and join key used to filter it.
    dependencies = {
        feed.name: (fk.parent, fk.column)
        for feed in FEEDS.values()
        for fk in feed.foreign_keys[:1]
    }
    dependencies[PRODUCTS.name] = (ORDER_ITEMS.name, PRODUCTS.key)

    def write_sample(feed: Feed) -> None:
        if feed is CUSTOMERS:
            sample_df = shop.silver(feed).filter(is_sampled(feed.key, fraction, seed))
        else:
            upstream, join_key = dependencies[feed.name]
            sample_df = filter_with_parent(
                shop.silver(feed, FEEDS[upstream]),
                sample_store.read(f"silver_{upstream}"),
                join_key,
            )
        sample_store.replace(f"silver_{feed.name}", sample_df)

    steps = {
        name: partial(write_sample, FEEDS[name])
        for name in (CUSTOMERS.name, *dependencies)
    }
    run_layer(
        sample_store.spark,
        "silver",
        steps,
        {name: [upstream] for name, (upstream, _) in dependencies.items()},
    )
    require_no_orphans(sample_store)


def require_no_orphans(store: TableStore) -> None:
    """Raise ``DataQualityError`` if any foreign key in the stored silver tables has no matching parent row."""
    orphans_df = union_by_name(
        find_orphans(
            store.read(f"silver_{feed.name}"),
            store.read(f"silver_{fk.parent}"),
            fk.column,
        ).select(F.lit(f"{feed.name}.{fk.column}").alias("link"))
        for feed in FEEDS.values()
        for fk in feed.foreign_keys
    )
    if orphan_counts := dict(sorted(orphans_df.groupBy("link").count().collect())):
        raise DataQualityError(
            "orphans", f"rows have no parent: {orphan_counts}", list(orphan_counts)
        )


def consistent_customer_sample(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a development sample under ``target`` and return record counts for each sampled customer."""
    sample_store = Warehouse(spark, target)
    copy_sample(open_shop(spark, source), sample_store, fraction, seed)

    orders_df = sample_store.read("silver_orders")
    order_items_df = sample_store.read("silver_order_items")
    tables_by_metric = {
        "order_count": orders_df,
        "line_count": order_items_df,
        "payment_count": sample_store.read("silver_payments"),
        "shipment_count": sample_store.read("silver_shipments"),
        "return_count": lookup_join(
            sample_store.read("silver_returns"),
            order_items_df.select("order_item_id", "order_id"),
            "order_item_id",
        ),
    }
    records_df = union_by_name(
        prepend_literal_columns(df.select("order_id"), counts_as=metric)
        for metric, df in tables_by_metric.items()
    )
    counts_df = (
        lookup_join(records_df, orders_df.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(
            *[
                F.count_if(F.col("counts_as") == metric).alias(metric)
                for metric in tables_by_metric
            ]
        )
    )
    sampled_customers_df = sample_store.read("silver_customers").select("customer_id")
    return sampled_customers_df.join(counts_df, "customer_id", "left").fillna(
        0, list(tables_by_metric)
    )
