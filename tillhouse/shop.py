"""Access to the silver and star-schema tables for reports and models, either persisted or derived on the fly."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    LOAD_TIME,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from tillhouse.operators import cleanse, star
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.raw import loaded_before, read_raw
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import open_store


class DerivedShop:
    """Cleaned tables built as lazy query plans over raw data. Unused steps are optimised away.

    Nothing is materialized except the keys needed to clean the ``in_place`` feeds; see ``cleanse``.
    """

    def __init__(
        self,
        spark: SparkSession,
        loaded: Callable[[Feed], DataFrame],
        in_place: Collection[Feed] = (),
    ):
        self.spark = spark
        self._in_place = {feed.name for feed in in_place}
        self._loaded = cache(lambda name: loaded(FEEDS[name]))
        self._clean_keys = cache(self._find_clean_keys)

    def latest(self, feed: Feed, *aggregates: Column) -> DataFrame:
        """Return the latest raw row per key, before validation. ``aggregates`` cover all rows of each key."""
        return cleanse.latest(self._versions(feed), feed, *aggregates)

    def _versions(self, feed: Feed) -> DataFrame:
        return self._loaded(feed.name).select(*feed.columns, LOAD_TIME)

    def parents(self, feed: Feed) -> dict[str, DataFrame]:
        """Return the valid keys of each parent feed referenced by the feed's foreign keys."""
        return {name: self._clean_keys(name) for name in feed.parents}

    def _find_clean_keys(self, name: str) -> DataFrame:
        return self.silver(FEEDS[name].decisive()).select(FEEDS[name].key)

    def silver(self, feed: Feed, *joined_parents: Feed) -> DataFrame:
        """Return the deduplicated, validated rows of a feed.

        Pass any cleaned parents that will be joined downstream as ``joined_parents``. Their foreign key checks
        are skipped to avoid running the same join twice, so the result may still contain orphan rows.
        """
        skipped_parents = [parent.name for parent in joined_parents]
        feed = replace(
            feed,
            foreign_keys=tuple(
                fk for fk in feed.foreign_keys if fk.parent not in skipped_parents
            ),
        )
        return cleanse.clean(
            self._versions(feed), feed, self.parents(feed), feed.name in self._in_place
        )

    def fact(self) -> DataFrame:
        return star.build_order_items_fact(
            self.silver(ORDER_ITEMS, ORDERS), self.silver(ORDERS)
        )

    def sales(self) -> DataFrame:
        """Return the fact table enriched with each order line's ``category_id`` and ``supplier_id``."""
        fact_df = star.build_order_items_fact(
            self.silver(ORDER_ITEMS, ORDERS, PRODUCTS), self.silver(ORDERS)
        )
        return lookup_join(fact_df, self.products().drop("price"), "product_id")

    def products(self) -> DataFrame:
        return star.build_product_dimension(self.silver(PRODUCTS))

    def customers(self) -> DataFrame:
        return star.build_customer_dimension(self.silver(CUSTOMERS))


class StoredShop:
    """The same tables as ``DerivedShop``, read from the published output of a refresh."""

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self._store = store

    def silver(self, feed: Feed, *joined_parents: Feed) -> DataFrame:
        return self._store.read(f"silver_{feed.name}")

    def fact(self) -> DataFrame:
        return self._store.read("fact_order_items")

    def sales(self) -> DataFrame:
        return lookup_join(self.fact(), self.products().drop("price"), "product_id")

    def products(self) -> DataFrame:
        return self._store.read("dim_products")

    def customers(self) -> DataFrame:
        return self._store.read("dim_customers")


Shop = DerivedShop | StoredShop

# A report's data source: a load history directory, a warehouse root, ``catalog:<database>``, or an existing
# ``Shop``.
Source = str | Shop


def derive_shop(
    spark: SparkSession,
    source: str,
    before: date | datetime | None = None,
    in_place: Collection[Feed] = (),
) -> DerivedShop:
    """Derive cleaned tables from the load history in ``source``, optionally using only rows loaded ``before``."""
    if before is None:
        return DerivedShop(spark, lambda feed: read_raw(spark, source, feed), in_place)
    return DerivedShop(
        spark,
        lambda feed: loaded_before(read_raw(spark, source, feed), before),
        in_place,
    )


def open_shop(
    spark: SparkSession, source: Source, in_place: Collection[Feed] = ()
) -> Shop:
    """Use the published tables if ``source`` has them; otherwise derive them from its load history."""
    if isinstance(source, Shop):
        return source
    store = open_store(spark, source)
    return (
        StoredShop(store)
        if store.exists("fact_order_items")
        else derive_shop(spark, source, in_place=in_place)
    )
