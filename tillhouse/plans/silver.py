"""Silver layer: deduplicated, typed tables with one row per key and valid foreign keys.

The rules are declared in ``tillhouse.feeds`` and applied by ``tillhouse.operators.cleanse``. Functions
that take a ``source`` use the load history in that directory as bronze and write their tables under
``target``, which defaults to a new scratch directory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    LOAD_TIME,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
    Feed,
)
from tillhouse.operators.cleanse import (
    REASONS,
    any_of,
    clean,
    normalize_values,
    get_violation_names,
    flag_violations,
    latest_in_place,
    add_rejection_reasons,
    require_convertible,
)
from tillhouse.operators.frames import prepend_literal_columns, union_by_name
from tillhouse.plans.cleaning_log import CLEANING_LOG, VERSIONS, CleaningCounts
from tillhouse.plans.layers import TableOutcome, run_layer, run_report
from tillhouse.shop import derive_shop
from tillhouse.sources.raw import BACKFILL_CUTS, loaded_before, read_history, read_raw
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import MissingTableError, TableStore
from tillhouse.sources.warehouse import Warehouse


def build_silver(
    store: TableStore,
    bronze: Mapping[str, DataFrame] | None = None,
    feeds: Iterable[Feed] = FEEDS.values(),
    *,
    strict: bool = False,
    quarantine: bool = False,
    run_id: int | None = None,
    resume: bool = False,
) -> list[TableOutcome]:
    """Overwrite ``silver_<feed>`` for every feed, in dependency order.

    A failed table keeps its existing rows. So do its downstream tables, which are skipped rather than validated
    against a stale parent. The remaining tables are built, and the run fails at the end.

    Args:
        bronze: raw DataFrames by feed name; defaults to the store's bronze tables.
        strict: fail a table if any date or amount cannot be cast, instead of writing nulls.
        quarantine: write rejected rows, with raw values and rejection reasons, to ``quarantine_<feed>``.
        run_id: ID under which per-step row counts are written to ``cleaning_log``; defaults to the next number.
        resume: skip warehouse tables already built with the same options from the current files of their
            bronze and parent tables. Their counts are logged as if they had been rebuilt.
    """
    counts = CleaningCounts()

    def build_table(feed: Feed) -> int:
        if bronze is not None and feed.name not in bronze:
            raise MissingTableError(f"no bronze rows for {feed.name}")
        bronze_df = (
            store.read(f"bronze_{feed.name}") if bronze is None else bronze[feed.name]
        )
        table = f"silver_{feed.name}"
        parents = {name: store.read(f"silver_{name}") for name in feed.parents}
        if bronze is not None or not isinstance(store, Warehouse):
            return counts.take(feed, clean_and_write(feed, bronze_df, parents))
        fingerprint = _input_fingerprint(
            [bronze_df, *parents.values()], feed, strict, quarantine
        )
        if resume and (metadata := store.notes(table)).get("origin") == fingerprint:
            return counts.take(feed, metadata["counts"])
        with store.publishing_last(table) as metadata:
            metadata.update(
                origin=fingerprint, counts=clean_and_write(feed, bronze_df, parents)
            )
        return counts.take(feed, metadata["counts"])

    def clean_and_write(
        feed: Feed, bronze_df: DataFrame, parents: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        if strict:
            require_convertible(bronze_df, feed)
        latest_df = latest_in_place(
            bronze_df, feed, **{VERSIONS: (F.count("*"), F.lit(1))}
        )
        flagged_df = flag_violations(latest_df, feed, parents, in_place=True)
        has_violation = any_of(map(F.col, get_violation_names(feed)))
        if quarantine:
            flagged_df = materialize(flagged_df, "judged")
            store.replace(
                f"quarantine_{feed.name}",
                add_rejection_reasons(
                    flagged_df.filter(has_violation).drop(VERSIONS), feed
                ),
            )
        valid_df = (
            counts.watch(flagged_df, feed)
            .filter(~has_violation)
            .drop(VERSIONS, *get_violation_names(feed))
        )
        store.replace(f"silver_{feed.name}", normalize_values(valid_df, feed))
        return counts.observed(feed)

    feeds = list(feeds)
    steps = {feed.name: partial(build_table, feed) for feed in feeds}
    try:
        with scratch_scope(store.spark):
            return run_layer(
                store.spark,
                "silver",
                steps,
                {feed.name: feed.parents for feed in feeds},
            )
    finally:
        counts.record(store, run_id)


def _input_fingerprint(tables: Iterable[DataFrame], *rules: object) -> str:
    """Hash the rules and the tables' input file names, which are unique to each write."""
    return hashlib.sha256(
        repr([*rules, *(sorted(table.inputFiles()) for table in tables)]).encode()
    ).hexdigest()


def silver_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build all seven silver tables and report each table's input and output row counts and monetary total."""
    warehouse = Warehouse(spark, target)
    history = read_history(spark, source)
    report_df = run_report(warehouse, build_silver(warehouse, history))
    input_counts_df = union_by_name(
        prepend_literal_columns(df.agg(F.count("*").alias("rows_in")), table_name=name)
        for name, df in history.items()
    )
    return report_df.join(input_counts_df, "table_name").select(
        "table_name", "status", "rows_in", "row_count", "money_total"
    )


def silver_cleaning_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    earlier_runs: Sequence[date] = BACKFILL_CUTS[:1],
) -> DataFrame:
    """Build silver as of each earlier run date, then from the full history, and return the logged row counts."""
    warehouse = Warehouse(spark, target)
    history = read_history(spark, source)
    for cutoff_date in earlier_runs:
        build_silver(
            warehouse,
            {name: loaded_before(df, cutoff_date) for name, df in history.items()},
        )
    build_silver(warehouse, history)
    return warehouse.read(CLEANING_LOG).drop("logged_at")


def silver_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build silver with quarantine enabled and return every rejected key with all its rejection reasons."""
    warehouse = Warehouse(spark, target)
    build_silver(warehouse, read_history(spark, source), quarantine=True)
    return union_by_name(
        warehouse.read(f"quarantine_{feed.name}").select(
            F.lit(feed.name).alias("table_name"),
            F.col(feed.key).alias("key_value"),
            LOAD_TIME,
            REASONS,
        )
        for feed in FEEDS.values()
    )


def store_silver(
    spark: SparkSession, source: str, target: str | None, *feeds: Feed
) -> Warehouse:
    """Overwrite only the silver tables for ``feeds`` (list parents first). Unlisted parents are cleaned on the fly."""
    warehouse = Warehouse(spark, target)
    shop = derive_shop(spark, source, in_place=FEEDS.values())
    dependencies = {
        feed.name: [name for name in feed.parents if FEEDS[name] in feeds]
        for feed in feeds
    }

    def build_table(feed: Feed) -> None:
        parents = {
            name: warehouse.read(f"silver_{name}") for name in dependencies[feed.name]
        }
        parents |= {
            name: shop.silver(FEEDS[name].decisive())
            for name in feed.parents
            if name not in parents
        }
        warehouse.replace(
            f"silver_{feed.name}",
            clean(read_raw(spark, source, feed), feed, parents, in_place=True),
        )

    with scratch_scope(spark):
        run_layer(
            spark,
            "silver",
            {feed.name: partial(build_table, feed) for feed in feeds},
            dependencies,
        )
    return warehouse


def silver_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the latest record for each customer, with the signup date parsed."""
    return store_silver(spark, source, target, CUSTOMERS).read("silver_customers")


def silver_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return products whose latest price is positive, with the price cast to the money type."""
    return store_silver(spark, source, target, PRODUCTS).read("silver_products")


def silver_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return orders from known customers. Orders with unparseable dates are kept."""
    return store_silver(spark, source, target, ORDERS).read("silver_orders")


def silver_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return order items with a positive price and quantity and a valid order and product, adding totals."""
    return store_silver(spark, source, target, ORDER_ITEMS).read("silver_order_items")


def silver_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return payments with a positive amount and a valid order."""
    return store_silver(spark, source, target, PAYMENTS).read("silver_payments")


def silver_shipments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return shipments with a valid order and a latest status of shipped, delivered or late."""
    return store_silver(spark, source, target, SHIPMENTS).read("silver_shipments")


def silver_returns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the returns with a positive refund and a valid order item."""
    return store_silver(spark, source, target, RETURNS).read("silver_returns")
