"""Data quality reports on which rows and values cleaning drops from the load history in ``source``, where and why."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, LOAD_TIME, ORDER_ITEMS, Feed, ForeignKey
from tillhouse.functions.money import sum_money
from tillhouse.functions.text import all_matching_labels, first_matching_label
from tillhouse.operators.cleanse import (
    REASONS,
    any_of,
    conversion_report,
    normalize_values,
    passes_rules,
    value_rule_violations,
)
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.frames import prepend_literal_columns, union_by_name
from tillhouse.operators.joins import lookup_join, filter_with_parent
from tillhouse.operators.star import CALENDAR_END, CALENDAR_START
from tillhouse.parallel import run_concurrently
from tillhouse.shop import DerivedShop, Source, derive_shop, open_shop
from tillhouse.sources.raw import read_raw
from tillhouse.sources.scratch import materialize


class _CleaningTracer:
    """Tracks each key's status through the cleaning stages without filtering any keys out."""

    def __init__(self, shop: DerivedShop):
        self._shop = shop
        self._traced: dict[str, DataFrame] = {}

    def rows(self, feed: Feed) -> DataFrame:
        """Return the latest row per key with its ``loaded_rows`` count and validation flags.

        ``sound`` indicates whether the row passes the value rules. For each foreign key, ``clean_<column>``
        indicates whether the parent passes cleaning, and is null if the parent was never loaded.
        """
        traced_df = self._shop.latest(
            feed, F.count("*").alias("loaded_rows")
        ).withColumn("sound", passes_rules(feed))
        for fk in feed.foreign_keys:
            parent = FEEDS[fk.parent]
            *_, is_clean = _stage_pass_conditions(parent).values()
            parent_status_df = (
                self.keys(parent)
                .select(parent.key, is_clean)
                .toDF(fk.column, f"clean_{fk.column}")
            )
            traced_df = lookup_join(traced_df, parent_status_df, fk.column, "left")
        return traced_df

    def keys(self, feed: Feed) -> DataFrame:
        """Like ``rows``, but return only the key, foreign keys, row count and validation flags."""
        if feed.name not in self._traced:
            fk_columns = [fk.column for fk in feed.foreign_keys]
            value_columns = [name for name in feed.attributes if name not in fk_columns]
            self._traced[feed.name] = self.rows(feed.decisive()).drop(
                LOAD_TIME, *value_columns
            )
        return self._traced[feed.name]

    def all_keys(self) -> dict[str, DataFrame]:
        """Return ``keys`` for every feed, materializing those with both parents and children to avoid repeated joins."""
        parent_names = {name for feed in FEEDS.values() for name in feed.parents}
        for feed in FEEDS.values():
            if feed.parents and feed.name in parent_names:
                self._traced[feed.name] = materialize(self.keys(feed), "traced-keys")
        return {name: self.keys(feed) for name, feed in FEEDS.items()}


def _stage_pass_conditions(feed: Feed) -> dict[str, Column]:
    """Map each cleaning stage to the condition that a traced row passes it and all earlier stages."""
    passed = F.col("sound")
    conditions = {"latest": F.lit(True), "rules": passed}
    for fk in feed.foreign_keys:
        passed &= F.col(f"clean_{fk.column}").eqNullSafe(True)
        conditions[f"fk_{fk.column}"] = passed
    return conditions


def row_count_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the remaining and dropped rows per feed and cleaning stage.

    The stages are input, latest, rules and then ``fk_<column>`` for each foreign key. Each feed is read once.
    """
    traced_by_feed = _CleaningTracer(derive_shop(spark, source)).all_keys()
    return union_by_name(
        prepend_literal_columns(_stage_counts(df, FEEDS[name]), table_name=name)
        for name, df in traced_by_feed.items()
    )


def _stage_counts(traced_df: DataFrame, feed: Feed) -> DataFrame:
    counts_df = traced_df.agg(
        F.zeroifnull(F.sum("loaded_rows")).alias("input"),
        *[
            F.count_if(passed).alias(stage)
            for stage, passed in _stage_pass_conditions(feed).items()
        ],
    )
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(stage).alias("row_count"),
            (F.col(previous_stage) - F.col(stage)).alias("rows_dropped"),
        )
        for previous_stage, stage in zip(
            ["input", *counts_df.columns], counts_df.columns
        )
    ]
    return counts_df.select(F.inline(F.array(*stage_structs)))


def orphan_keys_report(spark: SparkSession, source: str) -> DataFrame:
    """Report foreign key values with no valid parent, and their orphan row counts, for feed owners.

    The cause is null_key, unknown_parent (never loaded) or rejected_parent (loaded, but dropped by cleaning). Only
    latest rows that pass the value rules are counted, and each foreign key is checked independently.
    """
    traced_by_feed = _CleaningTracer(derive_shop(spark, source)).all_keys()
    orphans_df = union_by_name(
        _orphan_report(traced_by_feed[feed.name], feed, fk)
        for feed in FEEDS.values()
        for fk in feed.foreign_keys
    )
    counts_df = orphans_df.groupBy(*orphans_df.columns).agg(
        F.count("*").alias("orphan_rows")
    )
    return counts_df.select(
        "child_table", "fk_column", "fk_value", "orphan_rows", "cause"
    )


def _orphan_report(traced_df: DataFrame, feed: Feed, fk: ForeignKey) -> DataFrame:
    fk_value = F.col(fk.column)
    is_parent_clean = F.col(f"clean_{fk.column}")
    cause = first_matching_label(
        {"null_key": fk_value.isNull(), "unknown_parent": is_parent_clean.isNull()},
        "rejected_parent",
    )
    orphans_df = (
        traced_df.filter(F.col("sound") & ~is_parent_clean.eqNullSafe(True))
        .select(fk_value, cause)
        .toDF("fk_value", "cause")
    )
    return prepend_literal_columns(
        orphans_df, child_table=feed.name, fk_column=fk.column
    )


def lost_revenue_by_cause(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the lines, orders and revenue excluded from the fact table by root cause, alongside ``kept`` totals.

    Each line is attributed to the first check it fails: its own values (revenue is reported as null), its
    order, that order's customer, then its product.
    """
    order_items_df = normalize_values(
        _CleaningTracer(derive_shop(spark, source)).rows(ORDER_ITEMS), ORDER_ITEMS
    )
    causes = {
        "bad_line": ~F.col("sound"),
        "unknown_order": F.isnull("clean_order_id"),
        "unknown_customer": ~F.col("clean_order_id"),
        "unknown_product": F.isnull("clean_product_id"),
        "bad_product": ~F.col("clean_product_id"),
    }
    return (
        order_items_df.groupBy(first_matching_label(causes, "kept").alias("cause"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_money("total_price").alias("revenue"),
        )
        .withColumn("revenue", F.when(F.col("cause") != "bad_line", F.col("revenue")))
    )


def calendar_coverage_check(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Summarize the fact rows that a join to the date dimension drops from reports, by month and reason."""
    order_date = F.col("order_date")
    reasons = {
        "no_date": order_date.isNull(),
        "before_calendar": order_date < start,
        "after_calendar": order_date > end,
    }
    unmatched_df = open_shop(spark, source).fact().filter(any_of(reasons.values()))
    return unmatched_df.groupBy(
        "order_month", first_matching_label(reasons).alias("reason")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_money("total_price").alias("revenue"),
        F.min(order_date).alias("first_date"),
        F.max(order_date).alias("last_date"),
    )


def strict_cast_check(spark: SparkSession, source: str) -> DataFrame:
    """Report cast failures per date and money column, which fail a strict build and become null in a lenient one."""
    shop = derive_shop(spark, source)
    return union_by_name(
        prepend_literal_columns(
            conversion_report(shop.latest(feed).filter(passes_rules(feed)), feed),
            table_name=feed.name,
        )
        for feed in FEEDS.values()
        if feed.dates or feed.money
    )


def find_invalidated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return previously valid keys that are missing from silver because their latest row is invalid.

    Each is either an intentional removal, such as a delisted product, or a bad update that the feed
    owner can fix by resending the row loaded at ``last_valid_at``.
    """
    shop = derive_shop(spark, source)

    def find_invalidated_in_feed(feed: Feed) -> DataFrame:
        last_valid_at = F.max(F.when(passes_rules(feed), F.col(LOAD_TIME))).alias(
            "last_valid_at"
        )
        invalidated_df = shop.latest(feed, last_valid_at).filter(
            ~passes_rules(feed) & F.isnotnull("last_valid_at")
        )
        reasons = all_matching_labels(value_rule_violations(feed)).alias(REASONS)
        return invalidated_df.select(
            F.col(feed.key).alias("key_value"), LOAD_TIME, "last_valid_at", reasons
        )

    return union_by_name(
        prepend_literal_columns(find_invalidated_in_feed(feed), table_name=feed.name)
        for feed in FEEDS.values()
        if value_rule_violations(feed)
    )


def dedup_tie_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return keys with conflicting rows at their latest load time, where deduplication relies on the tie-breaker.

    Reports the number of tied rows, the number of distinct versions and the columns in which they differ.
    """
    jobs = [
        partial(_loads_of_tied_keys, read_raw(spark, source, feed), feed)
        for feed in FEEDS.values()
    ]
    latest_df = keep_latest(
        union_by_name(run_concurrently(spark, jobs)),
        ["table_name", "key_value"],
        [LOAD_TIME],
    )
    return latest_df.filter(F.col("versions") > 1)


def _loads_of_tied_keys(loaded: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per key and load time for keys that were ever duplicated within a load.

    Such keys are rare, and finding them only requires the key and load time columns.
    """
    tied_keys_df = (
        loaded.groupBy(feed.key, LOAD_TIME)
        .count()
        .filter(F.col("count") > 1)
        .select(feed.key)
    )
    history_df = filter_with_parent(
        loaded, materialize(tied_keys_df, "tied-keys"), feed.key
    )
    versions_df = history_df.groupBy(*feed.columns, LOAD_TIME).agg(
        F.count("*").alias("copies")
    )
    conflict_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in feed.attributes
    }
    return versions_df.groupBy(
        F.lit(feed.name).alias("table_name"),
        F.col(feed.key).alias("key_value"),
        LOAD_TIME,
    ).agg(
        F.sum("copies").alias("tied_rows"),
        F.count("*").alias("versions"),
        all_matching_labels(conflict_conditions).alias("differing_columns"),
    )
