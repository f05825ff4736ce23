"""Roll back bad loads, leaving all three layers as if those loads had never been ingested."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.money import MONEY
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.changes import near_differences
from tillhouse.operators.checks import require_join_preserves_row_count, require_unique
from tillhouse.operators.cleanse import clean
from tillhouse.operators.frames import quoted, union_by_name
from tillhouse.operators.key_sets import build_key_set
from tillhouse.parallel import run_concurrently
from tillhouse.plans.fact_refresh import replace_changed_months
from tillhouse.plans.gold import FACT, build_gold, build_star_tables
from tillhouse.plans.layers import run_layer
from tillhouse.plans.silver import build_silver
from tillhouse.sources.raw import is_loaded_since, read_history
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def roll_back_loads(
    warehouse: Warehouse, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Delete bronze rows loaded in ``[start, end)``, repair silver and gold, and report the changes.

    Previous versions are restored, and child rows are removed or restored with their parents. Only changed tables and
    month partitions are rewritten. The rollback is idempotent, and rerunning it completes an interrupted run.

    Returns one row per ``table_name`` and ``key_value``, with its ``change`` (removed, restored or reverted) and the
    monetary amount before and after.
    """
    if any(warehouse.exists(f"ledger_{name}") for name in FEEDS):
        raise ValueError(
            "this warehouse takes nightly batches, whose ledgers would still hold the withdrawn rows"
        )
    spark = warehouse.spark
    in_rollback_range = is_loaded_since(start) & ~is_loaded_since(end)
    reports = []

    def read_silver(name: str) -> DataFrame:
        return warehouse.read(f"silver_{name}")

    def roll_back_bronze(name: str) -> None:
        bronze_df = warehouse.read(f"bronze_{name}")
        if not bronze_df.filter(in_rollback_range).isEmpty():
            warehouse.replace(f"bronze_{name}", bronze_df.filter(~in_rollback_range))

    def repair_silver(feed: Feed) -> None:
        parent_dfs = {name: read_silver(name) for name in feed.parents}
        rebuilt_df = clean(
            warehouse.read(f"bronze_{feed.name}"), feed, parent_dfs, in_place=True
        )
        changes_df = _diff_by_key(read_silver(feed.name), rebuilt_df, feed.key)
        if not changes_df.isEmpty():
            unchanged_df = build_key_set(changes_df.select(feed.key)).drop(
                read_silver(feed.name), feed.key
            )
            warehouse.replace(
                f"silver_{feed.name}",
                unchanged_df.unionByName(_get_upsert_rows(changes_df)),
            )
        reports.append(_change_report(feed.name, changes_df, read_silver(feed.name)))

    def repair_gold(name: str, rebuilt_df: DataFrame) -> None:
        key = rebuilt_df.columns[0]
        changes_df = _diff_by_key(warehouse.read(name), rebuilt_df, key)
        if name == FACT:
            require_join_preserves_row_count(
                read_silver("order_items"), read_silver("orders"), "order_id"
            )
            replace_changed_months(
                warehouse, _get_upsert_rows(changes_df), changes_df.select(key)
            )
        elif not changes_df.isEmpty():
            require_unique(rebuilt_df, key)
            warehouse.replace(name, rebuilt_df, cluster_by=key)
        reports.append(_change_report(name, changes_df, warehouse.read(name)))

    run_layer(
        spark, "bronze", {name: partial(roll_back_bronze, name) for name in FEEDS}
    )
    parents = {name: feed.parents for name, feed in FEEDS.items()}
    run_layer(
        spark,
        "silver",
        {name: partial(repair_silver, feed) for name, feed in FEEDS.items()},
        parents,
    )
    run_layer(
        spark,
        "gold",
        {
            name: partial(repair_gold, name, df)
            for name, df in build_star_tables(read_silver).items()
        },
    )
    return union_by_name(reports)


def _diff_by_key(stored_df: DataFrame, rebuilt_df: DataFrame, key: str) -> DataFrame:
    """Return each changed key with ``before`` and ``after`` row structs, which are null where the row is absent."""
    row_struct = F.struct(*map(quoted, rebuilt_df.columns))
    stored_df, rebuilt_df = near_differences(
        stored_df.select(*map(quoted, rebuilt_df.columns)), rebuilt_df, key
    )
    joined_df = stored_df.select(key, row_struct.alias("before")).join(
        rebuilt_df.select(key, row_struct.alias("after")), key, "full"
    )
    return materialize(joined_df.filter("NOT before <=> after"), "withdrawal")


def _get_upsert_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(F.isnotnull("after")).select("after.*")


def _change_report(
    table_name: str, changes_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    key = changes_df.columns[0]
    money_columns = [column for column, dtype in stored_df.dtypes if dtype == MONEY]

    def get_amount(side: str) -> Column:
        return (
            F.col(side)[money_columns[-1]] if money_columns else F.lit(None).cast(MONEY)
        ).alias(f"money_{side}")

    stored_df = build_key_set(changes_df.select(key)).keep(stored_df, key)
    joined_df = changes_df.drop("after").join(
        stored_df.select(key, F.struct(key, *money_columns).alias("after")), key, "left"
    )
    change_type = first_matching_label(
        {"removed": F.isnull("after"), "restored": F.isnull("before")}, "reverted"
    ).alias("change")
    id_columns = F.lit(table_name).alias("table_name"), F.col(key).alias("key_value")
    return joined_df.select(
        *id_columns, change_type, get_amount("before"), get_amount("after")
    )


def load_rollback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: date = date(2023, 11, 20),
    end: date = date(2023, 11, 27),
) -> DataFrame:
    """Build all three layers from a load history, roll back loads in ``[start, end)`` and report every changed row."""
    warehouse = Warehouse(spark, target)
    history = read_history(spark, source)
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, f"bronze_{name}", df)
            for name, df in history.items()
        ],
    )
    build_silver(warehouse)
    build_gold(warehouse)
    return roll_back_loads(warehouse, start, end)
