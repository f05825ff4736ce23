"""Cleansing of any feed according to its definition.

The order of the steps affects the result:

1. Deduplication keeps each key's latest row. If it is invalid the key is dropped, with no fallback to an older row.
2. Value rules run on raw values, so a price of 0.004 passes and then rounds to 0.00.
3. Failed conversions produce null, and the row is kept.
4. Foreign keys are checked against the cleaned parent, so rejections cascade to child rows.

By default the steps are lazy and shuffle all rows, once for deduplication and once per foreign key. Cleaning
``in_place`` returns the same rows but shuffles only those with duplicate keys. It eagerly materializes the keys
in scratch storage, so it suits jobs that persist their result and inputs that are cheap to rescan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LOAD_TIME, Feed, ForeignKey
from tillhouse.functions.dates import parse_date
from tillhouse.functions.money import double_to_money, line_total, to_money
from tillhouse.functions.text import (
    all_matching_labels,
    is_one_of,
    is_positive,
    normalize_word,
)
from tillhouse.operators.checks import DataQualityError
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.key_sets import (
    KeySet,
    find_candidate_duplicate_keys,
    build_key_set,
    should_use_bitmap,
)

REASONS = "reasons"


def numeric_cast_expressions(rows: DataFrame, feed: Feed) -> dict[str, Column]:
    """Build casts for numeric columns that don't have their declared type. Values that don't fit become null."""
    dtypes, casts = dict(rows.dtypes), {}
    for name, declared_type in feed.columns.items():
        if declared_type not in (dtypes[name], "string"):
            cast_value = F.col(name).try_cast(declared_type)
            # Casting truncates a fractional double, whereas it rejects the same value as a string.
            casts[name] = (
                F.when(cast_value == F.col(name), cast_value)
                if dtypes[name] == "double"
                else cast_value
            )
    return casts


def cast_numeric_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``numeric_cast_expressions``, leaving all other columns unchanged."""
    return rows.withColumns(numeric_cast_expressions(rows, feed))


def latest(rows: DataFrame, feed: Feed, *figures: Column) -> DataFrame:
    """Return the latest row per key by load time, breaking ties by the greatest column values.

    Declared columns are compared first, in their declared types, followed by extra columns in name order.
    Loading already rejects null keys; the explicit filter lets all uses of a feed in one plan reuse a single shuffle.
    """
    keyed_df = cast_numeric_columns(rows, feed).filter(F.col(feed.key).isNotNull())
    return keep_latest(
        keyed_df,
        [feed.key],
        [LOAD_TIME, *feed.attributes, *feed.extras(rows.columns)],
        *figures,
    )


def latest_in_place(
    rows: DataFrame, feed: Feed, **figures: tuple[Column, Column]
) -> DataFrame:
    """Deduplicate like ``latest``, but avoid shuffling rows whose key is unique.

    Each entry in ``figures`` pairs a per-key aggregate with its equivalent expression for a single row.
    """
    aggregates = [aggregate.alias(name) for name, (aggregate, _) in figures.items()]
    rows = cast_numeric_columns(rows, feed).filter(F.col(feed.key).isNotNull())
    if (
        not should_use_bitmap(rows, feed.key)
        or (duplicate_keys := find_candidate_duplicate_keys(rows, feed.key)).bitmap
        is None
    ):
        return latest(rows, feed, *aggregates)
    unique_df = duplicate_keys.drop(rows, feed.key).withColumns(
        {name: value for name, (_, value) in figures.items()}
    )
    return unique_df.unionByName(
        latest(duplicate_keys.keep(rows, feed.key), feed, *aggregates)
    )


def value_rule_violations(feed: Feed) -> dict[str, Column]:
    """Map each value rule's violation name (e.g. ``bad_price``) to a non-null predicate that detects it in raw rows."""
    rules = {name: is_positive(F.col(name)) for name in feed.positive}
    rules |= {
        name: is_one_of(F.col(name), allowed_values)
        for name, allowed_values in feed.allowed.items()
    }
    return {f"bad_{name}": ~is_valid for name, is_valid in rules.items()}


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def passes_rules(feed: Feed) -> Column:
    """Return a predicate that is true for raw rows that pass all of the feed's value rules."""
    return ~any_of(value_rule_violations(feed).values())


def normalize_values(rows: DataFrame, feed: Feed) -> DataFrame:
    """Normalize categorical values, parse dates, round amounts, then compute totals from the rounded prices."""
    dtypes = dict(rows.dtypes)
    conversions = {
        name: normalize_word(F.col(name), allowed_values)
        for name, allowed_values in feed.allowed.items()
    }
    conversions |= {name: parse_date(F.col(name)) for name in feed.dates}
    conversions |= {
        name: (double_to_money if dtypes[name] == "double" else to_money)(F.col(name))
        for name in feed.money
    }
    totals = {
        name: line_total(F.col(quantity), F.col(price))
        for name, (quantity, price) in feed.totals.items()
    }
    return rows.withColumns(conversions).withColumns(totals)


def clean_rows(
    rows: DataFrame,
    feed: Feed,
    parents: Mapping[str, DataFrame],
    in_place: bool = False,
) -> DataFrame:
    """Keep and normalize the raw rows that pass the value rules and have a match in every cleaned parent."""
    rows = rows.filter(passes_rules(feed))
    # Joining the first parent last co-locates an order's lines, so per-order sums are pre-aggregated before the shuffle.
    for foreign_key in reversed(feed.foreign_keys):
        rows = _build_parent_key_set(parents, foreign_key, in_place).keep(
            rows, foreign_key.column
        )
    return normalize_values(rows, feed)


def _build_parent_key_set(
    parents: Mapping[str, DataFrame], foreign_key: ForeignKey, in_place: bool
) -> KeySet:
    keys = parents[foreign_key.parent].select(foreign_key.column)
    return build_key_set(keys) if in_place else KeySet(keys)


def clean(
    rows: DataFrame,
    feed: Feed,
    parents: Mapping[str, DataFrame],
    in_place: bool = False,
) -> DataFrame:
    """Build a feed's silver rows from its loaded rows and the silver rows of its parents."""
    return clean_rows(
        (latest_in_place if in_place else latest)(rows, feed), feed, parents, in_place
    )


def flag_violations(
    rows: DataFrame,
    feed: Feed,
    parents: Mapping[str, DataFrame],
    in_place: bool = False,
) -> DataFrame:
    """Add a boolean column to the raw rows for each name in ``get_violation_names``."""
    rows = rows.withColumns(value_rule_violations(feed))
    for foreign_key in feed.foreign_keys:
        rows = _build_parent_key_set(parents, foreign_key, in_place).flag_absent(
            rows, foreign_key.column, foreign_key.fault
        )
    return rows


def get_violation_names(feed: Feed) -> list[str]:
    """Return the names of all possible violations for the feed: value rules first, then foreign keys."""
    return [
        *value_rule_violations(feed),
        *[foreign_key.fault for foreign_key in feed.foreign_keys],
    ]


def validate_rows(
    rows: DataFrame,
    feed: Feed,
    parents: Mapping[str, DataFrame],
    in_place: bool = False,
) -> DataFrame:
    """Return all raw rows with comma-separated rejection ``reasons``; valid rows get an empty string."""
    return add_rejection_reasons(flag_violations(rows, feed, parents, in_place), feed)


def add_rejection_reasons(flagged_df: DataFrame, feed: Feed) -> DataFrame:
    """Collapse the columns added by ``flag_violations`` into a single ``reasons`` column."""
    violations = get_violation_names(feed)
    return flagged_df.withColumn(
        REASONS, all_matching_labels({name: F.col(name) for name in violations})
    ).drop(*violations)


def conversion_report(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count the raw values in each date and money column that become null when converted.

    Columns: ``column_name``, ``checked`` (non-null inputs), ``failed``, ``first_bad_key``, ``passed``.
    """
    conversions = {name: (F.col(name), parse_date(F.col(name))) for name in feed.dates}
    conversions |= {name: (F.col(name), to_money(F.col(name))) for name in feed.money}
    for name, (quantity, price) in feed.totals.items():
        rounded_price = to_money(F.col(price))
        conversions[name] = (rounded_price, line_total(F.col(quantity), rounded_price))

    def build_metrics(name: str, source: Column, converted: Column) -> Column:
        failed = source.isNotNull() & converted.isNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(source).alias("checked"),
            F.count_if(failed).alias("failed"),
            F.min(F.when(failed, F.col(feed.key))).alias("first_bad_key"),
        )

    metrics_df = rows.agg(
        F.array(
            *[build_metrics(name, *exprs) for name, exprs in conversions.items()]
        ).alias("columns")
    )
    return metrics_df.select(F.inline("columns")).withColumn(
        "passed", F.col("failed") == 0
    )


def require_convertible(rows: DataFrame, feed: Feed) -> None:
    """Raise if a date or amount would convert to null in any deduplicated row that passes the value rules."""
    if not (feed.dates or feed.money):
        return
    report = conversion_report(latest(rows, feed).filter(passes_rules(feed)), feed)
    if failures := report.filter(~F.col("passed")).collect():
        details = ", ".join(
            f"{row.column_name} ({row.failed}, first at key {row.first_bad_key})"
            for row in failures
        )
        raise DataQualityError(
            "bad_cast",
            f"values don't convert: {details}",
            [row.column_name for row in failures],
        )
