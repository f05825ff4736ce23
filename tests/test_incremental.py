"""Incremental merges match a full rebuild regardless of how the rows are batched."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_tables_equal, run_duckdb_query
from tests.made_up import create_df, split_into_random_batches
from tillhouse.expected import load_expected_sql
from tillhouse.feeds import CUSTOMERS, FEEDS
from tillhouse.plans.gold import FACT
from tillhouse.plans.history import dim_customers_scd2, merge_history
from tillhouse.plans.silver import build_silver
from tillhouse.sources.raw import read_raw


def create_batch(spark, **rows_by_feed):
    return {
        name: create_df(spark, FEEDS[name].schema, *rows)
        for name, rows in rows_by_feed.items()
    }


def test_scd2_history_is_independent_of_batch_order(spark, warehouse, messy):
    batches = split_into_random_batches(read_raw(spark, messy, CUSTOMERS), 3)
    for index in (2, 0, 1, 0):
        history_df = merge_history(warehouse, CUSTOMERS, batches[index], ["city"])
    assert_tables_equal(
        history_df, run_duckdb_query(load_expected_sql(dim_customers_scd2), messy)
    )
