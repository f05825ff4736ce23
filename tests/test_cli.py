"""Tests for CLI commands that are not covered by the tests of the jobs they launch."""

from __future__ import annotations

import inspect
from datetime import date
from fractions import Fraction

import pytest

from tests.made_up import EARLY, LATE, create_df, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.directory import discover_queries, parse_query_arguments
from tillhouse.feeds import ORDERS, PAYMENTS
from tillhouse.plans.bronze import load_batches
from tillhouse.streaming.inbox import JOBS


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_queries())


@pytest.mark.parametrize(
    ("query", "name", "text", "value"),
    [
        ("rolling_active_customers", "spans", "2,14", (2, 14)),
        ("rolling_active_customers", "end", "2024-06-30", date(2024, 6, 30)),
        ("product_families", "min_overlap", "1/3", Fraction(1, 3)),
    ],
)
def test_argument_types_are_inferred_from_defaults(query, name, text, value):
    assert parse_query_arguments(discover_queries()[query], {name: text}) == {
        name: value
    }


def test_unknown_argument_error_lists_valid_arguments():
    with pytest.raises(ValueError, match="has no size; it takes top"):
        parse_query_arguments(
            discover_queries()["top_products_per_category"], {"size": "3"}
        )


def test_run_writes_tables_to_target_path(warehouse, messy):
    assert (
        main(["run", "dim_products", messy, "--set", f"target={warehouse.root}"]) == 0
    )
    assert warehouse.exists("dim_products")


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_streaming_job_inputs_match_writer_signature(job):
    inspect.signature(job.writer).bind(
        "warehouse", *job.follows, **({"clean_tables": None} if job.looks_up else {})
    )


def test_stream_processes_new_files_on_each_run(spark, warehouse, tmp_path):
    def append_and_run_stream(*rows):
        create_df(spark, ORDERS.schema, *rows).write.parquet(
            str(tmp_path / "raw_orders.parquet"), "append"
        )
        assert main(["stream", "upsert_orders", str(tmp_path), warehouse.root]) == 0
        return collect_sorted_rows(warehouse.read("silver_orders").select("order_id"))

    warehouse.replace("silver_customers", create_df(spark, "customer_id bigint", (7,)))
    assert append_and_run_stream(
        (1, 7, 1, None, None, EARLY), (2, 404, 1, None, None, EARLY)
    ) == [(1,)]
    assert append_and_run_stream(
        (1, None, 1, None, None, LATE), (2, 7, 1, None, None, LATE)
    ) == [(2,)]


def test_log_prints_every_run(spark, warehouse, capsys):
    for run_id in (1, 2):
        load_batches(
            warehouse,
            {"payments": create_df(spark, PAYMENTS.schema, (1, 1, 1.0, EARLY))},
            run_id,
            [PAYMENTS],
        )
    assert main(["log", warehouse.root]) == 0
    assert capsys.readouterr().out.count("payments") == 2
