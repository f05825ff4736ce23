"""Tests for CSV ingestion into the bronze layer. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.compare import assert_tables_equal
from tests.made_up import EARLY, INF, LATE, NAN, create_df, collect_sorted_rows
from tillhouse.feeds import CUSTOMERS, LOAD_TIME, PAYMENTS
from tillhouse.operators.checks import DataQualityError
from tillhouse.plans.bronze import append_batch, ingest
from tillhouse.plans.layers import utc_now
from tillhouse.sources.csv_feeds import CsvFeeds
from tillhouse.sources.raw import DELIVERY_SCHEMA

HEADER = "payment_id,order_id,amount\n"


def load_payments(warehouse, folder, text, **options):
    (folder / "payments.csv").write_text(text)
    ingest(warehouse, CsvFeeds(str(folder), **options), PAYMENTS, LATE)
    return warehouse.read("bronze_payments")


def test_csv_round_trip_preserves_strings(spark, warehouse, tmp_path):
    cities = [" padded ", "a,b", '"quoted"', "back\\", "two\r\nlines", "\n"]
    cities += ["#", "\ufeffZe\u0301", "nul\0", "null", None]
    df = create_df(
        spark,
        CUSTOMERS.schema,
        *[(2**63 - 1, city, "2021-3-5", LATE) for city in cities * 2],
    )
    csv_feeds = CsvFeeds(str(tmp_path), multi_line=["customers"])
    csv_feeds.write("customers", df.drop(LOAD_TIME))
    assert ingest(warehouse, csv_feeds, CUSTOMERS, LATE) == 22
    assert_tables_equal(warehouse.read("bronze_customers"), df)


@pytest.mark.parametrize("infer_types", [False, True])
def test_csv_round_trip_preserves_numbers(spark, warehouse, tmp_path, infer_types):
    df = create_df(
        spark,
        PAYMENTS.schema,
        *[(1, None, amount, LATE) for amount in (0.1 + 0.2, -1e-300, NAN, INF, None)],
    )
    csv_feeds = CsvFeeds(str(tmp_path), infer_types)
    csv_feeds.write("payments", df.drop(LOAD_TIME))
    ingest(warehouse, csv_feeds, PAYMENTS, LATE)
    assert warehouse.read("bronze_payments").dtypes == df.dtypes
    assert repr(collect_sorted_rows(warehouse.read("bronze_payments"))) == repr(
        collect_sorted_rows(df)
    )


def test_schema_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "gifts.csv").write_text(
        "small,large,price,day,flag,note\n1,3000000000,2.5,2023-03-05,true,N/A\n"
    )
    inferred_df, untyped_df = (
        CsvFeeds(str(tmp_path), infer).read(spark, "gifts") for infer in (True, False)
    )
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "date",
        "boolean",
        "string",
    ]
    assert {dtype for _, dtype in untyped_df.dtypes} == {"string"}


def test_only_multiline_feeds_are_read_as_single_partition(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name in ("payments", "returns"):
        (tmp_path / f"{name}.csv").write_text(HEADER + "1,1,1\n" * 1000)
    csv_feeds = CsvFeeds(str(tmp_path), multi_line=["returns"])
    partition_counts = {
        name: csv_feeds.read(spark, name).rdd.getNumPartitions()
        for name in ("returns", "payments")
    }
    assert partition_counts["returns"] == 1 < partition_counts["payments"]


def test_resolves_columns_by_name_and_preserves_malformed_values(warehouse, tmp_path):
    bronze_df = load_payments(
        warehouse, tmp_path, "memo,amount,order_id,payment_id\nx,N/A,7,1\n,2.5,7,1\n"
    )
    assert collect_sorted_rows(bronze_df) == [
        (None, "2.5", 7, 1, LATE),
        ("x", "N/A", 7, 1, LATE),
    ]


@pytest.mark.parametrize("multi_line", [[], ["payments"]])
@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("", "empty"),
        ("Payment_ID,amount\n", "empty"),
        ("Payment_ID,order_id,amount\n,1,1\n", "missing_columns"),
        (HEADER + "2,1,1\n,1,1\n", "null_keys"),
        (HEADER + "2,1,1\nN/A,1,1\n", "null_keys"),
    ],
)
def test_rejected_feed_leaves_existing_table_unchanged(
    warehouse, tmp_path, text, kind, multi_line
):
    load_payments(warehouse, tmp_path, HEADER + "1,1,1\n")
    with pytest.raises(DataQualityError) as exc_info:
        load_payments(warehouse, tmp_path, text, multi_line=multi_line)
    assert exc_info.value.kind == kind
    assert collect_sorted_rows(warehouse.read("bronze_payments")) == [(1, 1, 1.0, LATE)]


def test_rejects_empty_feed_directory(warehouse, tmp_path):
    (tmp_path / "payments.csv").mkdir()
    with pytest.raises(DataQualityError, match="no rows"):
        ingest(warehouse, CsvFeeds(str(tmp_path)), PAYMENTS)


def test_rejects_feed_files_with_mismatched_headers(warehouse, tmp_path):
    (tmp_path / "payments.csv").mkdir()
    (tmp_path / "payments.csv" / "a.csv").write_text(HEADER + "1,2,3\n")
    (tmp_path / "payments.csv" / "b.csv").write_text(
        "order_id,payment_id,amount\n2,1,3\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        ingest(warehouse, CsvFeeds(str(tmp_path)), PAYMENTS)
    assert not warehouse.exists("bronze_payments")


def test_load_time_defaults_to_now(warehouse, tmp_path):
    (tmp_path / "payments.csv").write_text(HEADER + "1,1,1\n2,1,1\n")
    ingest(warehouse, CsvFeeds(str(tmp_path)), PAYMENTS)
    [(load_time,)] = collect_sorted_rows(
        warehouse.read("bronze_payments").select(LOAD_TIME).distinct()
    )
    assert timedelta(0) <= utc_now() - load_time < timedelta(minutes=5)


def test_retried_batch_overwrites_only_its_own_rows(spark, warehouse):
    row = (1, 1, 1.0, EARLY)
    for batch_id, row_count in [(1, 2), (2, 1), (2, 3), (3, 1), (3, 0), (1, 2)]:
        append_batch(
            warehouse,
            PAYMENTS,
            create_df(spark, PAYMENTS.schema, *[row] * row_count),
            batch_id,
        )
    assert (
        collect_sorted_rows(warehouse.read("bronze_payments"))
        == [(*row, 1)] * 2 + [(*row, 2)] * 3
    )


def uploads(spark, *contents):
    return create_df(
        spark,
        DELIVERY_SCHEMA,
        *[(file_id, "payments", LATE, text) for file_id, text in enumerate(contents)],
    )
