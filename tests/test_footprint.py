"""Tests that jobs keep output small and avoid unnecessary writes. All rows and files are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tests.made_up import EARLY, LATE, create_df, write_feeds
from tillhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.plans.bronze import build_bronze
from tillhouse.plans.refresh import full_refresh
from tillhouse.plans.silver import build_silver
from tillhouse.sources.csv_feeds import CsvFeeds


def count_silver_writes(folder, feeds):
    return [
        len(list(folder.glob(f"warehouse/silver_{feed.name}/0*"))) for feed in feeds
    ]


def test_foreign_keys_use_delta_encoding(spark, warehouse, tmp_path):
    warehouse.replace(
        "lines",
        spark.range(0, 30_000, 1, 1).selectExpr(
            "id div 3 AS order_id", "id % 5 AS qty"
        ),
    )
    (file,) = tmp_path.glob("warehouse/lines/*/*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert row_group.column(0).total_compressed_size < 3000
    assert (
        "DELTA_BINARY_PACKED" in row_group.column(0).encodings
        and "RLE_DICTIONARY" in row_group.column(1).encodings
    )


def test_resume_rebuilds_silver_table_when_input_parent_or_option_changes(
    spark, warehouse, tmp_path
):
    feeds = [CUSTOMERS, PRODUCTS, ORDERS]
    build_bronze(warehouse, CsvFeeds(write_feeds(tmp_path / "feeds")), EARLY, feeds)
    build_silver(warehouse, feeds=feeds)
    warehouse.append(
        "bronze_customers", create_df(spark, CUSTOMERS.schema, (1, "Ava", None, LATE))
    )
    build_silver(warehouse, feeds=feeds, resume=True)
    assert count_silver_writes(tmp_path, feeds) == [2, 1, 2]
    build_silver(warehouse, feeds=[PRODUCTS], quarantine=True, resume=True)
    assert count_silver_writes(tmp_path, feeds) == [2, 2, 2] and warehouse.exists(
        "quarantine_products"
    )


def test_feed_export_writes_compressed_files_of_bounded_size(spark, tmp_path):
    df = spark.range(10**10, 10**10 + 500_001, 1, 1).selectExpr(
        "string(id) AS shipment_id", "'late' AS status"
    )
    csv_feeds = CsvFeeds(str(tmp_path), multi_line=["shipments"])
    csv_feeds.write("shipments", df)
    sizes = [file.stat().st_size for file in tmp_path.glob("shipments.csv/part-*")]
    assert len(sizes) == 2 and sum(sizes) < 500_001 * len("10000000000,late") / 3
    reloaded_df = csv_feeds.read(spark, "shipments")
    assert reloaded_df.count() == 500_001 and df.exceptAll(reloaded_df).isEmpty()
