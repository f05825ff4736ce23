"""Bitmap and checksum optimizations return the same rows as the joins they replace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.made_up import EARLY, create_df, collect_sorted_rows
from tests.shuffles import (
    ZERO_BROADCAST_THRESHOLD_CONF,
    ORDER_LINE_COUNT,
    count_full_shuffles,
)
from tillhouse.feeds import PRODUCTS
from tillhouse.operators import key_sets
from tillhouse.operators.cleanse import latest, latest_in_place

BOUNDARY_KEYS = [
    -(2**63),
    -513,
    -512,
    -65,
    -64,
    -1,
    0,
    15,
    16,
    63,
    64,
    511,
    512,
    2**40,
    2**63 - 1,
]


@pytest.mark.parametrize("most_blocks", [2, 100])
def test_key_set_is_exact_and_broadcast_only_when_small(
    spark, configure, monkeypatch, most_blocks
):
    configure(ZERO_BROADCAST_THRESHOLD_CONF)
    monkeypatch.setattr(key_sets, "BROADCAST_BLOCKS", most_blocks)
    keys_df = create_df(
        spark, "sku bigint", *[(key,) for key in [*BOUNDARY_KEYS, None]]
    )
    df = keys_df.union(keys_df).union(spark.range(-600, 600))
    optimized = key_sets.build_key_set(keys_df)
    baseline = key_sets.KeySet(keys_df)
    assert (optimized.bitmap is None) == (most_blocks == 2)
    assert_tables_equal(optimized.keep(df, "sku"), baseline.keep(df, "sku"))
    assert_tables_equal(optimized.drop(df, "sku"), baseline.drop(df, "sku"))
    assert_tables_equal(
        optimized.flag_absent(df, "sku", "lost"),
        baseline.flag_absent(df, "sku", "lost"),
    )


def test_avoids_shuffle_when_only_raw_keys_fit_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": str(8 * 1000)})
    df = spark.range(ORDER_LINE_COUNT).toDF("sku")
    flagged_df = key_sets.build_key_set(spark.range(1000)).flag_absent(
        df, "sku", "lost"
    )
    assert count_full_shuffles(flagged_df) == 0
    assert collect_sorted_rows(flagged_df.groupBy("lost").count()) == [
        (False, 1000),
        (True, ORDER_LINE_COUNT - 1000),
    ]


def test_latest_in_place_deduplicates_to_one_row_per_key(spark, configure):
    configure(ZERO_BROADCAST_THRESHOLD_CONF)
    counts_by_key = {
        key: 1 + index % 5
        for index, key in enumerate([*BOUNDARY_KEYS, None, *range(1000, 1200, 7)])
    }
    versions = [
        (key, 1, 1, float(i // 2), EARLY)
        for key, count in counts_by_key.items()
        for i in range(count)
    ]
    df = create_df(spark, PRODUCTS.schema, *versions)
    deduplicated_df = latest_in_place(df, PRODUCTS, copies=(F.count("*"), F.lit(1)))
    assert_tables_equal(
        deduplicated_df, latest(df, PRODUCTS, F.count("*").alias("copies"))
    )
