from __future__ import annotations

import pytest

from tests.made_up import NAN, create_df, collect_sorted_rows
from tillhouse.operators import checks
from tillhouse.operators.checks import DataQualityError


def keys(spark, *values):
    return create_df(spark, "sku bigint", *[(value,) for value in values])


def test_require_non_empty_rejects_empty_table(spark):
    checks.require_non_empty(keys(spark, None))
    with pytest.raises(ValueError, match="no rows"):
        checks.require_non_empty(keys(spark))


def test_require_columns_ignores_order_and_extra_columns(spark):
    checks.require_columns(
        create_df(spark, "memo string, shelf int, sku bigint"), ["sku", "shelf"]
    )


def test_require_columns_is_case_sensitive_and_sorts_missing_columns(spark):
    with pytest.raises(DataQualityError) as exc_info:
        checks.require_columns(
            create_df(spark, "SKU bigint, shelf int"), ["sku", "shelf", "aisle"]
        )
    assert (exc_info.value.kind, exc_info.value.columns) == (
        "missing_columns",
        ("aisle", "sku"),
    )


def test_require_not_null_reports_null_counts_per_column(spark):
    df = create_df(
        spark,
        "sku bigint, memo string, weight double",
        (None, "", NAN),
        (None, None, 1.0),
        (1, "N/A", 2.0),
    )
    checks.require_not_null(df, ["weight"])
    with pytest.raises(DataQualityError, match=r"sku \(2\), memo \(1\)$"):
        checks.require_not_null(df, df.columns)


def test_empty_table_passes_null_and_uniqueness_checks(spark):
    checks.require_not_null(keys(spark), ["sku"])
    assert checks.require_unique(keys(spark), "sku") == 0


def test_single_null_key_is_unique(spark):
    assert checks.require_unique(keys(spark, 1, None), "sku") == 2


@pytest.mark.parametrize("values", [(1, 1, 2), (None, None, 2)])
def test_duplicate_key_error_reports_expected_and_actual_counts(spark, values):
    with pytest.raises(DataQualityError, match="sku") as exc_info:
        checks.require_unique(keys(spark, *values), "sku")
    assert (exc_info.value.expected_rows, exc_info.value.actual_rows) == (2, 3)


@pytest.mark.parametrize(
    ("parents", "message"), [((1,), "2 rows into 1"), ((1, 1, 2), "2 rows into 3")]
)
def test_join_check_rejects_row_loss_and_fan_out(spark, parents, message):
    with pytest.raises(DataQualityError, match=message):
        checks.require_join_preserves_row_count(
            keys(spark, 1, 2), keys(spark, *parents), "sku"
        )


def test_join_report_shows_row_loss_and_fan_out_when_row_count_is_unchanged(spark):
    report = checks.join_report(keys(spark, 1, None), keys(spark, 1, 1, None), "sku")
    assert collect_sorted_rows(report) == [(2, 2, 1, 1, True)]


def test_join_report_counts_many_to_many_rows_without_materializing_join(spark):
    duplicates_df = spark.range(1_000_000).selectExpr("1 AS sku")
    assert (
        checks.join_report(duplicates_df, duplicates_df, "sku").first().actual_rows
        == 10**12
    )
