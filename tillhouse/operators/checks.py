"""Data quality checks. Each has a report variant that returns a DataFrame and a ``require_`` variant that raises."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when a data quality check fails.

    Attributes:
        kind: a stable error code, such as ``null_keys``.
        columns: the columns that failed the check, if any.
        expected_rows, actual_rows: the mismatched row counts, if the check compares counts.
    """

    def __init__(
        self,
        kind: str,
        message: str,
        columns: Sequence[str] = (),
        expected_rows: int | None = None,
        actual_rows: int | None = None,
    ):
        super().__init__(message)
        self.kind = kind
        self.columns = tuple(columns)
        self.expected_rows = expected_rows
        self.actual_rows = actual_rows


def row_count_report(df: DataFrame) -> DataFrame:
    """Return a single-row report with ``row_count`` and ``passed``, which is true if the count is positive."""
    return df.agg(F.count("*").alias("row_count")).withColumn(
        "passed", F.col("row_count") > 0
    )


def require_non_empty(df: DataFrame) -> None:
    """Raise if the DataFrame is empty. The scan stops at the first row."""
    require_positive_row_count(0 if df.isEmpty() else 1)


def require_positive_row_count(row_count: int) -> None:
    """Apply the ``require_non_empty`` check to a precomputed row count."""
    if not row_count:
        raise DataQualityError("empty", "there are no rows")


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the missing required columns, sorted. Case-sensitive; ignores column order and extra columns."""
    return sorted(name for name in required if name not in df.columns)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise if any required column is missing. Does not read any data."""
    if missing := find_missing_columns(df, required):
        raise DataQualityError(
            "missing_columns",
            f"required columns are absent: {', '.join(missing)}",
            missing,
        )


def null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in one pass, with a row per column: ``column_name``, ``row_count``, ``null_count``, ``passed``."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.isnull(name)).alias(name) for name in columns],
    )
    return counts.unpivot(
        "row_count", list(columns), "column_name", "null_count"
    ).select(
        "column_name",
        "row_count",
        "null_count",
        (F.col("null_count") == 0).alias("passed"),
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any of the columns contains nulls, listing each such column with its null count."""
    require_zero_null_counts(
        {row.column_name: row.null_count for row in null_report(df, columns).collect()}
    )


def require_zero_null_counts(null_counts: Mapping[str, int]) -> None:
    """Apply the ``require_not_null`` check to precomputed null counts."""
    if failed_columns := [name for name, count in null_counts.items() if count]:
        details = ", ".join(f"{name} ({null_counts[name]})" for name in failed_columns)
        raise DataQualityError(
            "null_keys", f"columns hold nulls: {details}", failed_columns
        )


def value_counts(
    df: DataFrame, column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each distinct value of a column, including null."""
    return df.groupBy(column).agg(F.count("*").alias(count_column))


def uniqueness_report(df: DataFrame, column: str) -> DataFrame:
    """Return one row: ``row_count``, ``distinct_values``, ``repeated_values``, ``passed``. Nulls count as one value."""
    return (
        value_counts(df, column, "copies")
        .agg(
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.count_if(F.col("copies") > 1).alias("repeated_values"),
        )
        .withColumn("passed", F.col("repeated_values") == 0)
    )


def require_unique(df: DataFrame, column: str) -> int:
    """Raise if the column contains duplicates; otherwise return the row count."""
    report = uniqueness_report(df, column).first()
    if not report.passed:
        message = f"{column} is not unique: {report.row_count} rows hold {report.distinct_values} different values"
        raise DataQualityError(
            "repeated_keys", message, [column], report.distinct_values, report.row_count
        )
    return report.row_count


def join_report(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Report how an inner join would change the row count of ``df``, without running the join.

    Returns one row: ``expected_rows``, ``actual_rows``, ``lost_rows``, ``extra_rows`` and ``passed``, which only
    compares the totals. Both sides are counted per key first, so a many-to-many key costs
    one multiplication rather than a row for every matching pair.
    """
    left_keys = df.select(
        F.col(join_key).try_cast(lookup_df.schema[join_key].dataType).alias(join_key),
        F.lit(True).alias("asks"),
    )
    right_keys = lookup_df.filter(F.isnotnull(join_key)).select(
        join_key, F.lit(False).alias("asks")
    )
    left_count = F.col("own")
    right_count = F.col("matches")
    metrics = {
        "expected_rows": left_count,
        "actual_rows": left_count * right_count,
        "lost_rows": F.when(right_count == 0, left_count),
        "extra_rows": F.when(right_count > 1, left_count * (right_count - 1)),
    }
    return (
        left_keys.union(right_keys)
        .groupBy(join_key)
        .agg(
            F.count_if("asks").alias("own"), F.count_if(~F.col("asks")).alias("matches")
        )
        .agg(
            *[
                F.zeroifnull(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            ]
        )
        .withColumn("passed", F.col("actual_rows") == F.col("expected_rows"))
    )


def require_join_preserves_row_count(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> int:
    """Raise if an inner join would change the row count; otherwise return that count."""
    report = join_report(df, lookup_df, join_key).first()
    if not report.passed:
        message = f"joining on {join_key} turns {report.expected_rows} rows into {report.actual_rows}"
        raise DataQualityError(
            "row_count", message, [join_key], report.expected_rows, report.actual_rows
        )
    return report.actual_rows
