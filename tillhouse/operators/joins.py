"""Many-to-one joins that tolerate key skew on the larger side.

None of them forces a broadcast: Spark broadcasts a side that it measures as small, and otherwise
shuffles both and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on columns with the same name, preserving the column order of ``df``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match, and neither do
    values that can't be cast to the type of the lookup column.
    """
    aliases = {
        name: f"_lookup_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        _skew_join_condition(F.col(name), F.col(alias), lookup_df.schema[name].dataType)
        for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _skew_join_condition(
    left_key: Column, right_key: Column, key_type: DataType
) -> Column:
    """Build an equality condition that gives each side of the join its own shuffle.

    Adaptive query execution splits a skewed partition only if the join reads two shuffles directly and nothing
    downstream relies on its partitioning. A plain ``==`` next to a ``groupBy`` on the same column reuses that
    shuffle, which sends all rows of a hot key to one task.
    """
    left_key = left_key.try_cast(key_type)
    if isinstance(key_type, IntegralType):
        return F.bitwise_not(left_key) == F.bitwise_not(right_key)
    return (left_key == right_key) & (F.hash(left_key) == F.hash(right_key))


def filter_with_parent(
    df: DataFrame, parent_df: DataFrame, column: str, parent_key: str | None = None
) -> DataFrame:
    """Keep the rows whose ``column`` matches a parent key. Duplicate parent keys don't duplicate rows."""
    return lookup_join(
        df, _select_parent_keys(parent_df, column, parent_key), column, "left_semi"
    )


def find_orphans(
    df: DataFrame, parent_df: DataFrame, column: str, parent_key: str | None = None
) -> DataFrame:
    """Return the rows whose ``column`` is null or matches no parent key."""
    return lookup_join(
        df, _select_parent_keys(parent_df, column, parent_key), column, "left_anti"
    )


def flag_orphans(
    df: DataFrame,
    parent_df: DataFrame,
    column: str,
    flag_column: str,
    parent_key: str | None = None,
) -> DataFrame:
    """Add ``flag_column``, which is true for rows with no matching parent. The parent key must be unique."""
    parent_keys = _select_parent_keys(parent_df, column, parent_key).withColumn(
        flag_column, F.lit(False)
    )
    return lookup_join(df, parent_keys, column, "left").withColumn(
        flag_column, F.col(flag_column).isNull()
    )


def _select_parent_keys(
    parent_df: DataFrame, column: str, parent_key: str | None
) -> DataFrame:
    return parent_df.select(F.col(parent_key or column).alias(column))


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Join each row to its key's latest version on or before its date, with nulls if there is none.

    ``versions`` must have at most one row per key and date. The window runs over each key's distinct dates
    rather than its rows, so the work per key is bounded by the number of dates. ``df`` is scanned twice.
    """
    value_columns = [
        name for name in versions.columns if name not in (key, date_column)
    ]
    probes = df.select(key, date_column).distinct().withColumn("_asked", F.lit(True))
    history = versions.select(
        key,
        date_column,
        F.lit(False).alias("_asked"),
        F.struct(*value_columns).alias("_version"),
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_column, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = (
        probes.unionByName(history, allowMissingColumns=True)
        .dropna(subset=[key, date_column])
        .withColumn("_version", F.last("_version", ignorenulls=True).over(window))
        .filter("_asked")
        .select(key, date_column, "_version.*")
    )
    return lookup_join(df, effective_versions, [key, date_column], "left")
