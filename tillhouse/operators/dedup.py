"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import quoted


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key. Nulls sort lowest and NaN highest.

    The remaining columns break ties, so the result never depends on row order or partitioning.
    Using an aggregation reduces even a hot key to one row per task before the shuffle, and also works
    on streaming DataFrames. ``aggregates`` are additional aggregates over all versions of the key.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    version = F.struct(*[quoted(name) for name in (*order_by, *other_columns)])
    latest_df = df.groupBy(*keys).agg(F.max(version).alias("_version"), *aggregates)
    return latest_df.select(
        *[
            name if name in keys else F.col("_version")[name].alias(name)
            for name in df.columns
        ],
        *latest_df.columns[len(keys) + 1 :],
    )
