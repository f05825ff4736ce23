"""Running totals and ranks over groups of any size.

A window function processes a whole group in one task, which fails for hot keys (a guest account, a best seller)
or a global ranking. Here the rows are evenly range-partitioned regardless of group boundaries; each
partition is scanned independently and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

_SLICE = "_slice"


def add_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each entry of ``sums`` becomes a column that sums its expression over the preceding rows, 0 for the
    first row; summing the constant 1 gives a zero-based rank. Each entry of ``maxima`` becomes the maximum
    preceding value, null for the first row. ``order_by`` must leave no ties within a group.
    """
    maxima = maxima or {}
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    # Range boundaries are sampled, so materialize to ensure both branches below see the same partitions.
    partitioned = df.repartitionByRange(*group, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "slices").withColumns({**sums, **maxima})

    offset_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(_SLICE, *group)
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
        .select(
            F.struct(_SLICE, *group).alias("_part"),
            F.count("*").over(offset_window).alias("_earlier"),
            *[
                agg_func(name).over(offset_window).alias(f"_carried_{name}")
                for name, agg_func in aggregates.items()
            ],
        )
        .filter(F.col("_earlier") > 0)
    )

    local_window = (
        Window.partitionBy(_SLICE, *group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = partitioned.withColumns(
        {
            name: agg_func(name).over(local_window)
            for name, agg_func in aggregates.items()
        }
    )

    # Safe to broadcast: only one group can span each partition boundary, so there are fewer offsets than partitions.
    joined = local_aggs.join(
        F.broadcast(offsets), F.struct(_SLICE, *group) == F.col("_part"), "left"
    )
    return joined.select(
        *df.columns,
        *[
            (F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ],
        *[F.greatest(name, f"_carried_{name}").alias(name) for name in maxima],
    )
