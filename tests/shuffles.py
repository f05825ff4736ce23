"""Helpers for measuring shuffles on a synthetic shop dataset that is treated as too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from tests.made_up import EARLY, LATE, write_source

ZERO_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "0"}
ORDER_LINE_COUNT = 4000


def write_shop_source(folder: Path) -> str:
    """Write two months of order lines. A later load updates one line and invalidates the product of ten others."""
    order_lines = [
        (key, key * 40 // ORDER_LINE_COUNT, 2 if key < 10 else 1, 1, 2.0, EARLY)
        for key in range(ORDER_LINE_COUNT)
    ]
    return write_source(
        folder,
        customers=[(key, "Ava", None, EARLY) for key in range(7)],
        products=[(1, 1, 1, 2.0, EARLY), (2, 1, 1, 2.0, EARLY), (2, 1, 1, 0.0, LATE)],
        orders=[
            (key, key.bit_length(), 1, f"2023-0{1 + key // 20}-05", None, EARLY)
            for key in range(40)
        ],
        order_items=[*order_lines, (ORDER_LINE_COUNT - 1, 39, 1, 5, 2.0, LATE)],
        payments=[(1, 1, 200.0, EARLY)],
        shipments=[(1, 1, "late", EARLY)],
        returns=[(1, 500, 1.0, EARLY)],
    )


def plan_nodes(df: DataFrame) -> Iterator:
    """Execute a query and yield the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            stack += [subplans.apply(index) for index in range(subplans.size())]
        yield node


def count_full_shuffles(df: DataFrame) -> int:
    """Count the shuffles in a query that write at least ``ORDER_LINE_COUNT // 2`` records."""
    shuffles = [node for node in plan_nodes(df) if node.nodeName() == "Exchange"]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() >= ORDER_LINE_COUNT // 2
        for node in shuffles
    )


@contextmanager
def full_shuffles_of_writes() -> Iterator[list[int]]:
    """Record ``count_full_shuffles`` for each DataFrame written to Parquet inside the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_shuffles(writer: DataFrameWriter, *args, **kwargs) -> None:
        original_write(writer, *args, **kwargs)
        counts.append(count_full_shuffles(writer._df))

    with patch.object(DataFrameWriter, "parquet", write_and_count_shuffles):
        yield counts
