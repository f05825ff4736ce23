"""Run the streaming jobs against a landing directory of incoming files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.feeds import FEEDS
from tillhouse.sources.raw import DELIVERY_SCHEMA
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import lines, orders, payments, shipments, uploads

_SCHEMAS = {
    "feed_files": DELIVERY_SCHEMA,
    **{f"raw_{name}": feed.schema for name, feed in FEEDS.items()},
}


@dataclass(frozen=True)
class StreamingJob:
    """A job definition: its writer factory, its input tables, and whether it needs silver tables for lookups."""

    writer: Callable[..., DataStreamWriter]
    follows: tuple[str, ...]
    looks_up: bool = False


JOBS: Mapping[str, StreamingJob] = {
    job.writer.__name__: job
    for job in (
        StreamingJob(uploads.ingest_uploads, ("feed_files",)),
        StreamingJob(orders.upsert_orders, ("raw_orders",), looks_up=True),
        StreamingJob(orders.close_days, ("raw_orders",)),
        StreamingJob(lines.track_revenue, ("raw_order_items",), looks_up=True),
        StreamingJob(lines.watch_line_quality, ("raw_order_items",)),
        StreamingJob(payments.drop_redeliveries, ("raw_payments",)),
        StreamingJob(payments.route_payments, ("raw_payments",), looks_up=True),
        StreamingJob(payments.match_payments, ("raw_orders", "raw_payments")),
        StreamingJob(shipments.track_parcels, ("raw_shipments",)),
    )
}


def start_inbox_stream(
    job_name: str,
    inbox_dir: str,
    warehouse: Warehouse,
    clean_tables: TableStore | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Start the named job, or resume it from its checkpoint in the warehouse.

    Args:
        inbox_dir: the landing directory, laid out like a load history, with one directory of Parquet files per table.
        clean_tables: the store holding the silver tables, by default the warehouse. Each micro-batch re-reads them.
        every: a trigger interval such as ``5 minutes``. If omitted, the job processes all available data and stops.
        files_per_batch: the maximum number of files per micro-batch when processing a backlog.
    """
    job, spark = JOBS[job_name], warehouse.spark
    streams = [
        spark.readStream.schema(_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{inbox_dir}/{table}.parquet")
        for table in job.follows
    ]
    lookup_kwargs = {"clean_tables": clean_tables or warehouse} if job.looks_up else {}
    writer = job.writer(warehouse, *streams, **lookup_kwargs)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
