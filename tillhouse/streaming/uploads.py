"""Ingest uploaded CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.feeds import FEEDS, LOAD_TIME
from tillhouse.operators.deliveries import judge_files, refused_files, text_records
from tillhouse.operators.frames import prepend_literal_columns, union_by_name
from tillhouse.plans.deliveries import REFUSED_FILES
from tillhouse.sources.raw import BACKFILL_CUTS, read_deliveries, split_by_time
from tillhouse.sources.scratch import stored_briefly
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import (
    append_idempotently,
    foreach_batch_writer,
    replay,
)


def ingest_uploads(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Append rows from accepted files to ``bronze_<feed>`` as strings and log rejected files in ``refused_files``."""
    lineage_columns = [
        "file_id",
        "row_no",
        "arrived_at",
        F.col("arrived_at").alias(LOAD_TIME),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_briefly(warehouse.spark, judge_files(batch_df)) as validated_df:
            bronze_tables = {
                f"bronze_{name}": text_records(validated_df, feed).select(
                    *feed.columns, *lineage_columns
                )
                for name, feed in FEEDS.items()
            }
            append_idempotently(
                warehouse,
                batch_id,
                {**bronze_tables, REFUSED_FILES: refused_files(validated_df)},
            )

    return foreach_batch_writer(files, warehouse, "ingest_uploads", write_batch)


def upload_totals(warehouse: Warehouse) -> DataFrame:
    """Return each feed's loaded and rejected file counts, loaded row count and latest load time."""
    bronze_tables = {name: warehouse.read(f"bronze_{name}") for name in FEEDS}
    loaded_df = union_by_name(
        prepend_literal_columns(df.select("file_id", "arrived_at"), feed=name)
        for name, df in bronze_tables.items()
    )
    rejected_df = warehouse.read(REFUSED_FILES).select("feed", "status")
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            F.count_distinct("file_id").alias("files_loaded"),
            F.count("status").alias("files_refused"),
            F.count("file_id").alias("rows_loaded"),
            F.max("arrived_at").alias("last_loaded_at"),
        )
    )


def stream_bronze_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Replay all uploads through ``ingest_uploads`` and return the totals."""
    batches = split_by_time(read_deliveries(spark, source), BACKFILL_CUTS, "arrived_at")
    return upload_totals(replay(ingest_uploads, batches))
