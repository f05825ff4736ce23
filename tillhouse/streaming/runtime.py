"""Shared utilities for streaming jobs.

A job takes a warehouse and streaming DataFrames and returns a ``DataStreamWriter``, so the caller chooses the
trigger and starts the query. Its checkpoint is stored in the warehouse alongside its output tables. On restart,
Spark retries the unfinished micro-batch, so every job writes its batches idempotently.

Jobs never drop late data, so none uses a watermark. A job whose state grows with the number of keys
therefore enables the RocksDB state store for its session, unless the caller has configured a provider.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.feeds import Feed
from tillhouse.parallel import run_concurrently
from tillhouse.plans.bronze import BATCH_ID
from tillhouse.sources.raw import BACKFILL_CUTS, read_raw, split_by_time
from tillhouse.sources.scratch import scratch_path, scratch_scope, stored_briefly
from tillhouse.sources.warehouse import Warehouse

# Use RocksDB because Spark's default state store keeps all state on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``write_batch``, which may reread the batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # An aggregation's batch must be evaluated exactly once, since evaluation commits its state. Its session also
        # has adaptive query execution disabled, so reading it back in the warehouse session restores skew handling.
        batch_context = (
            nullcontext(batch_df)
            if output_mode == "append"
            else stored_briefly(warehouse.spark, batch_df)
        )
        with scratch_scope(warehouse.spark), batch_context as df:
            write_batch(df, batch_id)

    if output_mode != "append":
        for setting, value in STATE_SETTINGS.items():
            stream_df.sparkSession.conf.set(
                setting, stream_df.sparkSession.conf.get(setting, value)
            )
    checkpoint_path = f"{warehouse.root}/_checkpoints/{job_name}"
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def append_idempotently(
    warehouse: Warehouse, batch_id: int, tables: Mapping[str, DataFrame]
) -> None:
    """Append rows to each table as a batch ID partition, skipping tables that have already committed the batch."""

    def append_to_table(table_name: str, df: DataFrame) -> None:
        if not is_batch_committed(warehouse, table_name, batch_id):
            tagged_df = df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
            warehouse.replace_partitions(
                table_name, tagged_df, BATCH_ID, [batch_id], {BATCH_ID: batch_id}
            )

    run_concurrently(
        warehouse.spark,
        [partial(append_to_table, table_name, df) for table_name, df in tables.items()],
    )


def is_batch_committed(warehouse: Warehouse, table_name: str, batch_id: int) -> bool:
    """Return whether the table's metadata records this batch as committed. Spark only ever retries the last batch."""
    last_batch_id = warehouse.notes(table_name).get(BATCH_ID, -1)
    if last_batch_id > batch_id:
        raise ValueError(
            f"{table_name} holds batch {last_batch_id}, but the stream is at {batch_id}: its checkpoint has been reset"
        )
    return last_batch_id == batch_id


def split_load_history(spark: SparkSession, source: str, feed: Feed) -> list[DataFrame]:
    """Split a feed's full load history into consecutive batches."""
    return split_by_time(read_raw(spark, source, feed), BACKFILL_CUTS)


def replay(
    job: Callable[..., DataStreamWriter], *inputs: Sequence[DataFrame]
) -> Warehouse:
    """Run a job on historical data, for testing or comparison with a full refresh, and return its new warehouse.

    Each input is a sequence of batches, written one at a time to a landing directory that is read as a stream. After
    each write, the job resumes from its checkpoint, processes the new data and stops, as on a nightly schedule.
    """
    spark = inputs[0][0].sparkSession
    warehouse = Warehouse(spark)
    with scratch_scope(spark):
        landing_paths = [scratch_path(spark, "inbox") for _ in inputs]
        for batches in zip(*inputs, strict=True):
            batches_with_paths = list(zip(batches, landing_paths))
            run_concurrently(
                spark,
                [
                    partial(df.write.parquet, path, "append")
                    for df, path in batches_with_paths
                ],
            )
            streams = [
                spark.readStream.schema(df.schema).parquet(path)
                for df, path in batches_with_paths
            ]
            job(warehouse, *streams).trigger(
                availableNow=True
            ).start().awaitTermination()
    return warehouse
