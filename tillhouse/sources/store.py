"""The table storage interface used to build each layer, and helpers for file layout."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS

# Enough shuffle partitions for most partition values to get their own, so Spark can coalesce them into even tasks.
_MIN_BUCKETS = 256


class MissingTableError(LookupError):
    """Raised when a requested table doesn't exist."""


class TableStore(Protocol):
    """Interface for reading and writing tables by name."""

    spark: SparkSession

    def exists(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> None: ...

    def append(self, name: str, df: DataFrame) -> None: ...


def compact_parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for full tables: delta-encoded keys, and Zstandard unless another codec is configured."""
    codec = spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    # Parquet defaults to dictionary encoding, which for foreign keys is slow to build and rarely smaller.
    key_options = {
        f"parquet.enable.dictionary#{feed.key}": "false" for feed in FEEDS.values()
    }
    return {
        "compression": codec,
        "parquet.writer.version": spark.conf.get("parquet.writer.version", "v2"),
        **key_options,
    }


def apply_write_layout(
    df: DataFrame, partition_by: str | None = None, cluster_by: str | None = None
) -> DataFrame:
    """Repartition a DataFrame for a partitioned or clustered write.

    Rebalancing produces a few full-sized files per partition value rather than one per task, and still
    splits skewed partitions. Clustering gives each file its own sorted key range, which enables data
    skipping based on file statistics.
    """
    if partition_by and cluster_by:
        raise ValueError("a table is partitioned or clustered, not both")
    if partition_by:
        num_partitions = max(
            _MIN_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.hint("rebalance", num_partitions, partition_by)
    if cluster_by:
        return df.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)
    return df
