"""Shared corpus utilities: table reads, deduplication, sampling, materialization, bucketing and text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import text_slices
from tillhouse.sources.scratch import materialize, stored_briefly

WHITE_SPACE = b" \t\n\v\f\r"

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Assignments are stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def byte_length(text_col: Column | str = "text") -> Column:
    """Return the text length in UTF-8 bytes, or 0 for null."""
    return F.zeroifnull(F.octet_length(text_col)).cast("long")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null ``doc_id``. Texts are only shuffled if duplicates exist."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    nested = docs.select("doc_id", F.struct("*").alias("row"))
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("row.text"), F.xxhash64(F.to_json("row"))
    )
    return (
        nested.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .select("row.*")
    )


def known_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id`` as a double, dropping null IDs and labels."""
    return (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("label").cast("double")).alias("label"))
        .dropna()
    )


def bounded_sample(
    docs: DataFrame, max_documents: int, max_bytes: int, labels: DataFrame | None = None
) -> DataFrame:
    """Materialize a deterministic, size-limited training sample of whole documents, as ``doc_id`` and ``text``.

    If ``labels`` is given, sample only labelled documents (see ``known_labels``) and include their ``label``.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    doc_sizes = docs.select("doc_id", byte_length().alias("size")).filter(
        F.col("size") <= max_bytes
    )
    if labels is not None:
        doc_sizes = doc_sizes.join(known_labels(labels), "doc_id")
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled = doc_sizes.orderBy(*hash_order).limit(max_documents)
    sampled = sampled.withColumn(
        "size", F.sum("size").over(Window.orderBy(*hash_order))
    ).filter(F.col("size") <= max_bytes)
    return materialize(docs.join(F.broadcast(sampled.drop("size")), "doc_id"), "sample")


def materialize_and_clean_shuffles(
    rows: DataFrame, label: str, lasting: bool = False
) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark delete the upstream shuffle files immediately."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, label, lasting)


@contextmanager
def settled_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_and_clean_shuffles``, but keep the data only for the duration of the ``with`` block."""
    with _shuffle_cleanup_enabled(rows.sparkSession), stored_briefly(
        rows.sparkSession, rows
    ) as materialized:
        yield materialized


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def bucket_count(spark: SparkSession, num_records: int, max_per_bucket: int) -> int:
    """Return a bucket count that respects ``max_per_bucket`` (assuming no skew) and keeps the cluster busy."""
    return max(num_records // max_per_bucket + 1, _shuffle_partitions(spark))


def group_by_bucket(rows: DataFrame, num_buckets: int) -> GroupedData:
    """Group rows by ``bucket``, assigning buckets to partitions round-robin to avoid hash partitioning skew."""
    num_partitions = min(num_buckets, 8 * _shuffle_partitions(rows.sparkSession))
    return (
        rows.withColumn("bucket", F.col("bucket").cast("int"))
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of about ``slice_bytes`` bytes, returning one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in text_slices(texts, slice_bytes)
            ]
        )

    return F.arrow_udf(apply, return_type)(text_col)
