"""Find duplicates in a corpus while avoiding data skew from hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    is_repeated,
    run_lengths,
    run_starts,
    mix64,
    text_slices,
)
from tillhouse.llm.corpus import bucket_count, group_by_bucket
from tillhouse.operators.joins import lookup_join

_SLICE_BYTES = 1 << 20
_KEYS_PER_BUCKET = 1 << 20


def repeated_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], Sequence[np.ndarray]],
    estimated_count: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``extra_columns`` for every occurrence of a hash that repeats in the corpus.

    Args:
        extract_keys: returns the occurrences in a batch of texts as 64-bit arrays: text index, hash, and extra columns.
        estimated_count: approximate total number of occurrences. It sizes the buckets and doesn't affect the result.

    Most hashes in a corpus are unique, and shuffling one row per hash would cost more than all downstream work, so
    hashes are packed by bucket for the shuffle. Each slice of texts sends only one occurrence of a hash to that hash's
    bucket. The rest are known duplicates and are partitioned by document, which spreads hot keys evenly.
    """
    num_buckets = bucket_count(docs.sparkSession, estimated_count, _KEYS_PER_BUCKET)
    columns = ["doc_id", "key", *extra_columns]

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_slices(batch["text"], _SLICE_BYTES):
                text_indices, *extracted = extract_keys(batch["text"][text_slice])
                yield _pack_buckets(
                    dict(
                        zip(
                            columns,
                            [
                                batch["doc_id"][text_slice].to_numpy()[text_indices],
                                *extracted,
                            ],
                        )
                    ),
                    num_buckets,
                )

    def select_repeated(bucket: pa.Table) -> pa.Table:
        records = {name: _unpack_column(bucket[name], np.int64) for name in columns}
        repeated = _unpack_column(bucket["known"], bool) | is_repeated(records["key"])
        return pa.table({name: values[repeated] for name, values in records.items()})

    packed_schema = ", ".join(
        ["bucket bigint", *(f"{name} binary" for name in [*columns, "known"])]
    )
    # Fix the row order so that a retried task assigns the same buckets as the original attempt.
    bucketed = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partition_keys, packed_schema)
    )
    return group_by_bucket(bucketed, num_buckets).applyInArrow(
        select_repeated, ", ".join(f"{name} bigint" for name in columns)
    )


def _pack_buckets(records: dict[str, np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Pack records into one row per bucket, serializing each column's values as raw bytes."""
    keys = records["key"].view(np.int64)
    is_known_repeat = is_repeated(keys)
    repeat_indices = np.flatnonzero(is_known_repeat)
    non_first_indices = np.delete(
        repeat_indices, np.unique(keys[repeat_indices], return_index=True)[1]
    )
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    bucket_ids[non_first_indices] = mix64(
        records["doc_id"][non_first_indices].view(np.uint64)
    ) % np.uint64(num_buckets)

    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    sizes = run_lengths(starts, len(order))
    packed = {
        name: to_binary_array(values[order], sizes)
        for name, values in {**records, "known": is_known_repeat}.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def flag_duplicates(excerpts: DataFrame, rank: Column) -> DataFrame:
    """Add ``is_copy``, which is true if a row of lower ``rank`` has identical ``bytes``. The input is scanned twice."""
    first_occurrences = excerpts.groupBy("bytes").agg(
        F.min(rank).alias("first_rank"), F.count("*").alias("count")
    )
    joined = lookup_join(
        excerpts, first_occurrences.filter("count > 1").drop("count"), "bytes", "left"
    )
    return joined.withColumn(
        "is_copy", F.coalesce(rank > F.col("first_rank"), F.lit(False))
    ).drop("first_rank")
