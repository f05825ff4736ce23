"""Text spans, represented as arrays of half-open [``start``, ``end``) UTF-8 byte offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their starts and ends in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps)


def span_lists(
    starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group spans into one list per text. The spans must already be sorted by text index."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        text_indices,
        num_texts,
    )


def merge_spans(spans: Column | str) -> Column:
    """Sort each row's spans and merge those that overlap or are adjacent."""

    def merge_batch(batch: pa.Array) -> pa.Array:
        flat = batch.flatten()
        row_bits = batch.value_parent_indices().to_numpy() << 32
        starts, ends = merge_intervals(
            flat.field("start").to_numpy() + row_bits,
            flat.field("end").to_numpy() + row_bits,
        )
        return span_lists(
            starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, starts >> 32, len(batch)
        )

    return F.arrow_udf(merge_batch, SPANS_SCHEMA)(spans)


def covered(spans: Column | str) -> Column:
    """Return the total length of the spans in bytes."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def byte_substring(text: Column, start: Column, length: Column) -> Column:
    """Return ``length`` bytes of ``text`` from the zero-based byte offset ``start``."""
    return F.substring(text.cast("binary"), (start + 1).cast("int"), length.cast("int"))


def remove_spans(text: Column, spans: Column | str) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted and non-overlapping."""

    def remove_from_text(data: bytes | None, ranges: list[dict] | None) -> bytes | None:
        if not ranges:
            return data
        boundaries = [
            0,
            *(span[field] for span in ranges for field in ("start", "end")),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def remove_from_batch(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_from_text(data.as_py(), ranges.as_py())
                for data, ranges in zip(texts, lists)
            ),
            texts.type,
        )

    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    return F.arrow_udf(remove_from_batch, "binary").asNondeterministic()(
        text.cast("binary"), spans
    )


def spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Aggregate (``doc_id``, ``start``, ``end``) rows into one merged ``spans`` array per document."""
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    # A document's spans are scattered across partitions, so partial aggregation before the shuffle would save nothing.
    return (
        spans_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(spans)
        .withColumn("spans", merge_spans("spans"))
    )


def with_spans(docs: DataFrame, doc_spans: DataFrame, output_col: str) -> DataFrame:
    """Left join spans onto documents as ``output_col``, using an empty array for documents without spans."""
    joined = docs.drop(output_col).join(
        doc_spans.withColumnRenamed("spans", output_col), "doc_id", "left"
    )
    return joined.withColumn(
        output_col, F.coalesce(output_col, F.array().cast(SPANS_SCHEMA))
    )
