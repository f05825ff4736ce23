"""Deduplicate blocks of lines across a corpus using content-defined chunking.

Each line is hashed, and a rolling hash is computed over the line hashes. Chunk boundaries are placed at local minima
of the rolling hash. A boundary depends only on the surrounding lines, so a block is chunked the same way wherever it
appears, and inserting a line only affects the nearest boundaries.

Chunking alone would miss a short block that shares a chunk with its neighbours. Sliding *line windows* are therefore
counted by hash first, and only the *passages* covered by repeated windows are chunked. Matching chunks account for most
of a passage, and the remaining windows are compared individually. Every repeated block is covered by its line windows,
so the result doesn't depend on the chunk boundaries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import TextBuffer, to_list_array, run_lengths, span_hashes
from tillhouse.llm.corpus import (
    deduplicate_by_doc_id,
    map_texts,
    materialize_and_clean_shuffles,
    settled_briefly,
)
from tillhouse.llm.spans import (
    byte_substring,
    spans_by_document,
    with_spans,
    remove_spans,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import scratch_scope


def line_chunks(text: Column | str, window: int = 2, min_lines: int = 2) -> Column:
    """Split a text into chunks, returning each chunk's byte span (first through last line) and its lines' ``hash``.

    The rolling hash covers ``window`` lines. A chunk has at least ``min_lines`` lines, and on average about twice as
    many. Blank lines are ignored, so a text with too few non-blank lines has no chunks.
    """
    _validate_chunk_sizes(window, min_lines)
    chunk_fn = partial(_compute_chunks, window=window, min_lines=min_lines)
    return map_texts(
        chunk_fn, "array<struct<start: bigint, end: bigint, hash: bigint>>", text
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove each block of ``min_lines`` or more lines that exactly matches an earlier one, plus its trailing newline.

    A block is earlier if it has a smaller ``doc_id`` or ends before the other starts, so duplicates within a document
    are also removed. Blank lines don't count towards ``min_lines`` but are removed with an enclosing block. Null,
    empty and single-line texts are unchanged; a duplicate of a longer document keeps only its leading and trailing
    blank lines.

    Returns one row per non-null ``doc_id`` (the one with the greatest text) with all its columns. ``text`` holds the
    remaining text, and ``removed`` is added or replaced with the spans removed from the original. Texts are never
    truncated before chunking, and empty input returns no rows.
    """
    _validate_chunk_sizes(window, min_lines)
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select("doc_id", "text")
    with scratch_scope(docs.sparkSession):
        passages = _find_repeated_passages(texts, window, min_lines)
        duplicate_chunks = materialize_and_clean_shuffles(
            _find_duplicate_blocks(
                _extract_blocks(passages, line_chunks("text", window, min_lines))
            ),
            "copies",
        )
        # Skip line windows inside a duplicate chunk: they are removed with it and are never a first occurrence.
        line_windows = _extract_blocks(passages, _line_windows(window, min_lines))
        line_windows = line_windows.withColumn(
            "chunk", F.col("origin") + F.col("chunk")
        )
        duplicate_keys = duplicate_chunks.select(
            "doc_id", F.col("start").alias("chunk")
        )
        duplicates = duplicate_chunks.union(
            _find_duplicate_blocks(
                lookup_join(
                    line_windows, duplicate_keys, ["doc_id", "chunk"], "left_anti"
                )
            )
        )
        spans = materialize_and_clean_shuffles(
            spans_by_document(duplicates.withColumn("end", F.col("end") + 1)),
            "copies",
            lasting=True,
        )
    annotated = with_spans(docs, _with_hash_join_hint(spans), "removed").withColumn(
        "removed", F.transform("removed", _adjust_last_line_span)
    )
    return annotated.withColumn(
        "text", remove_spans(F.col("text"), "removed").cast("string")
    )


def strip_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Apply ``remove_repeated_chunks`` without adding a column, and drop documents that become blank as a result."""
    deduplicated = remove_repeated_chunks(
        docs.select("doc_id", "text", _pack_other_columns(docs)), window, min_lines
    )
    retained = deduplicated.filter(
        (F.array_size("removed") == 0) | F.col("text").rlike(r"[^\x00-\x20]")
    )
    return retained.select("doc_id", "text", "others.*").to(docs.schema.toNullable())


def _validate_chunk_sizes(window: int, min_lines: int) -> None:
    if window < 1 or min_lines < 2:
        raise ValueError("the window needs a line, and a chunk at least two")


def _pack_other_columns(docs: DataFrame) -> Column:
    return F.struct(docs.colRegex("`(?!(doc_id|text)$).*`")).alias("others")


def _line_windows(window: int, min_lines: int) -> Column:
    line_window_fn = partial(_compute_line_windows, window=window, min_lines=min_lines)
    return map_texts(
        line_window_fn,
        "array<struct<start: bigint, end: bigint, hash: bigint, chunk: bigint>>",
    )


def _find_repeated_passages(texts: DataFrame, window: int, min_lines: int) -> DataFrame:
    """Merge line windows with repeated hashes into passages, with their bytes (``text``) and offset (``origin``)."""
    line_windows = texts.select(
        "doc_id", F.inline_outer(_line_windows(window, min_lines))
    ).drop("chunk")
    with settled_briefly(line_windows) as materialized:
        repeated = lookup_join(
            materialized.dropna(),
            materialized.groupBy("hash").count().filter("count > 1"),
            "hash",
            "left_semi",
        )
        spans = materialize_and_clean_shuffles(spans_by_document(repeated), "runs")
    joined = texts.join(_with_hash_join_hint(spans), "doc_id").withColumn(
        "text", F.col("text").cast("binary")
    )
    joined = joined.select("*", F.inline("spans"))
    return materialize_and_clean_shuffles(
        joined.select(
            "doc_id", F.col("start").alias("origin"), _span_bytes().alias("text")
        ),
        "passages",
    )


def _with_hash_join_hint(spans: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts, which are much larger than their spans."""
    return spans.hint("shuffle_hash")


def _extract_blocks(passages: DataFrame, spans: Column) -> DataFrame:
    """Explode each passage into one row per span, with its ``bytes`` and document-relative offsets."""
    blocks = (
        passages.select("*", F.inline_outer(spans))
        .withColumn("bytes", _span_bytes())
        .drop("text")
    )
    return blocks.withColumns(
        {bound: F.col("origin") + F.col(bound) for bound in ("start", "end")}
    )


def _span_bytes() -> Column:
    return byte_substring(F.col("text"), F.col("start"), F.col("end") - F.col("start"))


def _find_duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks that start after the end of the first block with identical ``bytes``."""
    blocks = materialize_and_clean_shuffles(
        blocks.select("doc_id", "start", "end", "bytes"), "suspects"
    )
    start_position, end_position = (
        F.struct("doc_id", F.col(bound).alias("at")) for bound in ("start", "end")
    )
    first_occurrences = blocks.groupBy("bytes").agg(
        F.min(end_position).alias("first_end"), F.count("*").alias("count")
    )
    duplicates = lookup_join(
        blocks, first_occurrences.filter("count > 1"), "bytes"
    ).filter(start_position > F.col("first_end"))
    return duplicates.select("doc_id", "start", "end")


def _adjust_last_line_span(span: Column) -> Column:
    """Shift a span to cover the preceding newline if it ends on the last line, which has no trailing newline."""
    overrun = (span["end"] > F.octet_length("text")).cast("long")
    return F.struct(
        F.greatest(span["start"] - overrun, F.lit(0)).alias("start"),
        (span["end"] - overrun).alias("end"),
    )


def _compute_chunks(batch: pa.Array, window: int, min_lines: int) -> pa.ListArray:
    starts, ends, hashes, text_indices = _hash_nonblank_lines(batch)
    chunk_starts = _find_chunk_starts(hashes, text_indices, window, min_lines)
    line_counts = run_lengths(chunk_starts, len(text_indices))
    chunk_starts, chunk_ends = (
        chunk_starts[line_counts >= min_lines],
        (chunk_starts + line_counts)[line_counts >= min_lines],
    )
    fields = [
        starts[chunk_starts],
        ends[chunk_ends - 1],
        span_hashes(hashes, chunk_starts, chunk_ends).view("i8"),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "hash"]),
        text_indices[chunk_starts],
        len(batch),
    )


def _compute_line_windows(batch: pa.Array, window: int, min_lines: int) -> pa.ListArray:
    """Return each sliding window of ``min_lines`` lines, with the start of its enclosing ``chunk``, if any."""
    starts, ends, hashes, text_indices = _hash_nonblank_lines(batch)
    chunk_starts = _find_chunk_starts(hashes, text_indices, window, min_lines)
    chunk_start_by_line = chunk_starts.repeat(
        run_lengths(chunk_starts, len(text_indices))
    )
    first_line = np.flatnonzero(
        np.searchsorted(text_indices, text_indices, "right")
        - np.arange(len(text_indices))
        >= min_lines
    )
    last_line = first_line + min_lines - 1
    chunk_offsets = pa.array(
        starts[chunk_start_by_line[first_line]],
        mask=chunk_start_by_line[first_line] != chunk_start_by_line[last_line],
    )
    fields = [
        starts[first_line],
        ends[last_line],
        span_hashes(hashes, first_line, last_line + 1).view("i8"),
        chunk_offsets,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "hash", "chunk"]),
        text_indices[first_line],
        len(batch),
    )


def _hash_nonblank_lines(
    batch: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-relative start and end offsets, hash and text index of each non-blank line."""
    texts = TextBuffer.of(batch)
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    is_nonblank = np.maximum.reduceat(texts.data, starts) > ord(" ")
    starts = starts[is_nonblank]
    ends = ends[is_nonblank]
    text_indices = texts.owners(starts)
    text_offsets = texts.offsets[text_indices]
    return (
        starts - text_offsets,
        ends - text_offsets,
        span_hashes(texts.data, starts, ends),
        text_indices,
    )


def _find_chunk_starts(
    hashes: np.ndarray, text_indices: np.ndarray, window: int, min_lines: int
) -> np.ndarray:
    """Return the indices of the lines that start a text or follow a chunk boundary."""
    line_indices = np.arange(len(text_indices))
    text_starts = np.searchsorted(text_indices, text_indices)
    text_ends = np.searchsorted(text_indices, text_indices, "right")

    # Centre the rolling hash window on the candidate boundary before each line.
    window_starts = line_indices - window // 2
    rolling_hashes = span_hashes(
        hashes,
        np.maximum(window_starts, text_starts),
        np.minimum(window_starts + window, text_ends),
    )
    is_boundary = (line_indices - text_starts >= min_lines) & (
        text_ends - line_indices >= min_lines
    )
    for distance in range(1, min_lines):
        is_boundary &= (rolling_hashes < np.roll(rolling_hashes, distance)) & (
            rolling_hashes <= np.roll(rolling_hashes, -distance)
        )
    return np.flatnonzero(is_boundary | (line_indices == text_starts))
