"""Exact byte-level substring deduplication: use suffix arrays to remove passages found in an earlier document.

A single suffix array over the corpus can't be built in parallel, so the corpus is partitioned into many small texts
such that identical *windows* (substrings of the minimum length) always land in the same one:

1. A window's *core* is its minimizer: the half-length substring with the smallest hash. Consecutive windows usually
   share a core, and together they form a *snippet*.
2. Snippets whose core appears in no other document contain no duplicates and are filtered out.
3. Snippets that share a core are concatenated into one text, with the core encoded as a single symbol. Identical
   windows are adjacent in its suffix array, which gives the earliest document containing each window.
4. A core with too many snippets for one text (a hot key) is split. Identical snippets are deduplicated, keeping the
   first, and the remaining ones are split into bands of windows that share a longer core. This repeats until the
   core is a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    slice_by_size,
    span_hashes,
)
from tillhouse.llm.corpus import (
    bucket_count,
    group_by_bucket,
    byte_length,
    deduplicate_by_doc_id,
    materialize_and_clean_shuffles,
    settled_briefly,
)
from tillhouse.llm.repeats import flag_duplicates, repeated_keys
from tillhouse.llm.spans import (
    byte_substring,
    spans_by_document,
    with_spans,
    remove_spans,
)
from tillhouse.llm.suffix_array import build_suffix_arrays
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import scratch_scope

_NUM_BANDS = 5
_CORE_SYMBOL = 257
_SNIPPETS_PER_BUCKET = 100_000
_SYMBOLS_PER_SORT = 1 << 19

# ``place`` bit-packs a snippet's start offset, window count and ``lead`` (the number of bytes before its core).
_FIELD_BITS = 12
_FIELD_MASK = (1 << _FIELD_BITS) - 1


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, crowd: int = 48
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also appears in a document with a smaller ``doc_id``.

    Matches are found in the original input, not in the text left after removal, and never span two documents.
    Repeats within a single document are preserved, as are null, empty and short texts. ``crowd`` is the hot key
    threshold, the maximum number of snippets per suffix array; it doesn't affect the result.

    Returns one row per non-null ``doc_id`` (the one with the greatest text) with all its columns, adding or replacing
    ``removed`` (the removed spans) and ``kept`` (the remaining bytes). A span boundary can split a multi-byte
    character, so use ``make_valid_utf8`` to convert the bytes back to text. Texts are searched in full regardless of
    length. Empty input returns no rows.
    """
    if not 2 <= length <= 2 * _FIELD_MASK:
        raise ValueError(f"length must be from 2 to {2 * _FIELD_MASK} bytes")
    docs = deduplicate_by_doc_id(docs)
    with scratch_scope(docs.sparkSession):
        repeats = union_by_name(
            _find_repeats(
                _find_shared_snippets(docs.select("doc_id", "text"), length, crowd),
                length,
                crowd,
            )
        )
        spans = materialize_and_clean_shuffles(
            spans_by_document(repeats), "repeats", lasting=True
        )
    return with_spans(docs, spans, "removed").withColumn(
        "kept", remove_spans(F.col("text"), "removed")
    )


def _find_shared_snippets(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return the snippets whose core appears in multiple documents, with the core's hash as ``key``."""
    estimated_rows = 4 * (docs.agg(F.sum(byte_length())).first()[0] or 0) // length
    with settled_briefly(
        repeated_keys(
            docs, partial(_find_cores, length=length), estimated_rows, ["place"]
        )
    ) as cores:
        candidates = (
            _filter_shared_and_flag_hot_keys(cores, crowd)
            .repartition("doc_id")
            .groupBy("doc_id")
        )
        candidates = candidates.agg(
            F.sort_array(F.collect_list(F.struct("place", "crowded"))).alias("wanted")
        )
        candidates = materialize_and_clean_shuffles(candidates, "wanted")

    start = F.shiftright("place", 2 * _FIELD_BITS)
    num_windows = F.shiftright("place", _FIELD_BITS).bitwiseAND(_FIELD_MASK)
    joined = docs.join(candidates.hint("shuffle_hash"), "doc_id").withColumn(
        "text", F.col("text").cast("binary")
    )
    snippets = joined.select("doc_id", "text", F.inline("wanted")).select(
        "doc_id",
        start.alias("start"),
        F.col("place").bitwiseAND(_FIELD_MASK).alias("lead"),
        byte_substring(F.col("text"), start, num_windows + length - 1).alias("bytes"),
        "crowded",
    )
    return _with_core_key(
        materialize_and_clean_shuffles(snippets, "snippets"), length, length // 2
    )


def _find_cores(
    batch: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, core hash and packed ``place`` of every snippet in the batch."""
    texts = TextBuffer.of(batch)
    num_candidates = length // 2
    core_length = length - num_candidates + 1
    hashes = span_hashes(texts.data, slice(0, -core_length), slice(core_length, None))
    # Pack the position into the low 32 bits so that the minimum carries its position and ties go to the leftmost.
    minimizers = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    windows = concat_ranges(
        texts.offsets[:-1], np.maximum(np.diff(texts.offsets) - length, 0)
    )
    core_starts = minimizers[windows].view(np.int64) & 0xFFFFFFFF
    run_offsets = run_starts(core_starts)
    starts = windows[run_offsets]
    core_starts = core_starts[run_offsets]
    text_indices = texts.owners(starts)
    extents = (starts - texts.offsets[text_indices]) << _FIELD_BITS | run_lengths(
        run_offsets, len(windows)
    )
    return (
        text_indices,
        hashes[core_starts],
        extents << _FIELD_BITS | (core_starts - starts),
    )


def _with_core_key(snippets: DataFrame, length: int, band_width: int) -> DataFrame:
    """Add the length and hash of the core shared by a band of ``band_width`` consecutive windows."""
    core_length = F.lit(length - band_width + 1)
    key = F.xxhash64(byte_substring(F.col("bytes"), F.col("lead"), core_length))
    return snippets.withColumns({"core_length": core_length, "key": key})


def _filter_shared_and_flag_hot_keys(snippets: DataFrame, crowd: int) -> DataFrame:
    """Keep rows whose ``key`` appears in multiple documents, and flag keys with over ``crowd`` rows as ``crowded``."""
    key_flags = snippets.groupBy("key").agg(
        (F.count("*") > crowd).alias("crowded"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    return lookup_join(snippets, key_flags.filter("shared").drop("shared"), "key")


def _find_repeats(snippets: DataFrame, length: int, crowd: int) -> Iterator[DataFrame]:
    """Yield DataFrames of (``doc_id``, ``start``, ``end``) spans that together cover the bytes to remove."""
    sortable_dfs, band_width = [], length // 2
    while True:
        sortable_dfs.append(snippets.filter("NOT crowded"))
        hot_df = materialize_and_clean_shuffles(
            flag_duplicates(snippets.filter("crowded").drop("key"), F.col("doc_id")),
            "crowded",
        )
        yield hot_df.filter("is_copy").select(
            "doc_id", "start", (F.col("start") + F.length("bytes")).alias("end")
        )
        if band_width == 1 or hot_df.isEmpty():
            break
        band_width = -(-band_width // _NUM_BANDS)
        bands = _with_core_key(
            _split_into_bands(hot_df.filter("NOT is_copy"), length, band_width),
            length,
            band_width,
        )
        snippets = materialize_and_clean_shuffles(
            _filter_shared_and_flag_hot_keys(bands, crowd), "bands"
        )

    snippets = union_by_name(sortable_dfs)
    num_buckets = bucket_count(
        snippets.sparkSession, snippets.count(), _SNIPPETS_PER_BUCKET
    )
    grouped = group_by_bucket(
        snippets.withColumn("bucket", F.pmod("key", F.lit(num_buckets))).drop(
            "key", "crowded"
        ),
        num_buckets,
    )
    yield grouped.applyInArrow(
        lambda bucket: _find_duplicate_spans(bucket, length),
        "doc_id bigint, start bigint, end bigint",
    )


def _split_into_bands(snippets: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split snippets by each window's offset from the core, so that identical windows land in matching bands."""
    lead = F.col("lead")
    num_windows = F.length("bytes") - length + 1
    bands = F.explode(
        F.sequence(
            F.floor((lead - num_windows + 1) / band_width), F.floor(lead / band_width)
        )
    )
    core_start = lead - F.col("band") * band_width
    first_window = F.greatest(core_start - band_width + 1, F.lit(0))
    last_window = F.least(core_start, num_windows - 1)
    return snippets.withColumn("band", bands).select(
        "doc_id",
        (F.col("start") + first_window).alias("start"),
        (core_start - first_window).alias("lead"),
        byte_substring(
            F.col("bytes"), first_window, last_window - first_window + length
        ).alias("bytes"),
    )


def _find_duplicate_spans(snippets: pa.Table, length: int) -> pa.Table:
    """Return the span of each snippet's windows that appear in an earlier document. These windows always overlap."""
    doc_ids = snippets["doc_id"].to_numpy().astype(np.int64)
    starts = snippets["start"].to_numpy()
    encoded = snippets["bytes"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_rows, min_doc_ids = np.empty((2, len(encoded.dictionary)), np.int64)
    distinct_rows[codes], min_doc_ids[codes] = np.arange(len(codes)), doc_ids
    np.minimum.at(min_doc_ids, codes, doc_ids)
    distinct = (
        snippets.take(distinct_rows)
        .append_column("holder", [min_doc_ids])
        .combine_chunks()
        .to_batches()[0]
    )

    window_counts = pc.binary_length(distinct["bytes"]).to_numpy() - length + 1
    window_offsets = lengths_to_offsets(window_counts)
    earliest_doc_ids = np.empty(window_offsets[-1], np.int64)
    for indices, core_ids in _iter_sort_batches(distinct):
        batch_doc_ids = _find_earliest_documents(
            distinct.take(indices), core_ids, length
        )
        earliest_doc_ids[
            concat_ranges(window_offsets[indices], window_counts[indices])
        ] = batch_doc_ids

    rows = np.arange(len(codes)).repeat(window_counts[codes])
    is_duplicate = (
        earliest_doc_ids[concat_ranges(window_offsets[codes], window_counts[codes])]
        < doc_ids[rows]
    )
    rows = rows[is_duplicate]
    positions = concat_ranges(starts, window_counts[codes])[is_duplicate]
    first_idx = run_starts(rows)
    last_idx = first_idx + run_lengths(first_idx, len(rows)) - 1
    return pa.table(
        {
            "doc_id": doc_ids[rows[first_idx]],
            "start": positions[first_idx],
            "end": positions[last_idx] + length,
        }
    )


def _locate_cores(
    snippets: pa.RecordBatch,
) -> tuple[TextBuffer, np.ndarray, np.ndarray]:
    texts = TextBuffer.of(snippets["bytes"])
    return (
        texts,
        texts.offsets[:-1] + snippets["lead"].to_numpy(),
        snippets["core_length"].to_numpy(),
    )


def _iter_sort_batches(
    snippets: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield snippet indices and their core ids, batching texts of similar length for vectorized suffix sorting."""
    texts, starts, lengths = _locate_cores(snippets)
    core_ids = (
        to_binary_array(texts.data[concat_ranges(starts, lengths)], lengths)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_sizes = np.bincount(core_ids, np.diff(texts.offsets) - lengths).astype(
        np.int64
    )
    cores_by_size = np.argsort(text_sizes, kind="stable")
    order = np.lexsort((core_ids, text_sizes[core_ids]))
    offsets = lengths_to_offsets(np.bincount(core_ids)[cores_by_size])
    for chunk in slice_by_size(text_sizes[cores_by_size], _SYMBOLS_PER_SORT):
        indices = order[offsets[chunk.start] : offsets[chunk.stop]]
        yield indices, core_ids[indices]


def _find_earliest_documents(
    snippets: pa.RecordBatch, core_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the smallest document id (``holder``) containing each window. Snippets must be grouped by core."""
    texts, core_starts, core_lengths = _locate_cores(snippets)
    symbols = texts.data.astype(np.int16) + 1
    symbols[core_starts], symbols[texts.offsets[run_starts(core_ids)] - 1] = (
        _CORE_SYMBOL,
        0,
    )
    positions = np.delete(
        np.arange(len(symbols)), concat_ranges(core_starts + 1, core_lengths - 1)
    )

    window_counts = np.diff(texts.offsets) - length
    doc_ids = snippets["holder"].to_numpy()
    window_by_position = np.full(len(symbols), -1)
    window_by_position[concat_ranges(texts.offsets[:-1], window_counts)] = np.arange(
        window_counts.sum()
    )
    suffixes = positions[build_suffix_arrays(symbols[positions])]
    suffixes = suffixes[window_by_position[suffixes] >= 0]
    windows = window_by_position[suffixes]

    run_offsets = run_starts(
        sliding_window_view(texts.data, length)[suffixes].view(f"S{length}").ravel()
    )
    earliest_doc_ids = np.empty(len(windows), np.int64)
    min_doc_ids = np.minimum.reduceat(
        doc_ids.repeat(window_counts)[windows], run_offsets
    )
    earliest_doc_ids[windows] = min_doc_ids.repeat(
        run_lengths(run_offsets, len(windows))
    )
    return earliest_doc_ids
