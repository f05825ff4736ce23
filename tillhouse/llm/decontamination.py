"""Benchmark decontamination: detect benchmark items in training text and remove the matching spans or documents.

Texts are tokenized into words (runs of ASCII letters, digits and non-ASCII characters), with A-Z lowercased. Each item
yields word n-grams of length ``window``; a shorter item is a single n-gram. The n-gram hashes are broadcast and looked
up at every position of every document, and each hash match is verified word by word. Matching shuffles no text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TextBuffer,
    WordSpans,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    span_hashes,
)
from tillhouse.llm.corpus import byte_length, map_texts, materialize_and_clean_shuffles
from tillhouse.llm.spans import (
    SPANS_SCHEMA,
    covered,
    span_lists,
    merge_intervals,
    merge_spans,
    remove_spans,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import add_preceding_aggregates
from tillhouse.sources.scratch import scratch_scope

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_HITS_SCHEMA = f"n_words bigint, hit_words {SPANS_SCHEMA}, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
_SLICE_BYTES = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Match each row's full ``text`` against the benchmark, adding or replacing these columns:

    * ``n_words`` and ``n_hit``: the total word count and the count within matching n-grams. Null text has no words.
    * ``hit_spans``: the byte ranges of the matched words.
    * ``item_ids``: the distinct IDs of the matched items, as sorted strings. An item with a null ID is omitted,
      but its matches still count. An item with no words matches nothing.
    * ``contaminated``: true if there is a match and at least ``percent`` percent of the words are matched.

    Rows are evaluated independently, so duplicate rows and null IDs are preserved, and empty input returns no rows.
    Benchmark items are deduplicated, and an empty benchmark matches nothing.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each broadcast covers at most ``broadcast_bytes`` of it
    plus one item. A larger benchmark is partitioned, giving the same result with one document scan per partition.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    items = items.withColumn("size", byte_length() + byte_length("item_id"))
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    # Stage the result struct under an output column name until it is expanded into separate columns.
    if total_bytes <= broadcast_bytes:
        scanned = docs.withColumn("hit_spans", _find_hits(items, window))
    else:
        hits_by_digest = _find_hits_partitioned(
            docs, items, window, broadcast_bytes, total_bytes // broadcast_bytes + 1
        )
        scanned = docs.drop("hit_spans").withColumn("item_ids", _text_digest())
        scanned = lookup_join(
            scanned, hits_by_digest.toDF("item_ids", "hit_spans"), "item_ids"
        )

    hits = F.col("hit_spans")
    hit_count = covered(hits["hit_words"])
    return scanned.withColumns(
        {
            "n_words": hits["n_words"],
            "n_hit": hit_count,
            "item_ids": F.array_sort(
                F.array_distinct(F.array_compact(hits["item_ids"]))
            ),
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= percent * hits["n_words"]),
            "hit_spans": hits["hit_spans"],
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter("NOT contaminated").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every span matched by ``find_contamination`` from ``text``, keeping all rows."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    cleaned_text = remove_spans(F.col("text"), "hit_spans").cast("string")
    return annotated.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _find_hits(items: DataFrame, window: int) -> Column:
    """Broadcast an index of ``items`` and return each text's matches. The caller must bound the size of ``items``."""
    index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), window)
    )
    return map_texts(
        lambda texts: _scan_batch(texts, **index.value),
        _HITS_SCHEMA,
        slice_bytes=_SLICE_BYTES,
    )


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _find_hits_partitioned(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    partition_bytes: int,
    num_partitions: int,
) -> DataFrame:
    """Return the digest of each distinct text with its matches, merged across all benchmark partitions."""
    with scratch_scope(docs.sparkSession):
        items = materialize_and_clean_shuffles(
            add_preceding_aggregates(
                items, ["item_id", "text"], {"before": F.col("size")}
            ),
            "items",
        )
        partition_results = []
        for partition_id in range(num_partitions):
            hits = _find_hits(
                items.filter(
                    F.floor(F.col("before") / partition_bytes) == partition_id
                ),
                window,
            )
            hits_by_digest = docs.select(
                _text_digest().alias("digest"), hits.alias("hits")
            ).distinct()
            partition_results.append(
                materialize_and_clean_shuffles(
                    hits_by_digest.select("digest", "hits.*"), "hits"
                )
            )
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_words", "hit_spans", "item_ids")
        ]
        merged = (
            union_by_name(partition_results)
            .groupBy("digest", "n_words")
            .agg(*agg_exprs)
        )
        merged = merged.withColumns(
            {name: merge_spans(name) for name in ("hit_words", "hit_spans")}
        )
        return materialize_and_clean_shuffles(
            merged.select("digest", F.struct(merged.columns[1:]).alias("hits")),
            "hits",
            lasting=True,
        )


def _words(texts: pa.Array) -> WordSpans:
    return TextBuffer.of(pc.ascii_lower(texts)).words(_SEPARATORS)


def _build_index(items: pa.Table, window: int) -> dict:
    """Dictionary-encode the items' words and build one table of distinct n-grams per length, sorted by hash."""
    words = _words(items["text"].combine_chunks())
    encoded = words.spellings().dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.uint32)
    lengths = np.minimum(words.per_text, window)
    tables = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        starts = concat_ranges(
            words.offsets[:-1],
            np.where(lengths == length, words.per_text - length + 1, 0),
        )
        hashes = span_hashes(word_ids, starts, starts + length)
        ngrams = (
            sliding_window_view(word_ids, length)[starts].view(f"S{4 * length}").ravel()
        )
        order = np.lexsort((ngrams, hashes))
        group_starts = run_starts(ngrams[order])
        tables[length] = {
            "hashes": hashes[order[group_starts]],
            "starts": starts[order[group_starts]],
            "holders": words.owners[starts[order]],
            "first_holder": group_starts,
            "holder_count": run_lengths(group_starts, len(order)),
        }
    item_ids = items["item_id"].combine_chunks()
    return {
        "vocabulary": encoded.dictionary,
        "item_words": word_ids,
        "item_ids": item_ids,
        "tables": tables,
    }


def _scan_batch(
    batch: pa.Array,
    vocabulary: pa.Array,
    item_words: np.ndarray,
    item_ids: pa.Array,
    tables: dict,
) -> pa.Array:
    words = _words(batch)
    starts, ends, text_item_pairs = ([np.empty(0, np.int64)] for _ in range(3))
    for length, positions, ngram_indices in _find_window_matches(
        words, vocabulary, item_words, tables
    ):
        starts.append(positions)
        ends.append(positions + length)
        table = tables[length]
        text_indices, ngram_indices = np.divmod(
            np.unique(words.owners[positions] << 32 | ngram_indices), 1 << 32
        )
        counts = table["holder_count"][ngram_indices]
        text_item_pairs.append(
            text_indices.repeat(counts) << 32
            | table["holders"][
                concat_ranges(table["first_holder"][ngram_indices], counts)
            ]
        )

    starts, ends = np.concatenate(starts), np.concatenate(ends)
    text_prefixes = words.owners[starts] << 32
    starts, ends = (
        bounds & 0xFFFFFFFF
        for bounds in merge_intervals(starts + text_prefixes, ends + text_prefixes)
    )
    span_text_indices = words.owners[starts]
    first_word = words.offsets[span_text_indices]
    first_byte = words.texts.offsets[span_text_indices]
    byte_starts = words.starts[starts] - first_byte
    byte_ends = words.ends[ends - 1] - first_byte
    pair_text_indices, item_indices = np.divmod(
        np.unique(np.concatenate(text_item_pairs)), 1 << 32
    )
    fields = {
        "n_words": words.per_text,
        "hit_words": span_lists(
            starts - first_word, ends - first_word, span_text_indices, len(batch)
        ),
        "hit_spans": span_lists(byte_starts, byte_ends, span_text_indices, len(batch)),
        "item_ids": to_list_array(
            item_ids.take(item_indices), pair_text_indices, len(batch)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _find_window_matches(
    words: WordSpans, vocabulary: pa.Array, item_words: np.ndarray, tables: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length with the starting word positions and table row indices of its matches."""
    word_ids = (
        pc.index_in(words.spellings(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.uint32)
    )
    oov_cumsum = lengths_to_offsets(word_ids == len(vocabulary))
    for length, table in tables.items():
        positions = np.flatnonzero(oov_cumsum[length:] == oov_cumsum[:-length])
        positions = positions[
            words.owners[positions] == words.owners[positions + length - 1]
        ]
        hashes = span_hashes(word_ids, positions, positions + length)
        lower_bounds = np.searchsorted(table["hashes"], hashes)
        counts = np.searchsorted(table["hashes"], hashes, "right") - lower_bounds
        positions = positions.repeat(counts)
        ngram_indices = concat_ranges(lower_bounds, counts)
        offsets = np.arange(length)
        is_match = (
            word_ids[positions[:, None] + offsets]
            == item_words[table["starts"][ngram_indices, None] + offsets]
        ).all(axis=1)
        yield length, positions[is_match], ngram_indices[is_match]
