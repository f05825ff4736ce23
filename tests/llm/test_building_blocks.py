from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.made_up import create_df, collect_sorted_rows
from tillhouse.llm.arrays import TextBuffer, span_hashes
from tillhouse.llm.corpus import WHITE_SPACE, bounded_sample
from tillhouse.llm.repeats import _pack_buckets
from tillhouse.llm.spans import merge_intervals


@given(st.lists(st.none() | st.text(" \n\taé\U0001f600", max_size=8), min_size=1))
def test_words_do_not_cross_text_boundaries(texts):
    words = TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:]).words(
        WHITE_SPACE
    )
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in (text or "").encode().split()
    ]
    assert list(zip(words.owners, words.spellings().to_pylist())) == expected


@given(st.lists(st.integers(0, 2), min_size=1, max_size=25))
def test_span_hashes_match_iff_contents_match(symbols):
    starts, ends = np.triu_indices(len(symbols) + 1)
    hashes = span_hashes(np.array(symbols, np.uint8), starts, ends)
    contents = [tuple(symbols[start:end]) for start, end in zip(starts, ends)]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


def test_merges_adjacent_and_nested_intervals():
    starts, ends = merge_intervals(np.array([8, 0, 1, 5]), np.array([9, 5, 2, 7]))
    assert list(zip(starts, ends)) == [(0, 7), (8, 9)]


def test_hot_key_is_distributed_across_buckets():
    packed = _pack_buckets(
        {"doc_id": np.arange(10_000), "key": np.zeros(10_000, np.uint64)}, 10
    )
    assert max(len(flags) for flags in packed["known"].to_pylist()) < 1200


def test_sample_respects_row_and_byte_limits_and_ignores_row_order(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20)) for doc_id in range(200)
    ] + edge_case_rows()
    by_count = collect_sorted_rows(bounded_sample(documents(spark, rows), 50, 10**9))
    assert len(by_count) == 50 and by_count == collect_sorted_rows(
        bounded_sample(documents(spark, rows[::-1]), 50, 10**9)
    )
    by_size = collect_sorted_rows(bounded_sample(documents(spark, rows), 1000, 2000))
    assert 1800 < sum(len((text or "").encode()) for _, text in by_size) <= 2000


def test_labelled_sample_keeps_one_row_per_document_with_max_label(spark):
    labels = create_df(
        spark,
        "doc_id bigint, label int",
        (9005, 0),
        (9005, 1),
        (9001, None),
        (None, 1),
        (7, 1),
        (9006, 0),
    )
    sample = bounded_sample(documents(spark, edge_case_rows()), 10, 10**6, labels)
    assert Counter(collect_sorted_rows(sample.select("doc_id", "label"))) == {
        (9005, 1): 1,
        (9006, 0): 1,
    }
