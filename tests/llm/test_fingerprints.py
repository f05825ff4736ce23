from __future__ import annotations

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, generate_text, collect_records
from tests.made_up import create_df
from tillhouse.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    find_phrase_boundaries,
)


def extract_phrases(data):
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def compare(spark, pairs, bins=128):
    pairs_df = create_df(spark, "one string, other string", *pairs)
    fingerprints_df = pairs_df.select(
        fingerprint("one", bins), fingerprint("other", bins)
    )
    return [
        value
        for (value,) in fingerprints_df.toDF("one", "other")
        .select(estimate_similarity(F.col("one"), F.col("other")))
        .collect()
    ]


@given(st.text("abé", max_size=200))
def test_each_phrase_is_shortest_unseen_prefix(text):
    data = text.encode()
    assert sorted(
        data[start:end] for start, end in pairwise(find_phrase_boundaries(data))
    ) == sorted(extract_phrases(data))


def test_estimate_approximates_jaccard_similarity_of_phrase_sets(spark):
    text = generate_text(1, 3000)
    unrelated_text = generate_text(2, 3000, syllables="xyzw")
    pairs = [
        (text, text[:split] + unrelated_text[split:])
        for split in range(0, len(text), 2000)
    ] + [("abc", "abd")]
    for (left, right), estimate in zip(pairs, compare(spark, pairs, bins=1024)):
        left = extract_phrases(left.encode())
        right = extract_phrases(right.encode())
        assert abs(estimate - len(left & right) / len(left | right)) < 0.06


def test_empty_texts_match_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(3, 60_000)
    *base_scores, extended_score = compare(
        spark,
        [
            (None, ""),
            ("", "a"),
            (long_text, long_text),
            (long_text, long_text + long_text.upper()),
        ],
    )
    assert base_scores == [1, 0, 1] and 0.3 < extended_score < 0.7


def test_fingerprint_depends_only_on_text(spark):
    rows = edge_case_rows() + [
        (doc_id, text) for doc_id, (_, text) in enumerate(reversed(edge_case_rows()))
    ]
    records = collect_records(
        documents(spark, rows).select("text", fingerprint("text").alias("print"))
    )
    pairs = {(row["text"] or "", row["print"]) for row in records}
    assert len(records) == len(rows) and len(pairs) == len(dict(pairs)) == len(
        {value for _, value in pairs}
    )
    assert dict(pairs)[""] == bytes(256)
    assert documents(spark, []).select(fingerprint("text")).collect() == []
