from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    distinct_texts,
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.suffix_array import build_suffix_arrays


@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5))
def test_suffix_arrays_match_naive_suffix_sort(texts):
    symbols, expected = [], []
    for text in texts:
        expected += [
            len(symbols) + start
            for start in sorted(range(len(text) + 1), key=lambda start: text[start:])
        ]
        symbols += [*text, 0]
    assert build_suffix_arrays(np.array(symbols)).tolist() == expected


def brute_force_substring_dedup(rows, length):
    seen, result = set(), {}
    for doc_id, text in distinct_texts(rows).items():
        data, removal_mask = text.encode(), bytearray(len(text.encode()))
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def assert_matches_brute_force(spark, rows, **options):
    actual = collect_records(
        remove_repeated_substrings(documents(spark, rows, "removed", "kept"), **options)
    )
    expected = brute_force_substring_dedup(rows, options.get("length", 50))
    assert len(actual) == len(expected) and preserves_extra_columns(actual)
    assert {
        record["doc_id"]: (record["removed"], record["kept"] or b"")
        for record in actual
    } == expected
    return expected


def test_removes_repeated_substrings_at_exact_byte_offsets(spark):
    passage = generate_text(0, 25)
    letters = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {passage} {generate_text(-doc_id - 500, 9)}",
        )
        for doc_id in range(1, 150)
    ]
    rows += [(200, letters), (201, f"({letters[:49]})"), (202, f"<{letters[:50]}>")]
    rows += [(203, letters[:75]), (204, letters[75:])]
    rows += [
        (210, "z" * 500),
        (211, "z" * 49),
        (212, "yz" * 40 + "z" * 60),
        (213, generate_text(213, 20) * 2),
    ]
    rows += [(9100, generate_text(9002, 60_000)[100_000:200_000]), *edge_case_rows()]
    expected = assert_matches_brute_force(spark, rows)
    assert [expected[doc_id][1] for doc_id in (202, 203, 9100)] == [b"<>", b"", b""]
    assert not any(expected[doc_id][0] for doc_id in (1, 201, 204, 210, 211, 213, 9005))


@pytest.mark.parametrize(("length", "crowd"), [(13, 2), (3, 1000)])
def test_matches_brute_force_on_highly_repetitive_corpus(spark, length, crowd):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aé\0", [8, 1, 1], k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, length=length, crowd=crowd)


def test_empty_corpus_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])
