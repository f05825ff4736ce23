from __future__ import annotations

import re

import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import create_df, collect_sorted_rows
from tillhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

QUESTION_WORDS = [f"q{i}" for i in range(20)]
BENCHMARK_ITEMS = [
    *[(10, " ".join(QUESTION_WORDS))] * 2,
    (9, " ".join(QUESTION_WORDS[5:]) + " more"),
    (11, "Short, item!"),
    (11, "ÉTÉ"),
    (None, "nameless item"),
    (12, None),
    (13, " ?! "),
]
ROWS = [
    (1, "-".join(QUESTION_WORDS).upper()),
    (2, " ".join(QUESTION_WORDS[:12])),
    (3, " ".join(QUESTION_WORDS[12:])),
    (4, f"{generate_text(4, 247)} {' '.join(QUESTION_WORDS[:13])}"),
    (5, f"{generate_text(5, 248)} {' '.join(QUESTION_WORDS[:13])}"),
    (6, "é short item short item, été ÉtÉ ÉTÉ nameless_item"),
    (7, "short"),
    (8, "item"),
    *edge_case_rows(),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", *items)


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item, width = split_words(item), min(len(split_words(item)), 13)
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 70])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    docs = documents(spark, ROWS, "n_words", "hit_spans", "item_ids", "digest")
    records = collect_records(
        find_contamination(docs, benchmark(spark), broadcast_bytes=broadcast_bytes)
    )
    assert len(records) == len(ROWS) and preserves_extra_columns(records)
    for row in records:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            row["contaminated"],
        ) == brute_force_contamination(row["text"])
    assert {row["doc_id"] for row in records if row["contaminated"]} == {1, 4, 6}


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(spark, ROWS, "contaminated", "hit_spans")
    filtered_df = drop_contaminated(docs, benchmark(spark))
    stripped_df = remove_contaminated_spans(docs, benchmark(spark))
    assert filtered_df.columns == stripped_df.columns == docs.columns
    assert filtered_df.exceptAll(docs).isEmpty() and collect_sorted_rows(
        docs.exceptAll(filtered_df).select("doc_id")
    ) == [(1,), (4,), (6,)]
    changed = collect_sorted_rows(stripped_df.exceptAll(docs).select("doc_id", "text"))
    assert changed == [
        (1, ""),
        (4, f"{generate_text(4, 247)} "),
        (5, f"{generate_text(5, 248)} "),
        (6, "é , été "),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []


def test_does_not_shuffle_documents(spark):
    result_df = find_contamination(
        create_df(spark, "doc_id bigint, text string", (1, "a")), benchmark(spark)
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
