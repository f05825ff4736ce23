from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    distinct_texts,
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tillhouse.llm.line_dedup import (
    line_chunks,
    remove_repeated_chunks,
    strip_repeated_chunks,
)

REPEATED_BLOCK = generate_text(0, 8 * 40)


def collect_chunks(spark, texts, **options):
    chunks_df = documents(spark, texts.items()).select(
        "doc_id", line_chunks("text", **options).alias("chunks")
    )
    return {row["doc_id"]: row["chunks"] for row in collect_records(chunks_df)}


def collect_deduplicated_texts(spark, texts, **options):
    deduped_df = remove_repeated_chunks(documents(spark, texts.items()), **options)
    return {row["doc_id"]: row["text"] for row in collect_records(deduped_df)}


def brute_force_line_dedup(texts, min_lines=2):
    first_occurrence_ends, deduped_texts = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if max(line, default=" ") > " "
        ]
        for first, last in zip(non_blank_indices, non_blank_indices[min_lines - 1 :]):
            if first_occurrence_ends.setdefault(
                tuple(lines[first : last + 1]), (doc_id, last)
            ) < (doc_id, first):
                removed_indices.update(range(first, last + 1))
        deduped_texts[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return deduped_texts


def test_chunks_cover_text_and_are_shift_resistant(spark):
    texts = {
        1: REPEATED_BLOCK,
        2: f"one more line\n{REPEATED_BLOCK}",
        3: "single line",
        4: "two\n\n \nlines",
        5: None,
    }
    chunks = collect_chunks(spark, texts, min_lines=3)
    original, shifted = (
        [
            texts[doc_id].encode()[chunk["start"] : chunk["end"]]
            for chunk in chunks[doc_id]
        ]
        for doc_id in (1, 2)
    )
    assert b"\n".join(original) == REPEATED_BLOCK.encode()
    assert len(original) >= 5 and min(chunk.count(b"\n") for chunk in original) >= 2
    assert set(original[2:]) <= set(shifted)
    assert chunks[3] == chunks[4] == chunks[5] == []


def test_removes_only_later_occurrences_of_chunks(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 8 * (doc_id % 5) + 3)}\n{REPEATED_BLOCK}\n{generate_text(doc_id + 500, 9)}",
        )
        for doc_id in range(1, 30)
    ]
    rows += [
        (40, "a\nb"),
        (41, "a\nb"),
        (42, "a\nB"),
        (43, "a"),
        (44, "a"),
        (45, f"{generate_text(45, 400)}\n" * 2),
    ]
    rows += edge_case_rows()
    texts = distinct_texts(rows)
    expected = brute_force_line_dedup(texts)

    records = collect_records(remove_repeated_chunks(documents(spark, rows, "removed")))
    assert len(records) == len(expected) and preserves_extra_columns(records)
    assert {row["doc_id"]: row["text"] for row in records} == expected | {
        -(2**63): None
    }
    assert [expected[doc_id] for doc_id in (1, 41, 42, 44)] == [
        texts[1],
        "",
        "a\nB",
        "a",
    ]
    assert all(
        len(expected[doc_id]) < len(texts[doc_id]) - 0.7 * len(REPEATED_BLOCK)
        for doc_id in [*range(2, 30), 45]
    )


def test_fully_removes_short_duplicate_blocks_regardless_of_context(spark):
    texts, expected = {}, {}
    for n_lines in range(2, 7):
        for doc_id in range(100 * n_lines, 100 * n_lines + 16):
            prefix = generate_text(doc_id, 8 * (doc_id % 4)).splitlines()
            suffix = generate_text(doc_id + 1000, 8 * (doc_id // 4 % 4)).splitlines()
            texts[doc_id] = "\n".join(
                [*prefix, generate_text(n_lines, 8 * n_lines), *suffix]
            )
            expected[doc_id] = (
                "\n".join(prefix + suffix) if doc_id % 100 else texts[doc_id]
            )
    assert collect_deduplicated_texts(spark, texts) == expected


@pytest.mark.parametrize(("window", "min_lines"), [(2, 2), (1, 3)])
def test_overlapping_duplicates_match_brute_force(spark, window, min_lines):
    rng = random.Random(0)
    texts = {
        doc_id: "\n".join(rng.choices([*"abcdefghé", "", " "], k=rng.randint(0, 14)))
        for doc_id in range(200)
    }
    texts |= {200: "x\nx\nx", 201: "\n".join("y" * 50), 202: "x\nx\nx"}
    actual = collect_deduplicated_texts(
        spark, texts, window=window, min_lines=min_lines
    )
    assert actual == brute_force_line_dedup(texts, min_lines)
    assert [actual[doc_id] for doc_id in (200, 201, 202)] == [
        texts[200],
        "\n".join("y" * min_lines),
        "",
    ]


def test_hash_collision_does_not_remove_text(spark):
    # A Thue-Morse string and its complement have the same polynomial hash.
    colliding_texts = [
        "".join(letters[i.bit_count() % 2] for i in range(4096)) + "\nend"
        for letters in ("ab", "ba")
    ]
    chunks = collect_chunks(spark, dict(enumerate(colliding_texts)))
    assert chunks[0] == chunks[1]
    assert (
        sorted(
            row["text"]
            for row in collect_records(
                remove_repeated_chunks(documents(spark, enumerate(colliding_texts)))
            )
        )
        == colliding_texts
    )


def test_strip_drops_only_documents_emptied_by_dedup(spark):
    docs = documents(
        spark,
        [(1, REPEATED_BLOCK), (2, f"{REPEATED_BLOCK}\n\n"), (3, ""), (4, None)],
        "removed",
    )
    docs = docs.select(F.lit(0).alias("first"), "*")
    stripped_df = strip_repeated_chunks(docs)
    assert stripped_df.columns == docs.columns
    assert collect_records(stripped_df.orderBy("doc_id")) == collect_records(
        docs.filter("doc_id != 2").orderBy("doc_id")
    )


def test_empty_corpus_produces_no_rows(spark):
    assert (
        strip_repeated_chunks(documents(spark, []).select("doc_id", "text")).collect()
        == []
    )
