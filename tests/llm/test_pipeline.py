"""End-to-end pipeline tests. All documents are synthetic, including the toxic ones."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import (
    distinct_texts,
    documents,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import create_df
from tillhouse.llm.corpus import read_table
from tillhouse.sources.scratch import materialize

QUESTION = generate_text(700, 20, 20)
BLOCK = generate_text(701, 320)
ONE_LINE = generate_text(702, 200, 200)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 40)} you idiot, pathetic scum")
    for doc_id in range(100, 112)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    *[(doc_id, f"{generate_text(doc_id, 200)}\n{BLOCK}") for doc_id in (201, 202)],
    (203, ONE_LINE),
    (204, f"{ONE_LINE} more"),
    (205, f"{generate_text(205, 60)} {QUESTION}"),
]


def write_tables(spark, data_dir, rows, labels=()):
    docs = documents(
        spark, rows, "toxicity", "removed", "component_id", "contaminated", "offset"
    )
    docs.selectExpr("*", "CAST(length(text) AS bigint) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, toxic int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", (1, QUESTION)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_data(spark, tmp_path):
    rows = CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + edge_case_rows()
    source_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id >= 100)) for doc_id in range(60, 108)],
    )
    docs, dropped_ids = read_table(spark, source_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_records, docs = collect_records(docs), materialize(
            stage(spark, docs, source_dir)
        )
        dropped_ids[name] = {row["doc_id"] for row in input_records} - {
            row["doc_id"] for row in collect_records(docs)
        }
        assert list(input_records[0]) == read_table(
            spark, source_dir, "documents"
        ).columns and preserves_extra_columns(input_records)
    assert dropped_ids == {
        "toxicity": set(dict(TOXIC_DOCS)),
        "line_dedup": {200, None},
        "jaccard_join": {204},
        "decontamination": {205},
        "packing": set(),
    }
    original_texts = distinct_texts(rows)
    assert [
        row["doc_id"]
        for row in input_records
        if (row["text"] or "") != original_texts[row["doc_id"]]
    ] == [202]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in input_records
        if row["text"] is not None
    )


def test_empty_corpus_produces_no_sequences_and_cleans_up_scratch(
    spark, own_scratch, tmp_path
):
    corpus_pipeline.write_sequences(
        spark, write_tables(spark, tmp_path, []), str(tmp_path / "sequences")
    )
    sequences = spark.read.parquet(str(tmp_path / "sequences"))
    assert (
        "ids" in sequences.columns
        and sequences.isEmpty()
        and list(own_scratch.iterdir()) == []
    )
