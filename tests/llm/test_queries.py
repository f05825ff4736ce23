"""Test the built-in queries on generated documents, using reference SQL where possible and held-out labels otherwise."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.llm.corpora import documents, generate_text
from tests.made_up import collect_sorted_rows
from tillhouse.expected import load_expected_sql
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_substrings,
        queries.benchmark_overlap,
        queries.near_duplicate_classes,
    ],
)
def test_query_matches_reference_sql(spark, generated, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{generated}/{name}.parquet')"
            )
        assert_tables_equal(
            query(spark, generated),
            connection.sql(load_expected_sql(query)).to_arrow_table(),
        )


def test_near_duplicate_classes_count_every_link(spark, tmp_path):
    text = generate_text(0, 100)
    texts = [text, text, f"{text} more", f"also {text}", generate_text(1, 100), None]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.near_duplicate_classes(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        (3, 0, 3),
        (4, 4, 0),
        (5, 5, 0),
    ]


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "accuracy"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.96),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.99),
    ],
)
def test_model_meets_accuracy_threshold_on_held_out_documents(
    spark, generated, query, table, truth, prediction, accuracy
):
    scored_pdf = (
        query(spark, generated)
        .join(read_table(spark, generated, table), "doc_id", "left")
        .toPandas()
    )
    assert len(scored_pdf) == read_table(spark, generated, "documents").count()
    assert scored_pdf.score.between(0, 1).all()
    eval_pdf = scored_pdf[scored_pdf.held_out & scored_pdf[truth].notna()]
    assert (
        (eval_pdf[truth] == eval_pdf[prediction]).mean()
        >= accuracy
        > eval_pdf[truth].value_counts(normalize=True).max()
    )


def test_training_labels_exclude_held_out_fold(spark, generated):
    folds = queries.read_training_labels(spark, generated, "toxic").select(
        F.crc32(F.col("doc_id").cast("string")) % 5
    )
    assert {fold for (fold,) in folds.collect()} == {1, 2, 3, 4}
