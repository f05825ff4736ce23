"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py SOURCE TARGET``.

Each stage consumes the full output of the previous one. Stage outputs are materialized to Parquet, so a failure
recomputes at most one stage. All stages except the last preserve the input columns.

Null or empty text passes every filter and becomes a single end-of-text token. An empty corpus produces no sequences.
From the second stage on, ``doc_id`` is the unique key: rows with a null id are dropped, and for duplicate ids the row
with the greatest text is kept. Among exact or near duplicates, the smallest ``doc_id`` is kept. Extra columns pass
through the filters unchanged, regardless of their names.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, materialize_and_clean_shuffles
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.line_dedup import strip_repeated_chunks
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    default_tokenizer_path,
    read_training_labels,
)
from tillhouse.llm.tokenizing import tokenize_pieces
from tillhouse.llm.toxicity import drop_toxic, train_toxicity_model
from tillhouse.session import start_session
from tillhouse.sources.scratch import scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on weak-supervision votes and the ``labels`` table.

    Null and empty texts are kept, as are rows with null or duplicate ids.
    """
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen blocks of lines, drop documents that contain nothing else, and recompute ``n_chars``.

    Null and empty texts are kept. Keeps the row with the greatest text for each id and drops rows with a null id.
    """
    deduped_df = strip_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 0.8 on 5-word shingles).

    The document with the smallest id is kept. Null and empty texts never match, so all of them are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    All other documents pass through unchanged, including those with null or empty text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each piece with its ``ids``, their checksum and its position in a sequence.

    Sequences hold up to 2,048 tokens. Long texts are split into full-length pieces, and null or empty text becomes a
    single-token piece.
    """
    return pack_pieces(tokenize_pieces(docs, default_tokenizer_path())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained in storage."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark):
        for name, stage in STAGES:
            docs = materialize_and_clean_shuffles(
                stage(spark, docs, sf_dir), name, lasting=stage is STAGES[-1][1]
            )
    return docs


def write_sequences(spark: SparkSession, source: str, target: str) -> None:
    """Run the pipeline, write one row per training sequence to a new directory, and clean up scratch data."""
    with scratch_scope(spark):
        assemble_sequences(run(spark, source)).write.parquet(target)


if __name__ == "__main__":
    write_sequences(start_session(), *sys.argv[1:])
