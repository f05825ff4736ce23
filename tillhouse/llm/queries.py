"""Run each operator with production settings on a directory containing ``documents``, ``labels`` and ``benchmark``.

One fold of the documents is excluded from model training and flagged as ``held_out`` for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import byte_length, in_fold, read_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard_join import jaccard_join
from tillhouse.llm.language import identify_languages, fit_language_profiles
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.spans import covered
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.tokenizing import tokenize_pieces
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER = "word_bpe_49k.json"


def read_training_labels(
    spark: SparkSession, source: str, label_column: str
) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding the held-out fold."""
    return (
        read_table(spark, source, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def default_tokenizer_path() -> str:
    """Return the tokenizer file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate substrings of 50 or more bytes, returning removal metrics and a digest of each remaining text."""
    deduplicated = remove_repeated_substrings(_read_texts(spark, source))
    return deduplicated.select(
        "doc_id", byte_length().alias("n_bytes"), *_removal_metrics(F.col("kept"))
    )


def repeated_line_chunks(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate blocks of lines, returning each document's remaining text and removal metrics."""
    deduplicated = remove_repeated_chunks(_read_texts(spark, source))
    n_bytes = (byte_length() + covered("removed")).alias("n_bytes")
    return deduplicated.select(
        "doc_id", n_bytes, *_removal_metrics(F.col("text").cast("binary")), "text"
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster and link count, linking pairs with 5-word shingle Jaccard similarity >= 0.8."""
    return jaccard_join(_read_texts(spark, source), count_links=True)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document match the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality model and predict the probability that each document is of good quality."""
    docs = _read_texts(spark, source)
    model = train_quality_model(docs, read_training_labels(spark, source, "quality"))
    return _select_predictions(score_quality(docs, model), "quality", QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the toxicity model and predict the probability that each document is toxic."""
    docs = _read_texts(spark, source)
    model = train_toxicity_model(docs, read_training_labels(spark, source, "toxic"))
    return _select_predictions(
        score_toxicity(docs, model), "toxicity", TOXICITY_THRESHOLD
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language using profiles fitted on three quarters of the documents."""
    docs = read_table(spark, source, "documents").withColumn("held_out", in_fold(4, 2))
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def packing_plan(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_pieces(
        _read_texts(spark, source), tokenizer_file or default_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return in_fold(5, 0)


def _select_predictions(
    scored: DataFrame, score_column: str, threshold: float
) -> DataFrame:
    predicted = (F.col(score_column) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col(score_column).alias("score"),
        predicted,
    )


def _removal_metrics(retained_bytes: Column) -> list[Column]:
    return [
        covered("removed").alias("n_removed"),
        F.array_size("removed").cast("long").alias("n_spans"),
        F.sha2(F.coalesce(retained_bytes, F.lit(b"")), 256).alias("kept_sha256"),
    ]
