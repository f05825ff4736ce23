"""Data quality reports for the CSV files that external shops have uploaded to ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import narrowest_type, split_fields
from tillhouse.operators.deliveries import (
    VERDICT_COLUMNS,
    judge_files,
    names_lacking,
    split_files,
    with_declared_columns,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.raw import read_deliveries


def feed_file_validation(spark: SparkSession, source: str) -> DataFrame:
    """Report each file's data row count, missing columns and null keys, and whether it can be loaded."""
    return judge_files(read_deliveries(spark, source)).select(*VERDICT_COLUMNS)


def csv_type_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column.

    This shows where a single malformed value would cause schema inference to read a column as a string.
    """
    files_df = split_files(read_deliveries(spark, source)).filter(F.isnotnull("header"))
    # Prepend an empty record so that header columns with no values still appear in the report.
    records_df = files_df.select(
        "file_id", "header", F.explode(F.array_prepend("lines", "")).alias("line")
    )
    fields = F.slice(split_fields(F.col("line")), 1, F.size("header")).alias("cell")
    cells_df = records_df.select(
        "file_id", F.posexplode(F.arrays_zip("header", fields)).alias("index", "pair")
    )
    cell = F.nullif("pair.cell", F.lit(""))
    return cells_df.groupBy(
        "file_id",
        (F.col("index") + 1).alias("position"),
        F.nullif("pair.header", F.lit("")).alias("column_name"),
    ).agg(
        F.count(cell).alias("value_count"), narrowest_type(cell).alias("inferred_type")
    )


def schema_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each feed's distinct headers, when they were seen and how they differ from the declared schema.

    Extra and reordered columns are safe when loading by column name; a missing column is ``breaking``.
    """
    files_df = split_files(
        with_declared_columns(read_deliveries(spark, source))
    ).filter(F.isnotnull("header"))
    headers_df = files_df.groupBy(
        "feed", "declared", F.array_join("header", ",").alias("text")
    ).agg(
        F.count("*").alias("files"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.min("header").alias("names"),
    )
    return headers_df.select(
        "feed",
        F.col("text").alias("header"),
        "files",
        "first_seen",
        "last_seen",
        names_lacking("declared", "names").alias("missing_columns"),
        names_lacking(F.array_remove("names", ""), "declared").alias("extra_columns"),
        (
            F.array_intersect("names", "declared")
            != F.array_intersect("declared", "names")
        ).alias("reordered"),
    ).withColumn("breaking", F.col("missing_columns") != "")


def required_column_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the files missing each required column, per feed."""
    files_df = split_files(with_declared_columns(read_deliveries(spark, source)))
    required_columns_df = files_df.select(
        "feed", "header", F.explode("declared").alias("column_name")
    )
    present_count = F.count_if(F.array_contains("header", F.col("column_name")))
    return required_columns_df.groupBy("feed", "column_name").agg(
        F.count("*").alias("files"),
        (F.count("*") - present_count).alias("files_lacking"),
        (F.count("*") == present_count).alias("passed"),
    )


def find_duplicate_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Find files that duplicate the content of an earlier upload for the same feed, each paired with the original.

    A duplicate gets a newer load time, so it silently reverts any correction sent in between.
    """
    files_df = read_deliveries(spark, source).filter(F.col("content") != "")
    digests_df = files_df.select(
        "file_id", "feed", "arrived_at", F.unhex(F.sha2("content", 256)).alias("digest")
    )
    upload_counts_df = digests_df.groupBy("feed", "digest").agg(
        F.min(F.struct("arrived_at", "file_id")).alias("original"),
        F.count("*").alias("uploads"),
    )
    return (
        lookup_join(
            digests_df,
            upload_counts_df.filter(F.col("uploads") > 1),
            ["feed", "digest"],
        )
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            "feed",
            "arrived_at",
            F.col("original.file_id").alias("first_file_id"),
            F.col("original.arrived_at").alias("first_arrived_at"),
        )
    )
