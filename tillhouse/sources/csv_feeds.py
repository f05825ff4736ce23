"""CSV feeds with headers: ``<folder>/<feed>.csv`` is a single file or a directory of files with the same header."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

# Quotes inside a field are escaped by doubling; leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files aren't splittable, so cap the number of records per file.
_EXPORT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


@dataclass(frozen=True)
class CsvFeeds:
    """A directory of CSV feeds.

    Attributes:
        infer_types: enable schema inference, at the cost of an extra pass over the files.
            Otherwise all columns are read as strings.
        multi_line: the feeds that may have line breaks inside quoted fields. Their files aren't
            splittable, so a large feed should be delivered as many files.
    """

    folder: str
    infer_types: bool = False
    multi_line: Collection[str] = ()

    def has(self, spark: SparkSession, name: str) -> bool:
        return Folder(spark, self.folder).exists(f"{name}.csv")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a feed. A header mismatch between files fails the read instead of misaligning columns."""
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=name in self.multi_line, enforceSchema=False
        )
        try:
            return reader.csv(f"{self.folder}/{name}.csv", inferSchema=self.infer_types)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # Treat an empty directory like an empty file: no columns and no rows.
            return spark.range(0).select()

    def write(self, name: str, df: DataFrame) -> None:
        """Export ``df`` as a new gzipped feed. Values round-trip unchanged, except that empty strings become null."""
        df.write.options(**_CSV_OPTIONS, **_EXPORT_OPTIONS).csv(
            f"{self.folder}/{name}.csv"
        )
