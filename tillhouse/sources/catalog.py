"""Spark catalog tables: managed tables, and external tables backed by Parquet directories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.store import MissingTableError, apply_write_layout

# Spark's built-in file formats, which treat clustering as metadata only, and their partition name for nulls.
_PLAIN_FORMATS = ("avro", "csv", "json", "orc", "parquet")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_STATEMENTS = 4


@dataclass(frozen=True)
class CatalogTables:
    """Named tables in an existing ``database`` or ``catalog.database``.

    Overwrite safety depends on ``table_format``: transactional formats replace the data atomically,
    whereas plain Parquet and ORC lose the existing data if the write fails.
    """

    spark: SparkSession
    namespace: str
    table_format: str = "parquet"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._full(name))

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(f"no table {self._full(name)}")
        # Invalidate the session's cached file listing, in case another job has overwritten the table.
        self.spark.catalog.refreshTable(self._full(name))
        return self.spark.table(self._full(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> None:
        writer = apply_write_layout(df, partition_by, cluster_by).write
        if cluster_by and self.table_format not in _PLAIN_FORMATS:
            writer = writer.clusterBy(cluster_by)
        writer.saveAsTable(
            self._full(name), self.table_format, "overwrite", partition_by
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self._full(name), self.table_format, "append")

    def _full(self, name: str) -> str:
        return f"{self.namespace}.{name}"


@dataclass(frozen=True)
class ExternalTable:
    """An external Parquet table in the session catalog. Operations change only metadata, never data files."""

    spark: SparkSession
    name: str
    partition_by: str | None = None

    def properties(self) -> dict[str, str]:
        """Return the table properties, or an empty dict if the table doesn't exist."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self._alter(f"SET {_tblproperties_clause(properties)}")

    def create(
        self, schema: StructType, location: str, properties: Mapping[str, str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        clauses = f"USING parquet {partition_clause} LOCATION {to_sql_literal(location)} {_tblproperties_clause(properties)}"
        self.spark.sql(f"CREATE TABLE {self.name} ({schema.toDDL()}) {clauses}")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")

    def refresh(self) -> None:
        """Invalidate cached metadata and file listings, as another session may have changed the table."""
        self.spark.catalog.refreshTable(self.name)

    def point_at(self, location: str) -> None:
        self._alter(f"SET LOCATION {to_sql_literal(location)}")

    def partitions(self) -> list[str | None]:
        """Return the partition values as strings."""
        return [
            parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def point_partitions_at(
        self, locations: Mapping[str | None, str | None], drop_others: bool
    ) -> None:
        """Set the location of each partition, dropping those whose location is None."""
        existing = set(self.partitions())
        clauses = {
            value: f"LOCATION {to_sql_literal(location)}"
            for value, location in locations.items()
            if location
        }
        self._alter_all(
            "ADD",
            " ",
            [
                f"{self._partition(value)} {clauses[value]}"
                for value in clauses.keys() - existing
            ],
        )
        # SET LOCATION needs one statement per partition, but unlike DROP and ADD it keeps them visible to readers.
        updates = [
            f"{self._partition(value)} SET {clauses[value]}"
            for value in clauses.keys() & existing
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_STATEMENTS) as pool:
            list(pool.map(self._alter, updates))
        to_drop = (
            existing if drop_others else existing & locations.keys()
        ) - clauses.keys()
        self._alter_all("DROP", ", ", map(self._partition, to_drop))

    def _partition(self, value: str | None) -> str:
        return f"PARTITION ({self.partition_by} = {to_sql_literal(value)})"

    def _alter_all(self, action: str, separator: str, clauses: Iterable[str]) -> None:
        if joined_clauses := separator.join(clauses):
            self._alter(f"{action} {joined_clauses}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def parse_partition_value(name: str) -> str | None:
    """Parse the value from a ``column=value`` partition name."""
    value = unquote(name.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def _tblproperties_clause(properties: Mapping[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{to_sql_literal(key)} = {to_sql_literal(value)}' for key, value in properties.items())})"


def to_sql_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
