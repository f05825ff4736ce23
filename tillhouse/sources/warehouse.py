"""A catalog database of versioned Parquet tables, using a write-then-publish commit protocol.

Overwriting Parquet in place deletes the old files before the new ones exist, so a failed job would leave a partial
table. Instead, each write goes to a new version directory, which gets a commit marker once it is complete::

    <root>/<table>/00000007/[<column>=<value>/]part-*.parquet

The location of the catalog table, or of the written partitions, is then set to that directory. A session whose catalog
lacks the table registers it from the latest committed versions. Old versions are never deleted, and concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.catalog import (
    CatalogTables,
    ExternalTable,
    to_sql_literal,
    parse_partition_value,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.store import (
    MissingTableError,
    TableStore,
    compact_parquet_options,
    apply_write_layout,
)

# Internal partition column of tables that are partitioned by key range. It is dropped on read.
KEY_RANGE = "key_range"

CATALOG_PREFIX = "catalog:"

_COMMIT_MARKER = "_COMPLETE"

# The metadata flag for tables appended to in place, and the table properties holding the schema hash and commit ID.
_GROWS = "grows"
_SHAPE = "tillhouse.shape"
_WRITE = "tillhouse.write"

# Concurrent output writers let a task keep one file open per partition, which avoids sorting by partition first.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "32"

# Tables are built concurrently, so two threads may race to register the same one.
_REGISTRATION_LOCKS: dict[str, Lock] = defaultdict(Lock)


@dataclass(frozen=True)
class _CommitMarker:
    """Metadata of a committed version. ``replaces`` lists the overwritten partitions, or is None for a full write."""

    schema: dict
    partition_by: str | None
    replaces: Sequence[str | None] | None
    notes: dict
    id: str = field(default_factory=lambda: uuid.uuid4().hex)


class Warehouse:
    """The tables under one root directory, registered in the catalog as ``<database>.<table>``."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        """Use the tables under ``root``, or start an empty warehouse in the shared scratch directory.

        Tables are registered in the catalog on first use. By default the database name is derived from the root.
        """
        self.spark = spark
        self._files = Folder(spark, root or scratch_path(spark, "warehouse"))
        self.root = self._files.location
        self.database = database or _database_for(self.root)
        self._registered: dict[str, tuple[int, _CommitMarker]] = {}
        self._held_back: dict[str, list[tuple[str, _CommitMarker]]] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str | None = None
    ) -> Warehouse:
        """Register all tables under ``root`` in the catalog, so that any code in the session can read them by name."""
        warehouse = cls(spark, root, database)
        for name in filter(
            re.compile(r"[a-z]\w*").fullmatch, warehouse._files.names("")
        ):
            warehouse.exists(name)
        return warehouse

    def exists(self, name: str) -> bool:
        return self._newest(name) is not None

    def read(self, name: str, partitions: Sequence[Any] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, preserving the column order it was written with."""
        commit = self._newest(name)
        if commit is None:
            raise MissingTableError(f"no table {name} in {self.root}")
        table = self._table(name, commit.partition_by)
        if commit.notes.get(_GROWS):
            table.refresh()
        df = self.spark.table(table.name)
        if partitions is not None:
            df = df.filter(F.col(commit.partition_by).isin(*partitions))
        return (
            df.to(StructType.fromJson(commit.schema)).drop(KEY_RANGE)
            if commit.partition_by
            else df
        )

    def notes(self, name: str) -> dict[str, Any]:
        """Return the custom metadata stored with the table's latest commit."""
        commit = self._newest(name)
        return dict(commit.notes) if commit else {}

    def partitions(self, name: str, column: str) -> list[str | None]:
        """Return the partition values as strings. If the table exists, it must be partitioned by ``column``."""
        return (
            self._table(name, column).partitions()
            if self._partitioned_by(name, column)
            else []
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        cluster_by: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Create or fully overwrite the table."""
        commit = _CommitMarker(
            df.schema.toNullable().jsonValue(), partition_by, None, dict(notes or {})
        )
        self._store(name, apply_write_layout(df, partition_by, cluster_by), commit)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Iterable[Any],
        notes: Mapping[str, Any] | None = None,
        pre_partitioned: bool = False,
    ) -> None:
        """Overwrite the partitions with the given values, dropping those that have no rows in ``df``.

        Schemas are merged, and a column missing from either side reads as null there. Set ``pre_partitioned`` to
        skip the shuffle when each task already holds the rows of only a few partitions.
        """
        previous, values = self._partitioned_by(name, column), [
            None if v is None else str(v) for v in values
        ]
        schema = (
            _merge_schemas(name, StructType.fromJson(previous.schema), df.schema)
            if previous
            else df.schema
        )
        notes = {**(previous.notes if previous else {}), **(notes or {})}
        # Writing a single partition needs no shuffle to co-locate its rows.
        df = (
            apply_write_layout(df, column)
            if len(values) > 1 and not pre_partitioned
            else df
        )
        commit = _CommitMarker(
            schema.toNullable().jsonValue(), column, values if previous else None, notes
        )
        self._store(name, df, commit, values)

    def append(self, name: str, df: DataFrame) -> None:
        """Append to an unpartitioned table. Unlike a partition overwrite, a retry creates duplicate rows."""
        if self._partitioned_by(name, None):
            CatalogTables(self.spark, self.database).append(name, df)
        else:
            self.replace(name, df, notes={_GROWS: True})

    @contextmanager
    def publishing_last(self, name: str) -> Iterator[dict[str, Any]]:
        """Allow a table to be written concurrently with others, but defer its commits until the block succeeds.

        Yields a dict for extra commit metadata (``notes``), such as values that are only known after the write.
        """
        self._held_back[name], notes = [], {}
        try:
            yield notes
        finally:
            pending_commits = self._held_back.pop(name)
        for version_dir, commit in pending_commits:
            self._publish(
                name, version_dir, replace(commit, notes=commit.notes | notes)
            )

    def _partitioned_by(self, name: str, column: str | None) -> _CommitMarker | None:
        commit = self._newest(name)
        if commit and commit.partition_by != column:
            raise ValueError(
                f"{name} is partitioned differently: by {commit.partition_by}, not by {column}"
            )
        return commit

    def _store(
        self,
        name: str,
        df: DataFrame,
        commit: _CommitMarker,
        allowed_partitions: Sequence[str | None] | None = None,
    ) -> None:
        version_dir = _version_folder(name, max(self._numbers(name), default=0) + 1)
        if commit.partition_by:
            conf = df.sparkSession.conf
            conf.set(_OPEN_FILES_SETTING, conf.get(_OPEN_FILES_SETTING, _OPEN_FILES))
        writer = df.write.options(**compact_parquet_options(self.spark))
        writer.parquet(f"{self.root}/{version_dir}", partitionBy=commit.partition_by)
        if allowed_partitions is not None and (
            unexpected := self._partitions_in(version_dir).keys() - allowed_partitions
        ):
            raise ValueError(
                f"rows for {name} lie outside the partitions being replaced: {sorted(map(str, unexpected))}"
            )
        if name in self._held_back:
            self._held_back[name].append((version_dir, commit))
        else:
            self._publish(name, version_dir, commit)

    def _publish(self, name: str, version_dir: str, commit: _CommitMarker) -> None:
        self._files.create_text(
            f"{version_dir}/{_COMMIT_MARKER}", json.dumps(asdict(commit))
        )
        self._newest(name)

    def _newest(self, name: str) -> _CommitMarker | None:
        """Return the table's latest commit, if any, and sync the catalog to it."""
        with _REGISTRATION_LOCKS[name]:
            if name in self._registered and self._is_last(
                name, self._registered[name][0]
            ):
                return self._registered[name][1]
            for version, commit in self._complete_writes(name):
                self._register(name, commit)
                self._registered[name] = version, commit
                return commit
            return None

    def _is_last(self, name: str, version: int) -> bool:
        return self._files.exists(
            _version_folder(name, version)
        ) and not self._files.exists(_version_folder(name, version + 1))

    def _register(self, name: str, latest_commit: _CommitMarker) -> None:
        """Update the catalog table with all commits after the one recorded in its table properties."""
        table = self._table(name, latest_commit.partition_by)
        schema = StructType.fromJson(latest_commit.schema)
        properties = table.properties()
        schema_hash = _digest(
            f"{schema.simpleString()} by {latest_commit.partition_by}"
        )
        synced_commit_id = (
            properties.get(_WRITE) if properties.get(_SHAPE) == schema_hash else None
        )
        if synced_commit_id == latest_commit.id:
            table.refresh()
            return
        table_location, partition_locations = self._written_after(
            name, synced_commit_id
        )
        if synced_commit_id is None:
            if _SHAPE in properties:
                table.drop()
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.root)}"
            )
            table.create(schema, table_location, {_SHAPE: schema_hash})
        elif table_location:
            table.point_at(table_location)
        if latest_commit.partition_by:
            table.point_partitions_at(
                partition_locations, drop_others=bool(table_location)
            )
        table.set_properties({_WRITE: latest_commit.id})

    def _written_after(
        self, name: str, commit_id: str | None
    ) -> tuple[str | None, dict[str | None, str | None]]:
        """Return the latest table and partition locations committed after ``commit_id``.

        The table location is None if there was no full write. Dropped partitions map to None.
        """
        partition_locations: dict[str | None, str | None] = {}
        for version, commit in takewhile(
            lambda entry: entry[1].id != commit_id, self._complete_writes(name)
        ):
            if commit.partition_by:
                written_locations = self._partitions_in(_version_folder(name, version))
                partition_locations = (
                    dict.fromkeys(commit.replaces or ())
                    | written_locations
                    | partition_locations
                )
            if commit.replaces is None:
                return (
                    f"{self.root}/{_version_folder(name, version)}",
                    partition_locations,
                )
        return None, partition_locations

    def _numbers(self, name: str) -> list[int]:
        return [int(entry) for entry in self._files.names(name) if entry.isdigit()]

    def _complete_writes(self, name: str) -> Iterator[tuple[int, _CommitMarker]]:
        """Yield the version number and marker of each of the table's commits, latest first."""
        for version in reversed(self._numbers(name)):
            if self._files.exists(
                marker_path := f"{_version_folder(name, version)}/{_COMMIT_MARKER}"
            ):
                yield version, _CommitMarker(
                    **json.loads(self._files.read_text(marker_path))
                )

    def _partitions_in(self, version_dir: str) -> dict[str | None, str]:
        entries = [entry for entry in self._files.names(version_dir) if "=" in entry]
        return {
            parse_partition_value(entry): f"{self.root}/{version_dir}/{entry}"
            for entry in entries
        }

    def _table(self, name: str, partition_by: str | None) -> ExternalTable:
        return ExternalTable(self.spark, f"{self.database}.{name}", partition_by)


def open_store(spark: SparkSession, location: str) -> TableStore:
    """Open the table store at ``location``: either a warehouse root or ``catalog:<database>``."""
    if location.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, location.removeprefix(CATALOG_PREFIX))
    return Warehouse(spark, location)


def _version_folder(name: str, version: int) -> str:
    return f"{name}/{version:08}"


def _database_for(root: str) -> str:
    return f"{re.sub('[^a-z]+', '_', root.rpartition('/')[2].lower())[:20]}_{_digest(root)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _merge_schemas(name: str, existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Columns present in both must have the same type."""
    for column in set(existing.names) & set(incoming.names):
        if (
            existing[column].dataType.simpleString()
            != incoming[column].dataType.simpleString()
        ):
            raise ValueError(
                f"{name} holds {existing.simpleString()}, not {incoming.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing.names),
        ]
    )
