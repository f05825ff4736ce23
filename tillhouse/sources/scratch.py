"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.store import compact_parquet_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The paths to clean up for each active ``scratch_scope``, innermost first.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scratch_scopes", default=())


def scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique temporary path accessible to all executors.

    The path is deleted when the current ``scratch_scope``, if any, exits. Use ``lasting`` for a job's result: the
    path is then registered with the parent scope instead.
    """
    path = f"{_shared_folder(spark).rstrip('/')}/tillhouse/{label}-{uuid.uuid4().hex}"
    if scopes := _scopes.get()[1 if lasting else 0 :]:
        scopes[0].append(path)
    return path


def materialize(
    rows: DataFrame, label: str = "step", lasting: bool = False, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to a ``scratch_path`` and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins accurate size
    statistics. Use ``compact`` only for wide rows: key-only data would compress so well that Spark would broadcast
    too many rows.
    """
    path = scratch_path(rows.sparkSession, label, lasting)
    rows.write.options(
        **compact_parquet_options(rows.sparkSession) if compact else {}
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit."""
    paths: list[str] = []
    token = _scopes.set((paths, *_scopes.get()))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in paths:
            _delete_folder(spark, path)


@contextmanager
def stored_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of ``rows``, bound to the given session, and delete it on exit."""
    path = scratch_path(spark, "batch")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _shared_folder(spark: SparkSession) -> str:
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return checkpoint_dir
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
