from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.faults import CrashingWarehouse, SimulatedCrash
from tests.made_up import create_df, collect_sorted_rows
from tillhouse.parallel import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
    stored_briefly,
)
from tillhouse.sources.store import MissingTableError
from tillhouse.sources.warehouse import Warehouse

SCHEMA = "shelf string, sku bigint"


def files_of(rows):
    return {Path(unquote(urlparse(file).path)) for file in rows.inputFiles()}


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    warehouse.replace("stock", create_df(spark, SCHEMA, ("a", 1)))
    snapshot_df = warehouse.read("stock")
    warehouse.replace("stock", snapshot_df.withColumn("sku", F.col("sku") + 1))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read("stock")) == [
        ("a", 2)
    ]


def test_uncommitted_write_is_not_visible(spark, warehouse):
    with pytest.raises(SimulatedCrash):
        CrashingWarehouse(warehouse, "stock").replace(
            "stock", create_df(spark, SCHEMA, ("lost", 0))
        )
    with pytest.raises(MissingTableError):
        warehouse.read("stock")
    warehouse.replace("stock", create_df(spark, SCHEMA, ("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        failing_df = spark.range(0, 8, 1, 8).selectExpr(
            "if(id = 7, raise_error('disk full'), id) AS sku"
        )
        warehouse.replace("stock", failing_df)
    assert collect_sorted_rows(warehouse.read("stock")) == [("a", 1)]


@pytest.mark.parametrize("rows", [[], [(None, 1), ("007", 2), ("a/b=c", 3)]])
def test_partitioning_preserves_schema_and_special_values(spark, warehouse, rows):
    warehouse.replace("stock", create_df(spark, SCHEMA, *rows), partition_by="shelf")
    assert warehouse.read("stock").dtypes == [("shelf", "string"), ("sku", "bigint")]
    assert collect_sorted_rows(warehouse.read("stock")) == rows


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    warehouse.replace(
        "stock",
        create_df(spark, SCHEMA, (None, 1), ("a b:", 2), ("kept", 3)),
        partition_by="shelf",
    )
    original_files = files_of(warehouse.read("stock"))
    warehouse.replace_partitions(
        "stock",
        create_df(spark, SCHEMA, ("a b:", 4), ("new", 5)),
        "shelf",
        [None, "a b:", "new"],
    )
    assert collect_sorted_rows(warehouse.read("stock")) == [
        ("a b:", 4),
        ("kept", 3),
        ("new", 5),
    ]
    assert [
        file.parent.name for file in original_files & files_of(warehouse.read("stock"))
    ] == ["shelf=kept"]
    Warehouse.open(spark, warehouse.root, "reopened")
    assert collect_sorted_rows(spark.table("reopened.stock")) == [
        (3, "kept"),
        (4, "a b:"),
        (5, "new"),
    ]


def test_reader_with_separate_catalog_entry_sees_all_write_types(spark, warehouse):
    reader = Warehouse(spark, warehouse.root, "reader")
    writes = [
        lambda: warehouse.replace("stock", create_df(spark, SCHEMA, ("a", 1))),
        lambda: warehouse.replace(
            "stock",
            create_df(spark, SCHEMA, ("a", 2), ("it's", 3)),
            partition_by="shelf",
        ),
        lambda: warehouse.replace_partitions(
            "stock", create_df(spark, SCHEMA, (None, 4)), "shelf", ["a", None]
        ),
        lambda: warehouse.replace_partitions(
            "stock", create_df(spark, "shelf string, n int", ("a", 5)), "shelf", ["a"]
        ),
        lambda: warehouse.replace(
            "stock", warehouse.read("stock").filter("sku = 4"), partition_by="shelf"
        ),
    ]
    snapshots = [
        write() or collect_sorted_rows(reader.read("stock")) for write in writes
    ]
    assert snapshots == [
        [("a", 1)],
        [("a", 2), ("it's", 3)],
        [(None, 4), ("it's", 3)],
        [(None, 4, None), ("a", None, 5), ("it's", 3, None)],
        [(None, 4, None)],
    ]


def test_other_session_sees_replace_and_append_with_relative_root(spark, tmp_path):
    writer, reader = (
        Warehouse(session, os.path.relpath(tmp_path))
        for session in (spark, spark.newSession())
    )
    for count in (1, 2):
        writer.replace("stock", spark.range(count))
        writer.append("visits", spark.range(1))
        assert reader.read("stock").count() == reader.read("visits").count() == count


def test_replace_rejects_table_not_owned_by_warehouse(spark, tmp_path):
    spark.sql("CREATE DATABASE shared")
    spark.range(3).write.saveAsTable("shared.stock")
    with pytest.raises(Exception, match="already exists"):
        Warehouse(spark, str(tmp_path), "shared").replace(
            "stock", create_df(spark, SCHEMA, ("a", 1))
        )
    assert spark.table("shared.stock").count() == 3


def test_rejects_writes_with_mismatched_schema_or_partitions(spark, warehouse):
    df = create_df(spark, SCHEMA, ("a", 1), ("b", 2))
    warehouse.replace("stock", df, partition_by="shelf")
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.replace_partitions("stock", df, "shelf", ["a"])
    with pytest.raises(ValueError, match="holds struct"):
        warehouse.replace_partitions(
            "stock",
            create_df(spark, "shelf string, sku string", ("a", "x")),
            "shelf",
            ["a"],
        )
    with pytest.raises(ValueError, match="partitioned differently"):
        warehouse.append("stock", df)
    assert collect_sorted_rows(warehouse.read("stock")) == collect_sorted_rows(df)


def test_clustering_writes_sorted_files_with_disjoint_ranges(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    warehouse.replace("stock", spark.range(1000).repartition(4), cluster_by="id")
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in files_of(warehouse.read("stock"))
    )
    assert len(ids_per_file) > 1
    assert [value for ids in ids_per_file for value in ids] == list(range(1000))


def test_create_text_fails_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_temporary_files_are_deleted_on_context_exit(spark):
    with stored_briefly(spark, spark.range(3)) as df:
        files = files_of(df)
        assert df.count() == 3
    assert files and not any(file.exists() for file in files)


def test_scratch_scope_deletes_only_temporary_files_across_threads(spark):
    with scratch_scope(spark):
        jobs = [
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(3), lasting=True),
        ]
        temporary_files, persistent_files = map(files_of, run_concurrently(spark, jobs))
    assert not any(file.exists() for file in temporary_files) and all(
        file.exists() for file in persistent_files
    )


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_on_cluster_requires_shared_directory():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch_path(session, "x").startswith("hdfs:///shared/tillhouse/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(mock_cluster_session({}), "x")
