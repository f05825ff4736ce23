from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_dirty_history, write_source
from tillhouse.session import start_session
from tillhouse.sources import scratch
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def own_scratch(monkeypatch, tmp_path) -> Path:
    """An isolated scratch directory for this test."""
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared" / "tillhouse"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def generated() -> str:
    """Path to the generated tables: a load history of about 50,000 order lines, and 1,000 documents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Path to a small load history of mostly dirty and edge-case rows."""
    return write_source(
        tmp_path_factory.mktemp("messy"), **generate_dirty_history(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to an empty load history."""
    return write_source(tmp_path_factory.mktemp("empty"))
