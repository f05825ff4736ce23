"""Spark session setup with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that must be set before the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The layers run many similar plans; the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the smaller reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when neither the cluster nor the caller has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Foreign key joins rely on adaptive query execution to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow multiple cores to read a small, highly compressed Parquet file.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` overrides both the startup and default settings."""
    settings = settings or {}
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **settings}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
