"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Partition directory names contain accented characters.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    # Joins on skewed client or invoice keys rely on adaptive query execution to split oversized partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Refreshing eleven tables compiles far more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``; if ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("dunlake").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, extra_conf: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``extra_conf``, leaving the original unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **extra_conf}.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    return session
