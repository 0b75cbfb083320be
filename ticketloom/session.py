"""Spark session setup for the CLI. Library functions use the caller's session and never stop it."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyspark
from pyspark.sql import SparkSession

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics that support predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can exceed the default codegen cache of 100 classes, forcing all of them to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, *, kafka: bool = False, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `kafka` adds the connector package, and `conf` overrides the defaults."""
    kafka_conf = {"spark.jars.packages": KAFKA_CONNECTOR} if kafka else {}
    settings = {**SESSION_DEFAULTS, **kafka_conf, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
