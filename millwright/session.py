"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to a downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A streaming micro-batch generates more classes than the default codegen cache can retain for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each column expression takes more JVM calls than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, listing directories and opening files is far cheaper than Spark assumes for remote storage.
LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("millwright").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        shuffle_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for name, default in (LOCAL_DEFAULTS | shuffle_defaults).items():
            spark.conf.set(name, spark.conf.get(name, default))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
