"""Partitioning helpers for workloads that are expensive relative to their input size.

Spark sizes tasks by input bytes, so a few megabytes about to be exploded or fed to a model would run in a single task.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.sizes import known_source_bytes

# Readings expand to tens of times their on-disk size in a sort or aggregation, so limit the input size per task.
FILE_BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 100_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str, tasks_per_core: int = 1) -> DataFrame:
    """Hash-partition `rows` by `keys` into enough partitions to use all cores."""
    spark = rows.sparkSession
    min_partitions = tasks_per_core * spark.sparkContext.defaultParallelism
    return rows.repartition(max(min_partitions, shuffle_partitions(spark)), *keys)


def repartition_by_size(
    rows: DataFrame, *keys: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with source file size to keep partition size stable."""
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    num_partitions = min(
        ceil((known_source_bytes(rows) or 0) / FILE_BYTES_PER_TASK), MAX_TASKS
    )
    if num_partitions <= 1:
        return repartition(*keys)
    return repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
