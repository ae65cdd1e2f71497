"""Helpers for building small test inputs and simulating job crashes."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright import Plant
from millwright.sources.schemas import SCHEMAS
from millwright.sources.versions import VersionedPath

MONDAY = datetime(2026, 1, 5)

# Simulate master data too large to broadcast, multiple partitions, and a time zone with daylight saving time.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


def at(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, schema), SCHEMAS.get(schema, schema))


def make_single_machine_plant(spark: SparkSession, readings: list[tuple]) -> Plant:
    """Build a plant with one machine whose sensors are named after their labels."""
    tags = [
        (label, 1, None, label)
        for label in sorted({reading[1] for reading in readings})
    ]
    return Plant(
        make_df(spark, readings, "readings"),
        make_df(spark, tags, "sensor_tags"),
        make_df(spark, [(1, "001", "Prensa 1", None, True)], "locations"),
    )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    selected = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected.orderBy(*selected.columns).collect()]


def crash_before_commit(target: VersionedPath) -> AbstractContextManager:
    """Inject and expect a crash after the job writes the target's files but before it commits them."""
    return _crash_on_commit(target, commits=False)


def crash_after_commit(target: VersionedPath) -> AbstractContextManager:
    """Inject and expect a crash immediately after the job commits to the target."""
    return _crash_on_commit(target, commits=True)


@contextmanager
def _crash_on_commit(target: VersionedPath, commits: bool) -> Iterator[None]:
    original_commit = VersionedPath._commit

    def commit_with_crash(self, manifest):
        if commits or self.path != target.path:
            original_commit(self, manifest)
        if self.path == target.path:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(VersionedPath, "_commit", commit_with_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
