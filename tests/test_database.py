"""Tests for database reads and writes, using DuckDB in place of a JDBC connection.

The URL and credentials are synthetic.
"""

from datetime import timedelta
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.analytics.reports import failure_summary
from millwright.cli import main
from millwright.sources.database import (
    Database,
    conform_to_schema,
    time_partition_predicates,
)
from tests.building import at, make_df, collect_tuples
from tests.comparing import assert_same_rows

URL = "jdbc:postgresql://database.example/plant"


@pytest.fixture
def database(spark, awkward_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW event AS SELECT * EXCLUDE (loaded_at) FROM '{awkward_dir}/readings.parquet'"
        )
        connection.execute(
            f"CREATE VIEW tag AS FROM '{awkward_dir}/sensor_tags.parquet'"
        )
        connection.execute(
            f"CREATE VIEW location AS FROM '{awkward_dir}/locations.parquet'"
        )

        def fake_jdbc_read(url, table, predicates, properties):
            partitions = [
                pa.table(connection.sql(f"SELECT * FROM {table} WHERE {predicate}"))
                for predicate in predicates or [True]
            ]
            rows = pa.concat_tables(partitions)
            return spark.createDataFrame(
                rows, from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
            )

        with mock.patch.object(DataFrameReader, "jdbc", side_effect=fake_jdbc_read):
            yield Database(spark, URL, connections=5)


def test_database_and_file_sources_return_same_rows_and_reports(database, awkward):
    plant = database.plant()
    assert plant.now == awkward.now
    assert_same_rows(
        plant.readings.drop("loaded_at"), awkward.readings.drop("loaded_at")
    )
    assert_same_rows(failure_summary(plant), failure_summary(awkward))


def test_cli_reads_from_database(database, capsys):
    main(["report", "temperatures", "--source", URL, "--machine-name", "Caldeira 10"])
    assert capsys.readouterr().out.count("Caldeira") == 1


def test_partition_predicates_match_each_timestamp_once_for_tiny_range():
    predicates = time_partition_predicates(at(), at(microseconds=2), 7)
    for step in range(-2, 5):
        subquery = f"(SELECT TIMESTAMP '{at() + step * timedelta.resolution}' AS time)"
        assert (
            sum(
                duckdb.execute(
                    f"SELECT {', '.join(predicates)} FROM {subquery}"
                ).fetchall()[0]
            )
            == 1
        )
    assert time_partition_predicates(None, None, 7) is None


def test_rows_are_conformed_to_declared_schema(spark):
    source_df = make_df(
        spark,
        [(7, "flow", at(), 3)],
        "id int, tag string, time timestamp_ntz, value int",
    )
    assert collect_tuples(conform_to_schema(source_df, "readings")) == [
        (at(), "flow", 3.0, None, at())
    ]


def test_publish_appends_requested_days_in_batches(spark, warehouse, monkeypatch):
    warehouse.readings.replace(
        make_df(
            spark, [(at(days=day), "flow", day, "normal") for day in (0, 1)], "readings"
        )
    )
    monkeypatch.setenv("MILLWRIGHT_DB_USER", "made-up")
    with mock.patch.object(DataFrameWriter, "jdbc", autospec=True) as mock_jdbc_write:
        main(
            [
                "publish",
                "readings",
                "--target",
                warehouse.root,
                "--database",
                URL,
                "--since",
                "2026-01-06",
            ]
        )
    writer, url, table, mode, properties = mock_jdbc_write.call_args.args
    assert (url, table, mode, properties["user"], properties["batchsize"]) == (
        URL,
        "event",
        "append",
        "made-up",
        "500",
    )
    assert collect_tuples(writer._df) == [(at(days=1), "flow", 1, "normal")]
