"""Tests for ingesting uploads into the readings log. All samples, including malformed ones, are synthetic."""

import pytest

from millwright.analytics.readings import deduplicate_by_latest_load
from millwright.jobs import ingest
from millwright.sources.schemas import read_input
from tests.building import (
    at,
    collect_column,
    make_df,
    crash_before_commit,
    collect_tuples,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def uploads(spark):
    rows = [
        (1, str(at(minutes=minute, seconds=5)), "flow", str(minute))
        for minute in (0, 1, 1, 2)
    ]
    inbound_df = make_df(
        spark, [*rows, (1, str(at(minutes=3)), "flow", "1,5")], "inbound_readings"
    )
    return inbound_df, make_df(spark, [("flow", 1, None, "flow")], "sensor_tags")


@pytest.fixture
def with_one_reading(spark, warehouse):
    warehouse.readings.replace(
        make_df(
            spark, [(at(seconds=59), "other", -1.0, None, at(minutes=5))], "readings"
        )
    )
    return warehouse


def test_initial_load_creates_readings_table(uploads, warehouse):
    result = ingest.append_readings(*uploads, warehouse, loaded_at=at(hours=1))
    assert result.report == (4, at(seconds=5), at(minutes=2, seconds=5), 1)
    assert collect_tuples(warehouse.readings.read(), "value", "loaded_at") == [
        (value, at(hours=1)) for value in (0, 1, 1, 2)
    ]


def test_dry_run_over_time_range_writes_nothing(uploads, warehouse):
    result = ingest.append_readings(
        *uploads, warehouse, at(minutes=1), at(minutes=1, seconds=5), write=False
    )
    assert collect_column(result.rows, "value") == [1, 1]
    assert not warehouse.readings.exists()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (ingest.append_readings, [-1, 1, 1, 2]),
        (ingest.backfill_readings, [-1, 0, 1, 2]),
    ],
)
def test_load_is_atomic_and_idempotent(uploads, with_one_reading, job, expected):
    with crash_before_commit(with_one_reading.readings):
        job(*uploads, with_one_reading)
    assert collect_column(with_one_reading.readings.read(), "value") == [-1]
    for _ in range(2):
        job(*uploads, with_one_reading)
        assert collect_column(with_one_reading.readings.read(), "value") == expected


def test_every_uploaded_row_is_stored_or_quarantined_unchanged(
    spark, awkward, awkward_dir, warehouse
):
    inbound_df = read_input(spark, awkward_dir, "inbound_readings")
    ingest.ingest_uploads(inbound_df, awkward.tags, warehouse)
    quarantined_df = warehouse.quarantine.read()
    valid_df = warehouse.valid_samples.read()
    assert quarantined_df.count() + valid_df.count() == inbound_df.count()
    assert quarantined_df.drop("outcome").exceptAll(inbound_df).isEmpty()
    assert quarantined_df.select("outcome").distinct().count() == 6
    assert valid_df.filter("time IS NULL OR value IS NULL").isEmpty()


def test_compaction_is_idempotent(awkward, warehouse):
    compacted_df = ingest.compact_readings(awkward.readings, warehouse).drop(
        "copies", "has_conflict"
    )
    assert_same_rows(
        deduplicate_by_latest_load(compacted_df).drop("copies", "has_conflict"),
        compacted_df,
    )
