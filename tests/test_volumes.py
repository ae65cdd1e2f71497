"""Test shuffle counts and partition sizing for the high-volume jobs."""

from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from millwright.analytics import readings
from millwright.analytics.dataset import build_dataset_rows
from millwright.analytics.quality import sampling_cadence
from millwright.functions.arrays import SMALL_MAP_THRESHOLD, values_for_keys
from millwright.jobs import ingest
from millwright.operators.sizes import source_bytes
from millwright.session import session_settings
from tests.building import at, collect_column, make_df, make_single_machine_plant
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("large_cluster")


@pytest.fixture
def tasks(awkward, monkeypatch) -> int:
    """Lower the bytes-per-task target so that `awkward.readings` requires the returned number of tasks."""
    monkeypatch.setattr(
        "millwright.operators.partitions.FILE_BYTES_PER_TASK",
        source_bytes(awkward.readings) // 20,
    )
    return 20


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return get_executed_plan(df).count("Exchange ")


def test_compaction_shuffles_once_and_scales_partitions_with_input_size(
    awkward, warehouse, tasks
):
    with mock.patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as save_spy:
        compacted_df = ingest.compact_readings(awkward.readings, warehouse)
    written_df = save_spy.call_args.args[0]._df
    assert (
        count_shuffles(written_df) == 1 and written_df.rdd.getNumPartitions() >= tasks
    )
    assert sum(row.copies for row in compacted_df.collect()) == awkward.readings.count()


def test_dataset_shuffles_aggregates_by_tag_once_and_is_independent_of_chunk_size(
    spark, awkward, monkeypatch
):
    dataset_df = build_dataset_rows(awkward)
    # One shuffle for the partial aggregates and one for the sensors table.
    assert get_executed_plan(dataset_df).count("Exchange hashpartitioning(tag") == 2
    expected = dataset_df.toArrow()
    monkeypatch.setattr("millwright.operators.reducing.CHUNK_ROWS", 20)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(build_dataset_rows(awkward), expected)


def test_rollups_explode_only_after_shuffle_even_for_non_nested_grains(awkward, tasks):
    grains = {"short": "14 minutes", "long": "1 hour"}
    rollups_df = readings.sensor_rollups(awkward.readings, grains)
    post_shuffle, pre_shuffle = get_executed_plan(rollups_df).split("Exchange ")
    assert (
        "Generate" in post_shuffle
        and "Expand" not in pre_shuffle
        and rollups_df.rdd.getNumPartitions() >= tasks
    )
    for grain, duration in grains.items():
        means_df = rollups_df.filter(rollups_df.grain == grain).selectExpr(
            "tag", "window_start", "mean_value AS value"
        )
        assert_same_rows(
            means_df, readings.resample_readings(awkward.readings, duration)
        )


def test_load_scales_write_tasks_with_input_size(awkward, warehouse, tasks):
    warehouse.readings.load(awkward.readings)
    assert len(warehouse.readings.read().inputFiles()) >= tasks
    assert warehouse.readings.read().count() == awkward.readings.count()


def test_backfill_inserts_only_missing_minutes(spark, warehouse):
    missing_minutes = [0, 31, 32, 59, 60, 1439]
    plant = make_single_machine_plant(
        spark,
        [
            (at(minutes=n), "flow", 1, None, at())
            for n in range(1440)
            if n not in missing_minutes
        ],
    )
    warehouse.readings.load(plant.readings)
    uploads_df = make_df(
        spark,
        [(1, str(at(minutes=n, seconds=5)), "flow", "2") for n in range(1441)],
        "inbound_readings",
    )
    inserted_df = ingest.backfill_readings(uploads_df, plant.tags, warehouse)
    assert collect_column(inserted_df, "minute_start") == [
        at(minutes=n) for n in (*missing_minutes, 1440)
    ]


def test_change_detection_avoids_sort_merge_join_and_scales_partitions_with_input_size(
    awkward, tasks
):
    changes_df = readings.find_value_changes(awkward)
    assert (
        "SortMergeJoin" not in get_executed_plan(changes_df)
        and count_shuffles(changes_df) == 4
    )
    assert changes_df.rdd.getNumPartitions() >= tasks


def test_sampling_cadence_deduplicates_without_extra_shuffle(awkward):
    # Two shuffles for the join inputs, two for the time buckets and their boundaries, and two for the gap counts.
    assert count_shuffles(sampling_cadence(awkward)) == 6


def test_values_for_keys_preserves_key_order_for_small_and_large_maps(spark):
    rows = [
        ([(str(n), n) for n in range(size)], ["7", "absent", "2"])
        for size in (SMALL_MAP_THRESHOLD, SMALL_MAP_THRESHOLD + 1)
    ]
    result_df = make_df(
        spark, rows, "cells map<string, int>, tags array<string>"
    ).select(values_for_keys("cells", "tags"))
    assert [row[0] for row in result_df.collect()] == [[7, None, 2]] * 2
