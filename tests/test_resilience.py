"""Test that task retries do not change results and that a hot sensor does not cause partition skew."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id, struct, to_json

from millwright.analytics import condition, production, reports
from millwright.analytics.readings import deduplicate_by_latest_load, labelled_readings
from millwright.session import session_settings
from tests.building import MONDAY, collect_column, make_single_machine_plant
from tests.comparing import assert_same_rows


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail on its first attempt after emitting one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("task lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "report", [reports.failure_summary, condition.info_from_signals]
)
def test_task_retries_do_not_change_reports(awkward, large_cluster, report):
    assert_same_rows(
        report(awkward.with_readings(with_task_failures(awkward.readings))),
        report(awkward),
    )


def test_failed_tasks_leave_no_partial_output_in_table(awkward, warehouse):
    warehouse.valid_samples.replace(with_task_failures(awkward.tags))
    assert_same_rows(warehouse.valid_samples.read(), awkward.tags)


ROW_PER_READING = {
    "labelled readings": ("flow", labelled_readings),
    "compacted log": ("flow", lambda plant: deduplicate_by_latest_load(plant.readings)),
    "counter increases": ("production", production.counter_increases),
    "derived info": ("vibration", condition.info_from_signals),
}


@pytest.mark.parametrize("name", ROW_PER_READING)
def test_hot_sensor_is_distributed_across_partitions(spark, large_cluster, name):
    label, query = ROW_PER_READING[name]
    skewed_df = spark.range(40_000).selectExpr(
        f"TIMESTAMP_NTZ '{MONDAY}' + id * INTERVAL 3 SECONDS AS time",
        f"'{label}' AS tag",
        "double(id % 1000) AS value",
        "'normal' AS info",
        "time AS loaded_at",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        result_df = query(
            make_single_machine_plant(spark, [(MONDAY, label)]).with_readings(skewed_df)
        )
        # Reference every column so the optimizer cannot prune steps that a plain count would not need.
        row_count = count(to_json(struct("*"))).alias("size")
        partition_sizes = collect_column(
            result_df.groupBy(spark_partition_id()).agg(row_count), "size"
        )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000
