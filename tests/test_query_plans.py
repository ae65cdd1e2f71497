"""Test physical plan properties that determine whether a query scales on a large cluster."""

from collections.abc import Callable
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from millwright import Plant
from millwright.analytics.dataset import build_dataset_rows
from millwright.analytics.readings import labelled_readings
from millwright.assistant.facts import build_fact_context
from millwright.assistant.intents import explode_question_intents
from millwright.plans import condition, production, quality, reliability, reports
from millwright.plans.catalog import named_queries
from millwright.session import session_settings
from tests.awkward_plant import END
from tests.building import collect_column, make_df

QUERIES = named_queries()
TOPICS = {
    topic.__name__ for topic in (condition, production, quality, reliability, reports)
}


def executed_plans(spark, query_name: str, data_dir: str) -> str:
    return final_plans(lambda: QUERIES[query_name](spark, data_dir))


def count_log_scans(spark, query: Callable[[], DataFrame]) -> int:
    """Count scans of the raw readings table, excluding materialized intermediates and the latest-timestamp lookup."""
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return final_plans(query).count("/readings.parquet], PartitionFilters")


def final_plans(query: Callable[[], DataFrame]) -> str:
    """Run a query and return the final physical plans of its result and of every DataFrame it materializes."""
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result_df = query()

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("\n+- == Initial Plan ==")[0]
        )

    return "\n".join(
        get_final_plan(df)
        for df in [*(call.args[0]._df for call in write_spy.call_args_list), result_df]
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if query.__module__ in TOPICS]
)
def test_no_unchecked_broadcasts_or_cartesian_products(
    spark, awkward_dir, large_cluster, name
):
    plans = executed_plans(spark, name, awkward_dir)
    assert "Broadcast" not in plans and "CartesianProduct" not in plans


def test_time_filter_is_pushed_down_and_unused_columns_are_pruned(awkward, capsys):
    awkward.last_days(7).located.groupBy("location_id").count().explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(time,2026-03-02T07:03:20.000005)" in plan
    assert "ReadSchema: struct<time:timestamp_ntz,tag:string>" in plan


def test_time_filter_prunes_partitions_of_stored_readings(awkward, warehouse, capsys):
    warehouse.readings.replace(awkward.readings)
    stored_plant = Plant(
        warehouse.readings.read_by_day(), awkward.tags, awkward.locations
    )
    build_dataset_rows(stored_plant.between(END)).explain("formatted")
    partition_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert partition_filters and all(
        ">= 2026-03-09" in line for line in partition_filters
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("labelled_readings", 0), ("sensor_rollups", 1), ("state_bands", 1)],
)
def test_number_of_shuffles(spark, small_dir, name, shuffles):
    assert executed_plans(spark, name, small_dir).count("Exchange hash") == shuffles


@pytest.mark.parametrize(
    "name", ["sensor_rollups", "info_from_signals", "sampling_cadence"]
)
def test_readings_are_scanned_once(spark, small_dir, name):
    assert executed_plans(spark, name, small_dir).count("FileScan parquet [time") == 1


def test_campaign_oee_scans_readings_once(spark, awkward_dir):
    assert (
        count_log_scans(spark, lambda: production.campaign_oee(spark, awkward_dir)) == 1
    )


def test_temperature_and_failure_facts_share_one_readings_scan(spark, awkward):
    # Synthetic questions with one intent each.
    rows = [(1, END, "Qual a temperatura?"), (2, END, "Quantas falhas?")]
    questions_df = make_df(
        spark, rows, "question_id bigint, asked_at timestamp_ntz, question string"
    )
    assert collect_column(explode_question_intents(questions_df), "intent") == [
        "failure_summary",
        "temperature",
    ]
    assert (
        count_log_scans(spark, lambda: build_fact_context(questions_df, awkward)) == 1
    )


@pytest.mark.parametrize(
    "name",
    ["failure_summary", "top_vibrations", "area_rollup", "hourly_label_table"],
)
def test_readings_are_aggregated_before_first_shuffle_without_broadcast(
    spark, awkward_dir, large_cluster, name
):
    plan_above_scan, _ = executed_plans(spark, name, awkward_dir).split(
        "FileScan parquet [time"
    )
    assert "HashAggregate" in plan_above_scan.rpartition("Exchange ")[2]


def test_machine_filter_avoids_shuffle_when_fleet_exceeds_broadcast_threshold(
    spark, awkward, capsys
):
    extra_tags_df = spark.range(10**6).selectExpr(
        "md5(string(id)) AS tag_name", "2L AS location_id"
    )
    readings_df = awkward.readings.unionByName(
        extra_tags_df.selectExpr("tag_name AS tag"), allowMissingColumns=True
    )
    fleet = Plant(
        readings_df,
        awkward.tags.unionByName(extra_tags_df, allowMissingColumns=True),
        awkward.locations,
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        for plant, expect_shuffle in ((fleet, True), (fleet.machine(3), False)):
            labelled_readings(plant).explain()
            assert ("Exchange hash" in capsys.readouterr().out) == expect_shuffle
