"""Test small examples against hand-calculated results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from millwright.analytics import condition, production, quality, readings, reports
from millwright.analytics.dataset import build_dataset_rows
from millwright.functions.clock import calendar_columns
from millwright.functions.sensors import temperature_alert
from millwright.functions.states import CYCLE_ORIGIN, cycle_phase
from millwright.functions.text import slugify
from tests.building import (
    at,
    collect_column,
    make_df,
    make_single_machine_plant,
    collect_tuples,
)


def make_series(spark, *values):
    rows = [
        ("temp", at(minutes=10 * step), 1, value) for step, value in enumerate(values)
    ]
    return make_df(
        spark,
        rows,
        "tag string, window_start timestamp_ntz, location_id bigint, value double",
    )


def approx_in_time_order(df, column_name):
    return pytest.approx(collect_column(df, column_name, "window_start"), abs=1e-6)


def test_state_ties_are_broken_alphabetically(spark):
    info_values = ["normal", "critical_failure", "critical_failure", "normal"]
    plant = make_single_machine_plant(
        spark,
        [(at(minutes=n), "flow", float(n), info) for n, info in enumerate(info_values)],
    )
    assert collect_tuples(
        build_dataset_rows(plant), "value", "is_failure", "machine_state"
    ) == [(1.5, 1, "failure")]


def test_calendar_columns_encode_shifts(spark):
    hours_df = make_df(
        spark,
        [(at(hours=hour),) for hour in (0, 5, 6, 13, 14, 21, 22, 23)],
        "time timestamp_ntz",
    )
    calendar_df = hours_df.withColumns(calendar_columns("time"))
    assert collect_column(calendar_df, "shift_encoded", "time") == [
        0,
        0,
        1,
        1,
        3,
        3,
        2,
        2,
    ]
    assert collect_column(calendar_df, "is_night", "time") == [1, 1, 0, 0, 0, 0, 1, 1]
    assert set(collect_column(calendar_df, "day_of_week")) == {0}


def test_wear_cycle_phase_boundaries(spark):
    phases = {
        -1: "recovery",
        -0.5: "normal",
        167.9: "normal",
        168: "degrading",
        203: "degrading",
        204: "pre_failure",
    }
    phases |= {
        220.9: "pre_failure",
        221: "failure",
        228: "maintenance",
        235: "maintenance",
        236: "recovery",
    }
    times_df = make_df(
        spark,
        [(CYCLE_ORIGIN + timedelta(hours=hours),) for hours in phases],
        "time timestamp_ntz",
    )
    assert collect_column(
        times_df.withColumn("phase", cycle_phase(col("time"))), "phase", "time"
    ) == list(phases.values())


def test_temperature_alert_thresholds_are_exclusive(spark):
    peaks_df = make_df(spark, [(230,), (230.1,), (250,), (250.1,)], "peak double")
    alerts_df = peaks_df.withColumn("alert", temperature_alert(col("peak")))
    assert collect_column(alerts_df, "alert", "peak") == [
        None,
        "attention",
        "attention",
        "critical",
    ]


def test_values_between_bands_are_classified_as_none(spark):
    plant = make_single_machine_plant(
        spark, [(at(), "temperature", value) for value in (65, 65.5, 66, 89, 90)]
    )
    counts = dict(collect_tuples(condition.state_bands(plant), "band", "reading_count"))
    assert counts == {"normal": 1, "degrading": 1, "failure": 1, "none": 2}


def test_minute_gaps_include_closed_and_ongoing_gaps(spark):
    plant = make_single_machine_plant(
        spark, [(at(seconds=12), "flow"), (at(minutes=3, seconds=40), "flow")]
    )
    gaps_df = quality.minute_gaps(plant.as_of(at(minutes=5, seconds=1)))
    assert collect_tuples(gaps_df, "gap_start", "missing_minutes", "is_ongoing") == [
        (at(minutes=1), 2, False),
        (at(minutes=4), 2, True),
    ]


def test_recurring_sku_starts_new_campaign(spark):
    plant = make_single_machine_plant(
        spark,
        [(at(hours=n), "current_sku", sku) for n, sku in enumerate([1, 1, 2, 2, 1])],
    )
    assert collect_tuples(
        production.sku_campaigns(plant), "start_time", "sku_code", "hours"
    ) == [
        (at(), 1, 1),
        (at(hours=2), 2, 1),
        (at(hours=4), 1, 0),
    ]


def test_counter_decrease_is_treated_as_reset(spark):
    plant = make_single_machine_plant(
        spark,
        [(at(days=n), "runtime", count) for n, count in enumerate([5, 9, 12, 2, 6])],
    )
    assert collect_column(production.counter_increases(plant), "increase", "time") == [
        None,
        4,
        3,
        2,
        4,
    ]


def test_labelled_readings_applies_time_range_and_limit(spark):
    plant = make_single_machine_plant(
        spark, [(at(hours=n), "flow", n) for n in (4, 3, 2, 1, 0)]
    )
    assert collect_column(
        readings.labelled_readings(plant, at(hours=1), at(hours=3)), "value"
    ) == [1, 2, 3]
    assert collect_column(
        readings.labelled_readings(plant, start=at(hours=1), limit=2), "value"
    ) == [1, 2]


def test_reports_can_run_as_of_an_earlier_time(spark):
    plant = make_single_machine_plant(
        spark, [(at(days=n), "vibration", n) for n in (0, 1, 8, 20)]
    )
    assert collect_tuples(reports.top_vibrations(plant), "mean_value") == [(20,)]
    assert collect_tuples(
        reports.top_vibrations(plant.as_of(at(days=8))), "mean_value"
    ) == [(4.5,)]
    assert reports.top_vibrations(plant.as_of(datetime(2030, 1, 1))).isEmpty()


@pytest.mark.parametrize("days_silent", [0, 30])
def test_plant_now_is_latest_timestamp_for_fresh_and_stale_data(spark, days_silent):
    latest_time = datetime.now() - timedelta(days_silent)
    assert (
        make_single_machine_plant(
            spark, [(latest_time - timedelta(days), "flow") for days in (9, 0, 1)]
        ).now
        == latest_time
    )


def test_machine_filter_applies_to_sensor_level_reports(awkward):
    drift_tags = set(collect_column(condition.sensor_drift(awkward.machine(6)), "tag"))
    assert drift_tags == {"M6.flow", "M6.vibration", "M6.current", "M6.level"}


def test_machine_status_filters_by_id_or_name(awkward):
    all_status_df = reports.get_machine_status(awkward)
    assert collect_tuples(
        reports.get_machine_status(awkward, machine_id=4)
    ) == collect_tuples(all_status_df.filter("location_id = 4"))
    assert set(
        collect_column(
            reports.get_machine_status(awkward, machine_name="Caldeira 1"),
            "location_id",
        )
    ) == {3, 7}
    assert reports.get_machine_status(awkward, machine_name="x' OR '1'='1").isEmpty()


def test_machine_snapshot_includes_only_recent_readings(spark):
    flow_readings = [(at(minutes=n), "flow", n, "normal") for n in range(2, 31)]
    plant = make_single_machine_plant(
        spark,
        [(at(), "level", 1), (at(minutes=1), "pressure", float("nan")), *flow_readings],
    )
    (snapshot,) = reports.build_machine_snapshots(
        reports.get_machine_status(plant)
    ).collect()
    assert snapshot.last_update == at(minutes=30)
    assert snapshot.sensors == {
        "flow": (30, None, "normal"),
        "pressure": (None, None, None),
    }


def test_slugs_are_safe_file_names(spark):
    names_df = make_df(spark, [("Centrífuga de Óleo 2",), ("../A/b",)], "name string")
    assert collect_tuples(names_df.select(slugify("name").alias("slug"))) == [
        ("___a_b",),
        ("centrífuga_de_óleo_2",),
    ]
