"""Test production and reliability reports against hand-calculated results for one machine over one day."""

import json
from decimal import Decimal

import pytest

from millwright.analytics import condition, production
from millwright.plans import reports
from tests.building import at, make_df, make_single_machine_plant, collect_tuples

# Fields: hour, machine condition, SKU code, production counter, rejects counter, temperature.
DAY = [
    (0, "normal", 1, 0, 0, 50),
    (2, "warning_detected", 1, 1000, 10, 60),
    (3, "anomaly_detected", 1, 1500, 50, 70),
    (4, "critical_failure", 1, 1800, 90, 80),
    (5, "scheduled_maintenance", 1, 1800, 90, 20),
    (6, "normal", 1, 0, 90, 30),
    (10, "normal", 2, 1800, 180, 40),
    (11, "scheduled_maintenance", 2, 2100, 180, 40),
    (12, "critical_failure", 2, 2100, 180, 90),
    (13, "normal", 2, 2100, 180, 45),
    (15, "anomaly_detected", 2, 2700, 180, 75),
    (16, "anomaly_detected", 2, 3000, 180, 75),
]
LABELS = ("current_sku", "production", "rejects", "temperature")


@pytest.fixture(scope="module")
def plant(spark):
    return make_single_machine_plant(
        spark,
        [
            (at(hours=hour), *reading, info)
            for hour, info, *values in DAY
            for reading in zip(LABELS, values)
        ],
    )


@pytest.fixture(scope="module")
def skus(spark):
    """Return master data for SKU 1 (target 45 degrees, 10 units/min, cost 2, price 5). SKU 2 has no entry."""
    spec_schema = "id bigint, sku_code int, sku_name string, target_temperature int, ideal_speed int"
    pricing_schema = "raw_material_cost decimal(12,2), selling_price decimal(12,2)"
    return make_df(
        spark,
        [(1, 1, "Soja", 45, 10, Decimal(2), Decimal(5))],
        f"{spec_schema}, {pricing_schema}",
    )


def test_campaign_results(plant, skus):
    assert collect_tuples(
        production.compute_campaign_results(plant, skus).drop(
            "location_id", "start_time"
        )
    ) == [
        (1, "Soja", 3600, 180, 3420 * 5 - 3600 * 2, 50, 5),
        (2, None, 1200, 0, None, 65, None),
    ]


def test_campaign_oee(plant, skus):
    first, second = collect_tuples(
        production.compute_campaign_oee(plant, skus).drop("location_id", "start_time")
    )
    assert first == pytest.approx((1, 600, 480, 0.8, 0.75, 0.95, 0.57))
    assert second == pytest.approx((2, 360, 240, 2 / 3, None, 1, None))


def test_shift_report(plant):
    assert collect_tuples(
        production.shift_report(plant).drop("location_id", "day")
    ) == [
        ("madrugada", 5, 1, 2, 1800, 80, None),
        ("manha", 5, 1, 0, 2100, 90, None),
        ("tarde", 2, 0, 2, 900, 75, None),
    ]


def test_setup_intervals(spark):
    flags = {0: 0, 60: 1, 80: 1, 105: 0, 200: 1, 210: 0, 300: 1}
    readings = [
        (at(minutes=minute), "setup_change", flag) for minute, flag in flags.items()
    ]
    readings += [(at(), "current_sku", 1), (at(minutes=105), "current_sku", 2)]
    assert collect_tuples(
        production.find_setup_intervals(
            make_single_machine_plant(spark, readings)
        ).drop("location_id", "end_time")
    ) == [
        (at(minutes=60), 45, "normal", 1, 2),
        (at(minutes=200), 10, "short", 2, 2),
        (at(minutes=300), None, "open", 2, None),
    ]


def test_sensor_correlations(spark):
    signals = {"temperature": (1, 2, 3), "pressure": (1, 3, 2), "vacuum": (9, 6, 3)}
    signals |= {"vibration": (4, 4, 4), "current": (1, 2)}
    readings = [
        (at(minutes=10 * step), label, value, "normal")
        for label, values in signals.items()
        for step, value in enumerate(values)
    ]
    correlations = collect_tuples(
        condition.compute_sensor_correlations(
            make_single_machine_plant(spark, readings)
        ),
        "pair",
        "windows",
        "correlation",
    )
    assert correlations == [
        ("pressure_temperature", 3, pytest.approx(0.5)),
        ("vacuum_temperature", 3, pytest.approx(-1)),
        ("vibration_current", 2, None),
    ]


def test_status_cards_match_latest_sensor_values(spark, awkward_dir):
    cards = (
        reports.machine_status_cards(spark, awkward_dir)
        .select("location_id", "sensors")
        .collect()
    )
    actual = {
        (location_id, label): sensor.get("value")
        for location_id, sensors_json in cards
        for label, sensor in json.loads(sensors_json).items()
    }
    status_rows = (
        reports.machine_status(spark, awkward_dir).filter("in_newest_30").collect()
    )
    assert actual and actual == {
        (row.location_id, row.label): row.value for row in status_rows
    }
