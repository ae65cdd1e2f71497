"""Test data skipping on a readings table of 30 daily files with 24 readings each."""

from collections.abc import Iterator
from unittest import mock

import pyarrow.parquet as pq
import pytest

from millwright import Plant
from millwright.analytics.reports import top_temperatures
from tests.building import arrow_table, at, collect_column, make_single_machine_plant
from tests.comparing import count_scanned_rows


def make_day_readings(day: int) -> list[tuple]:
    return [
        (
            at(days=day, hours=hour),
            "temperature",
            day,
            "normal",
            at(days=day, hours=hour),
        )
        for hour in range(24)
    ]


LATE_READINGS = [(at(days=3), "temperature", 5, "normal", at(days=40))]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    (tmp_path / "readings.parquet").mkdir()
    for day in range(30):
        pq.write_table(
            arrow_table(make_day_readings(day), "readings"),
            tmp_path / "readings.parquet" / f"{day}.parquet",
        )
    plant = make_single_machine_plant(spark, make_day_readings(0))
    pq.write_table(plant.tags.toArrow(), tmp_path / "sensor_tags.parquet")
    pq.write_table(plant.locations.toArrow(), tmp_path / "locations.parquet")
    return str(tmp_path)


@pytest.fixture
def scans() -> Iterator[list[int]]:
    """Record how many rows a scan of the plant's readings reads each time `Plant.sensors` is accessed."""
    row_counts = []
    original_sensors = Plant.sensors.func

    def sensors_spy(plant: Plant):
        row_counts.append(count_scanned_rows(plant.readings.select("*")))
        return original_sensors(plant)

    with mock.patch.object(Plant, "sensors", property(sensors_spy)):
        yield row_counts


def test_weekly_report_scans_only_files_in_date_range(spark, folder, scans):
    plant = Plant.from_folder(spark, folder)
    assert collect_column(top_temperatures(plant), "min_value") == [22]
    assert collect_column(top_temperatures(plant.as_of(at(days=10))), "min_value") == [
        3
    ]
    assert set(scans) == {8 * 24}
