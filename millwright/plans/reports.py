"""Operational reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from millwright.analytics import reports
from millwright.sources.plant import Plant
from millwright.sources.schemas import read_input


def machine_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all machines by name, with their sensor counts.

    One row per machine, including machines with no sensors, which would otherwise go unreported.
    """
    locations = read_input(spark, data_dir, "locations")
    tags = read_input(spark, data_dir, "sensor_tags")
    return reports.list_machines(locations, tags)


def sensor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all registered sensors by location and name.

    One row per tag. Check this inventory when a signal is missing from a report.
    """
    locations = read_input(spark, data_dir, "locations")
    tags = read_input(spark, data_dir, "sensor_tags")
    return reports.list_sensors(locations, tags)


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by critical failures over the last 30 days.

    One row per reporting location, with counts of failure, anomaly and warning readings. Shows where
    maintenance effort is needed most.
    """
    return reports.failure_summary(Plant.from_folder(spark, data_dir))


def top_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by peak temperature over the last week and assign an alert level.

    One row per location with a temperature reading. Above 230 degrees Celsius needs attention; above 250 is critical.
    """
    return reports.top_temperatures(Plant.from_folder(spark, data_dir))


def top_vibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by peak vibration over the last week.

    One row per location with a vibration reading. High vibration is usually the first sign of mechanical wear.
    """
    return reports.top_vibrations(Plant.from_folder(spark, data_dir))


def week_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest failure and anomaly readings from the last week.

    Each row also has the count of critical readings in the result and in the whole week, so the total is visible
    despite the row limit.
    """
    return reports.week_failures(Plant.from_folder(spark, data_dir))


def machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor type at each location.

    One row per location and label. `in_newest_30` distinguishes current values from stale ones left by sensors that
    have stopped reporting.
    """
    return reports.get_machine_status(Plant.from_folder(spark, data_dir))


def machine_status_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON snapshot of each location's current status for dashboards.

    The document maps each label in the location's latest readings to its value, unit and condition.
    """
    return reports.build_machine_snapshots(machine_status(spark, data_dir)).withColumn(
        "sensors", to_json("sensors")
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the last 30 days by machine, area and fleet.

    One row per machine, one per area and one grand total, with failure counts, temperatures and peak vibration, for
    managers at each level.
    """
    return reports.area_rollup(Plant.from_folder(spark, data_dir))


def subtree_failure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines, readings and failures in the subtree of each site, area and section.

    One row per location, with its root and depth. The hierarchy can be arbitrarily deep, and a cycle is counted once
    instead of failing the report.
    """
    return reports.compute_subtree_failure_totals(Plant.from_folder(spark, data_dir))
