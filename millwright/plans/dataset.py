"""Queries that build and maintain the training dataset.

The refresh and repair queries replay the last week: they build the dataset from the log as of a week ago, then
update it from the current log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millwright.analytics import dataset
from millwright.analytics.readings import pivot_label_means
from millwright.jobs import dataset as jobs
from millwright.jobs import export
from millwright.plans.staging import with_dataset
from millwright.sources.plant import Plant, in_period
from millwright.sources.schemas import read_input
from millwright.sources.warehouse import Warehouse

REPLAYED_DAYS = 7


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's size, time range and class balance.

    One row, computed without building the dataset. Use it before training to check that there are enough positive
    examples.
    """
    return dataset.summarize_dataset(
        Plant.from_folder(spark, data_dir).last_days(dataset.HISTORY_DAYS)
    )


def dataset_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the labelled 10-minute dataset for the last 90 days.

    One row per window, location and registered tag, with the tag's mean (0 if missing) and the window's labels. All
    features and models derive from this table. A CSV copy is written alongside it.
    """
    warehouse = Warehouse.temporary(spark)
    jobs.build_dataset(Plant.from_folder(spark, data_dir), warehouse)
    return warehouse.dataset.read()


def dataset_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset after an initial load as of a week ago and an incremental refresh.

    The refresh reads the log only from the latest stored window onwards, which keeps frequent refreshes cheap.
    Late-arriving readings for older windows are not picked up until a repair runs.
    """
    plant = Plant.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    last_run = plant.days_ago(REPLAYED_DAYS)
    jobs.refresh_dataset(plant.loaded_by(last_run), warehouse, end=last_run)
    jobs.refresh_dataset(plant, warehouse)
    return warehouse.dataset.read()


def dataset_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a full-history dataset built a week ago, and return the rewritten rows.

    One row per tag for each window containing a reading loaded since the build, with the old and new values.
    """
    plant = Plant.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.store_dataset(
        plant.loaded_by(plant.days_ago(REPLAYED_DAYS)), warehouse, days=None
    )
    return jobs.repair_dataset(plant, warehouse)


def dataset_merge_new_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last two weeks, with vibration instead of flow, into a wide table stored a week ago.

    Sensors are added and removed over time, so the merged schema keeps the columns of both tables. For overlapping
    windows, the new row fully replaces the stored one. `origin` identifies each row's source.
    """
    plant = Plant.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stored = pivot_label_means(
        plant.before(plant.midnight(REPLAYED_DAYS)), ("temperature", "pressure", "flow")
    )
    updates = pivot_label_means(
        plant.between(plant.midnight(2 * REPLAYED_DAYS)),
        ("temperature", "pressure", "vibration"),
    )
    warehouse.wide_dataset.replace(stored.withColumn("origin", lit("stored")))
    merged = jobs.merge_wide_dataset(
        updates.withColumn("origin", lit("new")), warehouse
    )
    return merged.select(
        "window_start",
        "location_id",
        "temperature",
        "pressure",
        "flow",
        "vibration",
        "origin",
    )


def ingest_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to a copy of the log, refresh the dataset and return the rows written.

    Schedule this job after every load. The result starts at the high-water mark, the latest window before the run.
    """
    plant = Plant.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.readings.load(plant.readings)
    jobs.store_dataset(plant, warehouse)
    high_water_mark = warehouse.dataset.newest()
    jobs.ingest_and_refresh(
        read_input(spark, data_dir, "inbound_readings"),
        plant.tags,
        plant.locations,
        warehouse,
    )
    return warehouse.dataset.read().filter(
        in_period(high_water_mark, None, "window_start")
    )


def dataset_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one wide CSV table per location, then read the files back and profile their sensor columns.

    One row per location and sensor column, with its position, row count, range and mean. The files are intended for
    spreadsheets and single-node tools.
    """
    warehouse = with_dataset(Plant.from_folder(spark, data_dir))
    export.export_wide(warehouse)
    return export.describe_export(warehouse)
