"""Queries for ingesting and exploring the sensor log."""

from pyspark.sql import DataFrame, SparkSession

from millwright.analytics import readings
from millwright.jobs import ingest
from millwright.sources.plant import Plant
from millwright.sources.schemas import read_input
from millwright.sources.warehouse import Warehouse


def labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its sensor, location, machine state and training labels.

    This is the view analysts query. Readings from unknown sensors or locations are dropped, and duplicates are kept.
    """
    return readings.labelled_readings(Plant.from_folder(spark, data_dir))


def sensor_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor to 10-minute, hourly and daily aggregates.

    One row per grain, tag and window, with the count, mean, min and max of its finite readings. Intended for charts
    over long time ranges.
    """
    return readings.sensor_rollups(read_input(spark, data_dir, "readings"))


def hourly_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per location and hour, with one column per sensor type.

    All machines share the same schema, including the training labels and the most frequent state, so the fleet can
    be compared or modelled in one table.
    """
    return readings.build_label_table(Plant.from_folder(spark, data_dir))


def on_change_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode discrete signals, keeping only value changes.

    One row per change of a flag or product code, with the previous value and the number of samples in the run.
    This preserves the signal while using far less storage.
    """
    return readings.find_value_changes(Plant.from_folder(spark, data_dir))


def inbound_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploads into valid and quarantined rows, and report row counts for each upload.

    One row per upload and outcome. The counts reconcile with the input, so senders can account for every row.
    """
    return ingest.ingest_uploads(
        *_read_upload_inputs(spark, data_dir), Warehouse.temporary(spark)
    )


def readings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to a copy of the log and return the inserted rows.

    A minute with any reading in the log is treated as already loaded, so resending an upload is
    idempotent.
    """
    return ingest.append_readings(
        *_read_upload_inputs(spark, data_dir), _copy_log_to_warehouse(spark, data_dir)
    ).rows


def readings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in a copy of the log from the uploads and return the inserted samples.

    One row per tag and minute that had no reading. Unlike an append, this fills a gap for one sensor even when other
    sensors already have readings for that minute.
    """
    return ingest.backfill_readings(
        *_read_upload_inputs(spark, data_dir), _copy_log_to_warehouse(spark, data_dir)
    )


def readings_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log by sensor and timestamp, keeping the most recently loaded row.

    Each row records the number of copies and whether they conflicted, so corrections remain traceable.
    """
    return ingest.compact_readings(
        read_input(spark, data_dir, "readings"), Warehouse.temporary(spark)
    )


def _read_upload_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "inbound_readings"), read_input(
        spark, data_dir, "sensor_tags"
    )


def _copy_log_to_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.readings.load(read_input(spark, data_dir, "readings"))
    return warehouse
