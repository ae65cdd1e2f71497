"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from millwright.analytics import quality
from millwright.sources.plant import Plant
from millwright.sources.schemas import read_input


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with no sensor, sensors with no location or readings, and locations with a missing parent.

    One row per problem and affected entity. The joins in all other reports silently drop these records, so this
    query shows what they exclude.
    """
    return quality.find_orphan_references(Plant.from_folder(spark, data_dir))


def tag_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sensor by signal type and report its data volume.

    One row per registered tag. The type determines how a signal is processed: counters are differenced and analog
    values are averaged.
    """
    return quality.classify_tag_kinds(
        read_input(spark, data_dir, "sensor_tags"),
        read_input(spark, data_dir, "readings"),
    )


def leakage_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which sensors are excluded from models and which get lag and rate features.

    One row per registered tag. Output and counters drop as a result of a failure, so using them as features would
    cause target leakage.
    """
    return quality.classify_tag_roles(read_input(spark, data_dir, "sensor_tags"))


def info_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log by reported condition.

    One row per distinct `info` value. Misspelt conditions are listed separately here because they are treated as
    unknown everywhere else.
    """
    return quality.compute_info_distribution(read_input(spark, data_dir, "readings"))


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor's history to find dead, stuck and stale sensors.

    One row per tag in the log, registered or not, with its data volume, time range, staleness and value spread.
    """
    return quality.profile_sensors(read_input(spark, data_dir, "readings"))


def minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive minutes in which a location has no readings.

    One row per gap to backfill from the plant. A gap that extends to the present is marked as ongoing.
    """
    return quality.minute_gaps(Plant.from_folder(spark, data_dir))


def sampling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how closely each periodic sensor follows its sampling period.

    One row per tag, counting the intervals that are too fast, on time or too slow. Helps find overloaded or
    misconfigured pollers.
    """
    return quality.sampling_cadence(Plant.from_folder(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting sensors, locations and sensor-minutes per day and trailing week.

    One row per day. Sketches make this cheap enough to run often, and a drop shows that part of the fleet has
    stopped reporting.
    """
    return quality.estimate_daily_coverage(Plant.from_folder(spark, data_dir))


def sku_margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each product's margin and identify the effective catalogue row for each product code.

    One row per catalogue row. Prices are entered manually, and campaign margins depend on them.
    """
    return quality.sku_margin_check(read_input(spark, data_dir, "skus"))
