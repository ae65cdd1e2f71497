"""Condition monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from millwright.analytics import condition
from millwright.sources.plant import Plant


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each analog sensor's drift from its healthy baseline.

    One row per tag and window, graded by severity. Gradual drift indicates wear or loss of calibration, but does not
    trigger fixed thresholds.
    """
    return condition.sensor_drift(Plant.from_folder(spark, data_dir))


def state_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analog readings by value band and reported state.

    One row per location, label, band and state. Frequent mismatches between band and state indicate that the bands
    do not suit the machine.
    """
    return condition.state_bands(Plant.from_folder(spark, data_dir))


def approx_state_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each sensor type and machine state.

    One row per label and state, with the range and three quantiles. Use these to define new value bands.
    """
    return condition.compute_state_quantiles(Plant.from_folder(spark, data_dir))


def alarm_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected alarm rates per location and state.

    Alarms that fire often in normal operation get ignored, and alarms that stay off during a failure are broken.
    """
    return condition.compute_alarm_rates(Plant.from_folder(spark, data_dir))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between physically related sensors in healthy and degraded windows.

    One row per location, regime and signal pair. A missing correlation suggests a faulty or mislabelled
    sensor.
    """
    return condition.compute_sensor_correlations(Plant.from_folder(spark, data_dir))


def cycle_phase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how closely reported states follow the nominal ten-day wear cycle.

    One row per location and phase. A poor match means that calendar-based maintenance does not suit the machine.
    """
    return condition.audit_cycle_phases(Plant.from_folder(spark, data_dir))


def info_from_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each location's condition message from its signals.

    One row per location and timestamp, flagging whether a reading reported the same message. Used to label readings
    with no condition and to audit the rest.
    """
    return condition.info_from_signals(Plant.from_folder(spark, data_dir))
