"""State episode, downtime and maintenance queries."""

from pyspark.sql import DataFrame, SparkSession

from millwright.analytics import reliability
from millwright.sources.plant import Plant


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each location's history into episodes of constant state.

    One row per episode, with its start, end and duration. Availability and all other reliability metrics are derived
    from these episodes.
    """
    return reliability.state_episodes(Plant.from_folder(spark, data_dir))


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily downtime and availability.

    One row per machine and day. Episodes are split at midnight, so a long stop counts towards every day it spans.
    """
    return reliability.daily_availability(Plant.from_folder(spark, data_dir))


def reliability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each machine's stops, mean time between failures (MTBF) and mean time to repair (MTTR).

    One row per machine, with breakdowns and planned stops reported separately. These are the maintenance KPIs.
    """
    return reliability.reliability_summary(Plant.from_folder(spark, data_dir))


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failure was preceded by a warning, and with what lead time.

    One row per failure. The lead time is how long a crew would have had to prevent it.
    """
    return reliability.warning_lead_times(Plant.from_folder(spark, data_dir))


def maintenance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machines whose latest state requires maintenance.

    One row per machine in failure or pre-failure, with the time spent in that state and the number of failures since
    its last service.
    """
    return reliability.maintenance_worklist(Plant.from_folder(spark, data_dir))


def criticality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machines by today's failures, warnings and minimum health.

    One row per machine that reported today. The rank gives the inspection priority.
    """
    return reliability.criticality_ranking(Plant.from_folder(spark, data_dir))
