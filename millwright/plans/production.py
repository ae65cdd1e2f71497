"""Production output, campaign and shift queries."""

from pyspark.sql import DataFrame, SparkSession

from millwright.analytics import production
from millwright.sources.plant import Plant
from millwright.sources.schemas import read_input


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to per-sample deltas.

    One row per tag and timestamp. Deltas can be summed over any period, and a counter reset never makes them negative.
    """
    return production.counter_increases(Plant.from_folder(spark, data_dir))


def production_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily output and lifetime running total.

    One row per location and day with output. The running total keeps accumulating across counter resets.
    """
    return production.compute_production_running_total(
        Plant.from_folder(spark, data_dir)
    )


def sku_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the production campaigns on each line.

    One row per run of the same product code. Runs under 8 or over 72 hours are flagged for planners.
    """
    return production.sku_campaigns(Plant.from_folder(spark, data_dir))


def setup_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every product changeover, with the previous and next product.

    One row per changeover. Changeovers produce no output, so durations outside 30 to 180 minutes are flagged.
    """
    return production.find_setup_intervals(Plant.from_folder(spark, data_dir))


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's output, rejects, margin and temperature offset.

    One row per campaign, showing what it earned and whether it ran at the product's target temperature.
    """
    return production.compute_campaign_results(
        Plant.from_folder(spark, data_dir), read_input(spark, data_dir, "skus")
    )


def campaign_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's overall equipment effectiveness (OEE).

    One row per campaign, broken down into availability, performance and quality to show the largest source of loss.
    """
    return production.compute_campaign_oee(
        Plant.from_folder(spark, data_dir), read_input(spark, data_dir, "skus")
    )


def shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each machine's work shifts for the shift handover.

    One row per machine, day and shift, with output, minutes in abnormal states, and peak temperature and
    vibration.
    """
    return production.shift_report(Plant.from_folder(spark, data_dir))
