"""Operational reports: equipment inventory, failures, peak sensor values and current machine status."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from millwright.functions.numbers import finite_or_null, zero_if_null
from millwright.functions.rules import lookup_value
from millwright.functions.sensors import has_label, temperature_alert
from millwright.functions.states import known_info, reports_state, severity_counts
from millwright.functions.tallies import (
    count_readings,
    has_value,
    mean_value,
    merged,
    peak_value,
)
from millwright.functions.text import is_blank
from millwright.operators.hierarchy import subtree_totals
from millwright.operators.joins import join_master
from millwright.operators.ranking import with_row_number
from millwright.operators.sizes import fits_broadcast
from millwright.sources.plant import Plant, in_period
from millwright.sources.scratch import materialize

# Number of most recent readings in a machine's snapshot.
SNAPSHOT_SIZE = 30

# Default lookback periods for the reports.
MONTH_DAYS = 30
WEEK_DAYS = 7


class RecentAggregates(NamedTuple):
    """Partial aggregates for `rank_failures` (last month, all labels) and `rank_peaks` (last week, one label)."""

    month: DataFrame
    week_of_label: DataFrame


def list_machines(locations: DataFrame, tags: DataFrame) -> DataFrame:
    """List all machines, numbered in name order, with their total and critical sensor counts."""
    tag_counts = tags.groupBy("location_id").agg(
        count("*").alias("tag_count"), count_if("is_critical").alias("critical_tags")
    )
    machines = locations.filter("is_machine").select(
        "location_id", "location_name", "equipment_code"
    )
    df = machines.join(tag_counts, "location_id", "left").fillna(
        0, ["tag_count", "critical_tags"]
    )
    return with_row_number(df, asc_nulls_last("location_name"), asc("location_id"))


def list_sensors(locations: DataFrame, tags: DataFrame) -> DataFrame:
    """List all registered sensors, numbered in location and name order, with the location name where available."""
    df = tags.join(
        locations.select("location_id", "location_name"), "location_id", "left"
    ).select(
        "tag_name",
        "location_id",
        "location_name",
        "description",
        "label",
        "unit",
        "is_critical",
    )
    return with_row_number(df, asc_nulls_last("location_id"), asc("tag_name"))


def aggregate_recent_readings(plant: Plant, label: str) -> RecentAggregates:
    """Aggregate the last month of readings in one pass, materializing a few rows per location for reports to reuse."""
    this_week = in_period(plant.days_ago(WEEK_DAYS), None).alias("this_week")
    matches_week_and_label = (col("this_week") & has_label(label)).alias("is_chosen")
    partial_aggs = plant.last_days(MONTH_DAYS).tallies(known_info(), this_week)
    month_aggs = materialize(
        partial_aggs.groupBy("location_id", "info", matches_week_and_label).agg(
            *merged()
        )
    )
    return RecentAggregates(month_aggs, month_aggs.filter("is_chosen"))


def failure_summary(
    plant: Plant, days: int = MONTH_DAYS, shown: int | None = None
) -> DataFrame:
    """Rank locations by critical failures over the last `days` days, including anomaly and warning counts.

    Set `shown` to return only the top N locations and avoid sorting the entire fleet.
    """
    return rank_failures(plant, plant.last_days(days).tallies(known_info()), shown)


def rank_failures(
    plant: Plant, partial_aggs: DataFrame, shown: int | None = None
) -> DataFrame:
    """Compute the `failure_summary` ranking from partial aggregates with `location_id` and `info` columns."""
    counts = plant.named(partial_aggs.groupBy("location_id").agg(*severity_counts()))
    sort_cols = desc("critical_failures"), asc("location_id")
    if shown is None:
        return with_row_number(counts, *sort_cols)
    return (
        counts.orderBy(*sort_cols)
        .limit(shown)
        .withColumn("place", count("*").over(Window.orderBy(*sort_cols)))
    )


def rank_locations_by_peak(
    plant: Plant, label: str, days: int = WEEK_DAYS
) -> DataFrame:
    """Rank locations by their maximum value for the given sensor label over the last `days` days."""
    return rank_peaks(plant, plant.last_days(days).with_labels(label).tallies())


def rank_peaks(plant: Plant, partial_aggs: DataFrame) -> DataFrame:
    """Compute the `rank_locations_by_peak` ranking from partial aggregates with a `location_id` column."""
    location_stats = (
        partial_aggs.filter(has_value())
        .groupBy("location_id")
        .agg(mean_value().alias("mean_value"), *merged("max_value", "min_value"))
    )
    return with_row_number(
        plant.named(location_stats), desc("max_value"), asc("location_id")
    )


def top_temperatures(plant: Plant, days: int = WEEK_DAYS) -> DataFrame:
    """Rank locations by peak temperature and add each peak's alert level."""
    return with_temperature_alert(rank_locations_by_peak(plant, "temperature", days))


def with_temperature_alert(peaks: DataFrame) -> DataFrame:
    """Add each peak's `alert` level to a temperature ranking."""
    alert = coalesce(temperature_alert(col("max_value")), lit("normal")).alias("alert")
    return peaks.select(
        "location_id",
        "location_name",
        "mean_value",
        "max_value",
        "min_value",
        alert,
        "place",
    )


def top_vibrations(plant: Plant, days: int = WEEK_DAYS) -> DataFrame:
    """Rank locations by peak vibration."""
    return rank_locations_by_peak(plant, "vibration", days).drop("min_value")


def week_failures(plant: Plant, days: int = WEEK_DAYS, shown: int = 30) -> DataFrame:
    """Return the latest failure and anomaly readings, with critical counts for those rows and for the whole period."""
    filtered_plant = plant.last_days(days).where(
        reports_state("failure", "pre_failure")
    )
    is_critical = reports_state("failure")
    sort_cols = [desc("time"), asc("tag"), asc("info"), desc_nulls_last("value")]
    # These unpartitioned windows run after the limit, so they process at most `shown` rows.
    rank_window = Window.orderBy(*sort_cols)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filtered_plant.located.withColumn("value", finite_or_null())
        .orderBy(*sort_cols)
        .limit(shown)
        .select(
            row_number().over(rank_window).cast("long").alias("place"),
            *("time", "location_id", "location_name", "tag", "info", "value", "unit"),
            count_if(is_critical).over(unbounded_window).alias("shown_critical"),
            filtered_plant.tallies(known_info())
            .agg(count_readings(is_critical))
            .scalar()
            .alias("total_critical"),
        )
    )


def get_machine_status(
    plant: Plant, machine_id: int | None = None, machine_name: str | None = None
) -> DataFrame:
    """Return the latest reading per location and sensor label, optionally filtered by machine ID or name.

    `in_newest_30` is true if the reading is in the location's current snapshot and false if it is stale.
    """
    labelled_plant = plant.machine(machine_id, machine_name).with_tags(
        ~is_blank("label")
    )
    # A reading can only be in its location's latest N if it is also in the latest N for its own label.
    # Spark also applies this limit before the shuffle, so a high-frequency sensor cannot skew its location's partition.
    candidates = _keep_latest_readings(
        _get_recent_readings(labelled_plant), "location_id", "label"
    )
    latest = (
        with_recency_rank(
            candidates.withColumn("is_latest", col("recency") == 1), "location_id"
        )
        .withColumn("in_newest_30", col("recency") <= SNAPSHOT_SIZE)
        .withColumn(
            "last_update", F.max("time").over(Window.partitionBy("location_id"))
        )
        .filter("is_latest")
        .select(
            "location_id",
            "label",
            "time",
            "tag",
            "value",
            "unit",
            "info",
            "in_newest_30",
            "last_update",
        )
    )
    return plant.named(latest)


def build_machine_snapshots(status: DataFrame) -> DataFrame:
    """Aggregate `get_machine_status` output to one row per location, with its snapshot as a label-to-reading map."""
    entry = struct("label", struct("value", "unit", "info"))
    return (
        status.filter("in_newest_30")
        .groupBy("location_id", "location_name", "last_update")
        .agg(map_from_entries(sort_array(collect_list(entry))).alias("sensors"))
    )


def area_rollup(plant: Plant, days: int = 30) -> DataFrame:
    """Roll up failures, temperatures and vibrations over the last `days` days by machine, direct parent and fleet."""
    is_temperature = has_label("temperature")
    per_machine = (
        plant.last_days(days)
        .machines()
        .tallies(known_info())
        .groupBy("location_id")
        .agg(
            *severity_counts(),
            F.sum(when(is_temperature, col("finite_sum"))).alias("temperature_sum"),
            F.sum(when(is_temperature, col("finite_count"))).alias("temperature_count"),
            peak_value(is_temperature).alias("max_temperature"),
            peak_value(has_label("vibration")).alias("max_vibration"),
        )
    )
    areas = plant.locations.select(col("location_id").alias("area_id"))
    parents = plant.locations.select("location_id", "parent_id")
    return (
        per_machine.join(parents, "location_id")
        .join(areas, col("parent_id") == col("area_id"), "left")
        .rollup("area_id", "location_id")
        .agg(
            lookup_value(grouping_id(), {0: "machine", 1: "area"}, "total").alias(
                "level"
            ),
            count("*").alias("machines"),
            *(
                F.sum(name).alias(name)
                for name in ("critical_failures", "anomalies", "warnings")
            ),
            try_divide(F.sum("temperature_sum"), F.sum("temperature_count")).alias(
                "mean_temperature"
            ),
            *(F.max(name).alias(name) for name in ("max_temperature", "max_vibration")),
        )
        .select(
            *(
                "level",
                "area_id",
                "location_id",
                "machines",
                "critical_failures",
                "anomalies",
                "warnings",
            ),
            *("mean_temperature", "max_temperature", "max_vibration"),
        )
    )


def compute_subtree_failure_totals(plant: Plant) -> DataFrame:
    """Return each location's root and depth, plus machine, reading and failure totals for it and its descendants."""
    per_tag = plant.readings.groupBy("tag").agg(
        count("*").alias("reading_count"),
        count_if(reports_state("failure")).alias("critical_failures"),
    )
    count_cols = ("reading_count", "critical_failures")
    per_location = (
        per_tag.join(plant.tags, col("tag") == col("tag_name"))
        .groupBy("location_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    nodes = plant.locations.join(per_location, "location_id", "left").select(
        "location_id",
        "parent_id",
        zero_if_null(col("is_machine").cast("long")).alias("machines"),
        *(zero_if_null(name).alias(name) for name in count_cols),
    )
    return subtree_totals(nodes, "location_id", "parent_id", ("machines", *count_cols))


def with_recency_rank(df: DataFrame, *keys: str) -> DataFrame:
    """Add a `recency` row number per key, newest first. Ties are broken by tag, value descending, then info."""
    recency_window = Window.partitionBy(*keys).orderBy(
        desc("time"), asc("tag"), desc_nulls_last("value"), asc_nulls_last("info")
    )
    return df.withColumn("recency", row_number().over(recency_window))


def _keep_latest_readings(df: DataFrame, *keys: str) -> DataFrame:
    return with_recency_rank(df, *keys).filter(col("recency") <= SNAPSHOT_SIZE)


def _get_recent_readings(plant: Plant) -> DataFrame:
    """Join readings to sensor and location metadata, pruning most rows too old to affect any label's status."""
    readings = plant.readings.withColumn("value", finite_or_null())
    if not fits_broadcast(plant.sensors):
        return join_master(_keep_latest_readings(readings, "tag"), plant.sensors, "tag")
    # Rows older than the latest reading of a location's stalest label are unused. This cutoff is cheaper than a sort.
    sensors = (
        join_master(
            plant.located.groupBy("tag").agg(F.max("time").alias("last_time")),
            plant.sensors,
            "tag",
        )
        .withColumn(
            "last_time",
            F.max("last_time").over(Window.partitionBy("location_id", "label")),
        )
        .withColumn(
            "horizon", F.min("last_time").over(Window.partitionBy("location_id"))
        )
    )
    return readings.join(broadcast(sensors), "tag").filter(
        col("time") >= col("horizon")
    )
