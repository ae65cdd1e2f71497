"""Views of the sensor log: labelled, deduplicated, downsampled and compressed."""

from datetime import datetime
from math import gcd, lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from millwright.functions.clock import (
    DEFAULT_WINDOW,
    floor_time,
    durations_to_microseconds,
    window_start,
)
from millwright.functions.numbers import finite_or_null, is_finite, zero_if_null
from millwright.functions.sensors import ANALOG_LABELS, DISCRETE_LABELS, has_label
from millwright.functions.states import (
    failure_labels,
    known_info,
    machine_state,
    state_counts,
    window_labels,
)
from millwright.functions.tallies import (
    has_value,
    mean_value,
    merged,
    reading_to_partial_aggregate,
)
from millwright.operators.partitions import repartition_by_size
from millwright.operators.reducing import reduce_within_partitions
from millwright.operators.timeline import SENSOR_SLICE_LENGTH, in_slices, find_runs
from millwright.sources.plant import Plant

GRAINS = {"10min": "10 minutes", "1h": "1 hour", "1d": "1 day"}


def labelled_readings(
    plant: Plant,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return readings enriched with sensor and location metadata, machine state and training labels.

    `start` and `end` are inclusive. If `limit` is set, only the oldest `limit` rows are returned.
    """
    df = plant.between(start, end).located.select(
        "time",
        "tag",
        "value",
        "info",
        "label",
        "location_id",
        "unit",
        "is_critical",
        "location_name",
        "equipment_code",
    )
    if limit is not None:
        df = df.orderBy("time", "tag", "value", "info").limit(limit)
    return df.withColumns({"machine_state": machine_state(), **failure_labels()})


def resample_readings(readings: DataFrame, every: str = DEFAULT_WINDOW) -> DataFrame:
    """Return the mean finite `value` per tag and window, omitting windows with no finite values.

    Each tag has at most one row per time window regardless of its sampling rate. This bounds the partition size,
    so it is safe to run an ordinary window function over a tag's entire series.
    """
    return (
        readings.filter(is_finite())
        .groupBy("tag", window_start(every))
        .agg(avg("value").alias("value"))
    )


def resample_with_location(plant: Plant, every: str = DEFAULT_WINDOW) -> DataFrame:
    """Resample like `resample_readings`, keeping only sensors with a known location and adding `location_id`."""
    return (
        plant.tallies(window_start(every))
        .filter(has_value())
        .groupBy("tag", "window_start", "location_id")
        .agg(mean_value().alias("value"))
    )


def deduplicate_by_max_value(readings: DataFrame, *keys: str) -> DataFrame:
    """Keep the maximum finite value per key and time, so duplicates and load order do not affect the result."""
    return (
        readings.filter(is_finite())
        .groupBy(*keys, "time")
        .agg(F.max("value").alias("value"))
    )


def deduplicate_by_latest_load(readings: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per tag and time, adding a `copies` count and a `has_conflict` flag.

    Ties within a load are broken by value descending, then info ascending, with nulls last. Non-finite values become
    null. The result is range-partitioned by time, so writing it by day requires no additional shuffle.
    """
    value, info = col("value"), col("info")
    latest_load_first = col("time") - col("loaded_at")
    sort_key = struct(
        latest_load_first,
        value.isNull(),
        -value,
        info.isNull(),
        info,
        value,
        "loaded_at",
    )
    payload = struct(value, info)
    return (
        repartition_by_size(readings, "time", "tag", in_ranges=True)
        .withColumn("value", finite_or_null())
        .groupBy("time", "tag")
        .agg(
            F.min(sort_key).alias("kept"),
            count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("has_conflict"),
        )
        .select(
            "tag",
            "time",
            "kept.value",
            "kept.info",
            "kept.loaded_at",
            "copies",
            "has_conflict",
        )
    )


def sensor_rollups(readings: DataFrame, grains: dict[str, str] = GRAINS) -> DataFrame:
    """Compute the count, mean, min and max of each tag's finite values at every grain, in one scan and one shuffle.

    Only partial aggregates at the finest step are shuffled. They are partitioned by tag and a time bucket (`stretch`)
    sized so that no window crosses a bucket boundary.
    """
    durations_us = durations_to_microseconds(readings.sparkSession, *grains.values())
    step_duration, bucket_duration = (
        f"{func(*durations_us)} microseconds" for func in (gcd, lcm)
    )
    aggregations = {
        "finite_count": "sum",
        "finite_sum": "sum",
        "min_value": "min",
        "max_value": "max",
    }
    partial_aggs = readings.filter(is_finite()).select(
        "tag",
        floor_time("time", step_duration).alias("step"),
        *reading_to_partial_aggregate(),
    )
    df = reduce_within_partitions(
        partial_aggs.drop("reading_count"), aggregations
    ).withColumn("stretch", floor_time("step", bucket_duration))
    df = repartition_by_size(df, "tag", "stretch")
    for grain, duration in grains.items():
        df = df.withColumn(grain, floor_time("step", duration))
    windows = (
        struct(lit(grain).alias("grain"), col(grain).alias("window_start"))
        for grain in grains
    )
    return (
        df.select("tag", "stretch", *aggregations, inline(array(*windows)))
        .groupBy("tag", "stretch", "grain", "window_start")
        .agg(
            F.sum("finite_count").alias("reading_count"),
            mean_value().alias("mean_value"),
            *merged("min_value", "max_value"),
        )
        .select(
            "grain",
            "tag",
            "window_start",
            "reading_count",
            "mean_value",
            "min_value",
            "max_value",
        )
    )


def build_label_table(
    plant: Plant, labels: tuple[str, ...] = ANALOG_LABELS, every: str = "1 hour"
) -> DataFrame:
    """Build one row per location and window with the mean per sensor label, the training labels and the modal state.

    Pivoting on the label instead of the tag gives every machine in the fleet the same schema.
    """
    return (
        plant.tallies(window_start(every), known_info())
        .groupBy("window_start", "location_id")
        .agg(
            *(
                zero_if_null(mean_value(has_label(label))).alias(f"{label}_mean")
                for label in labels
            ),
            *window_labels(state_counts()),
            *merged("finite_count"),
        )
        .filter(has_value())
        .drop("finite_count")
    )


def pivot_label_means(
    plant: Plant, labels: tuple[str, ...], every: str = DEFAULT_WINDOW
) -> DataFrame:
    """Pivot to one mean column per label, keeping windows where at least one label has a finite value."""
    return (
        plant.with_labels(*labels)
        .tallies(window_start(every))
        .filter(has_value())
        .groupBy("window_start", "location_id")
        .agg(
            *(
                zero_if_null(mean_value(has_label(label))).alias(label)
                for label in labels
            )
        )
    )


def find_value_changes(
    plant: Plant, labels: tuple[str, ...] = DISCRETE_LABELS
) -> DataFrame:
    """Run-length encode discrete signals, keeping only value changes. Forward-filling restores the other samples."""
    signals = plant.with_labels(*labels).registered.select("tag", "time", "value")
    samples = deduplicate_by_max_value(
        in_slices(signals, "tag", SENSOR_SLICE_LENGTH), "tag", "_slice"
    )
    return find_runs(samples, "tag", "value").select(
        "tag", col("start_time").alias("time"), "value", "previous_value", "samples"
    )
