"""Data quality: profiling, gap detection, sampling cadence, referential integrity and master data validation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    lower,
    percentile,
    stddev_samp,
    to_date,
    when,
    xxhash64,
)

from millwright.functions.clock import (
    timestamp_literal,
    to_minutes,
    to_seconds,
    floor_to_minute,
)
from millwright.functions.numbers import finite_or_null, zero_if_null
from millwright.functions.rules import first_match, lookup_value
from millwright.functions.sensors import (
    LEAKAGE_KEYWORDS,
    RATE_KEYWORDS,
    STRESS_KEYWORDS,
    name_contains_any,
    tag_kind,
)
from millwright.functions.text import first_keyword
from millwright.operators.timeline import SENSOR_SLICE_LENGTH, in_slices, with_previous
from millwright.sources.plant import Plant, max_timestamp

# Expected sampling interval in minutes, by sensor label.
SAMPLING_MINUTES = {
    "temperature": 1,
    "pressure": 1,
    "flow": 1,
    "vibration": 1,
    "current": 1,
    "vacuum": 1,
    "level": 2,
    "production": 5,
    "runtime": 5,
    "failure_counter": 10,
    "trip_counter": 10,
}

# HyperLogLog sketches with 2**14 registers take 8 kB and have a standard error of 0.8%.
HLL_PRECISION = 14


def compute_info_distribution(readings: DataFrame) -> DataFrame:
    """Compute reading count, sensor count and time range per `info`. The percentage denominator includes null info."""
    per_tag = readings.groupBy("info", "tag").agg(
        count("*").alias("reading_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    per_info = (
        per_tag.dropna(subset="info")
        .groupBy("info")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            count("*").alias("tag_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
    percent = 100 * col("reading_count") / readings.agg(count("*")).scalar()
    return per_info.select(
        "info",
        "reading_count",
        "tag_count",
        percent.alias("percent"),
        "first_time",
        "last_time",
    )


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Profile each tag's counts, time range, staleness and value statistics to detect dead, stuck and stale sensors."""
    profile = readings.groupBy("tag").agg(
        count("*").alias("reading_count"),
        count(finite_or_null()).alias("finite_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min(finite_or_null()).alias("min_value"),
        F.max(finite_or_null()).alias("max_value"),
        avg(finite_or_null()).alias("mean_value"),
        stddev_samp(finite_or_null()).alias("std_value"),
    )
    staleness = timestamp_literal(max_timestamp(readings)) - col("last_time")
    return profile.select(
        *("tag", "reading_count", "finite_count", "first_time", "last_time"),
        floor(to_minutes(staleness)).alias("silent_minutes"),
        *("min_value", "max_value", "mean_value", "std_value"),
        col("min_value").eqNullSafe(col("max_value")).alias("is_constant"),
    )


def minute_gaps(plant: Plant) -> DataFrame:
    """Find the ranges of minutes with no readings for each location, from its first reading to `plant.now`.

    Gaps are derived from consecutive observed minutes, which avoids generating a full time spine. Each location has
    at most 1,440 observed minutes per day, regardless of data volume.
    """
    one_minute = timedelta(minutes=1)
    current_minute = timestamp_literal(
        plant.now and plant.now.replace(second=0, microsecond=0)
    )
    observed_minutes = plant.located.select(
        "location_id", floor_to_minute("time").alias("minute")
    ).distinct()
    next_observed = lead("minute").over(
        Window.partitionBy("location_id").orderBy("minute")
    )
    gaps = observed_minutes.select(
        "location_id",
        (col("minute") + one_minute).alias("gap_start"),
        coalesce(next_observed - one_minute, current_minute).alias("gap_end"),
        next_observed.isNull().alias("is_ongoing"),
    )
    missing_minutes = to_minutes(col("gap_end") - col("gap_start")).cast("long") + 1
    return gaps.filter(col("gap_end") >= col("gap_start")).select(
        "location_id",
        "gap_start",
        "gap_end",
        missing_minutes.alias("missing_minutes"),
        "is_ongoing",
    )


def sampling_cadence(
    plant: Plant, sampling_minutes: dict[str, int] = SAMPLING_MINUTES
) -> DataFrame:
    """Compare the gaps between each periodic sensor's samples with its expected sampling interval.

    The median is exact and is computed from the frequencies of distinct gap lengths. A tag's gaps sum to its total
    time span, so there are at most sqrt(2 * span in microseconds) distinct lengths, regardless of sampling rate.
    """
    samples = (
        plant.with_labels(*sampling_minutes)
        .registered.select(
            "tag",
            lookup_value(col("label"), sampling_minutes).alias("expected_minutes"),
            "time",
        )
        .transform(in_slices, "tag", SENSOR_SLICE_LENGTH)
        .distinct()
    )
    actual = col("step")
    expected = col("expected_minutes")
    checks = {
        "too_fast": actual < expected,
        "on_time": actual == expected,
        "too_slow": actual > expected,
    }
    return (
        with_previous(samples, "tag", ["time"])
        .dropna(subset="previous")
        .withColumn("seconds", to_seconds(col("time") - col("previous.time")))
        .withColumn(
            "step",
            (col("time") - floor_to_minute("previous.time"))
            .cast("interval minute")
            .cast("long"),
        )
        .groupBy("tag", "expected_minutes", "seconds", "step")
        .agg(count("*").alias("times"))
        .groupBy("tag", "expected_minutes")
        .agg(
            F.sum("times").alias("gaps"),
            *(
                zero_if_null(F.sum(when(condition, col("times")))).alias(name)
                for name, condition in checks.items()
            ),
            percentile("seconds", 0.5, col("times")).alias("median_gap_seconds"),
            F.max("seconds").alias("max_gap_seconds"),
        )
    )


def estimate_daily_coverage(plant: Plant) -> DataFrame:
    """Estimate distinct sensors, locations and sensor-minutes per day, and distinct sensors over the trailing week.

    The weekly count merges seven daily HyperLogLog sketches, so the readings are scanned once and only sketches are
    shuffled.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), HLL_PRECISION)

    daily = (
        plant.located.withColumn("minute", floor_to_minute("time"))
        .groupBy(to_date("time").alias("source_day"))
        .agg(
            count("*").alias("reading_count"),
            build_sketch("tag").alias("tags"),
            hll_sketch_estimate(build_sketch("location_id")).alias("location_count"),
            hll_sketch_estimate(build_sketch("tag", "minute")).alias("tag_minutes"),
        )
        .withColumn("tag_count", hll_sketch_estimate("tags"))
    )
    is_source_day = col("day") == col("source_day")
    daily_metric_cols = ("reading_count", "tag_count", "location_count", "tag_minutes")
    return (
        daily.withColumn(
            "day",
            explode(array(*(date_add("source_day", offset) for offset in range(7)))),
        )
        .groupBy("day")
        .agg(
            *(
                F.max(when(is_source_day, col(name))).alias(name)
                for name in daily_metric_cols
            ),
            hll_sketch_estimate(hll_union_agg("tags")).alias("week_tag_count"),
        )
        .dropna(subset="reading_count")
    )


def count_readings_by_tag(readings: DataFrame) -> DataFrame:
    """Count readings per `tag_name`."""
    return readings.groupBy(col("tag").alias("tag_name")).agg(
        count("*").alias("reading_count")
    )


def find_orphan_references(plant: Plant) -> DataFrame:
    """Find orphans that joins silently drop: unknown tags, tags without a location or readings, and unknown parents."""
    location_ids = plant.locations.select(col("location_id").alias("known_id"))
    registered_tags = plant.tags.join(
        location_ids, col("location_id") == col("known_id"), "left"
    ).select("tag_name", col("known_id").isNotNull().alias("is_located"))
    problems = array(
        when(col("is_located").isNull(), "unknown_tag"),
        when(~col("is_located"), "tag_without_location"),
        when(col("reading_count").isNull(), "silent_tag"),
    )
    tag_problems = registered_tags.join(
        count_readings_by_tag(plant.readings), "tag_name", "full"
    ).select(
        explode(array_compact(problems)).alias("problem"),
        col("tag_name").alias("subject"),
        zero_if_null("reading_count").alias("reading_count"),
    )
    location_problems = (
        plant.locations.dropna(subset="parent_id")
        .join(location_ids, col("parent_id") == col("known_id"), "left_anti")
        .select(lit("unknown_parent"), col("location_id").cast("string"), lit(0))
    )
    return tag_problems.union(location_problems)


def classify_tag_kinds(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each registered sensor with its signal type and reading count."""
    return tags.join(count_readings_by_tag(readings), "tag_name", "left").select(
        "tag_name",
        "label",
        tag_kind("tag_name", "label").alias("kind"),
        zero_if_null("reading_count").alias("reading_count"),
    )


def classify_tag_roles(tags: DataFrame) -> DataFrame:
    """Flag, by tag name, which sensors are excluded for target leakage and which get lag and rate features."""
    leakage_keyword = first_keyword(lower("tag_name"), LEAKAGE_KEYWORDS)
    return tags.select(
        "tag_name",
        "location_id",
        leakage_keyword.alias("keyword"),
        leakage_keyword.isNotNull().alias("is_removed"),
        name_contains_any(STRESS_KEYWORDS, "tag_name").alias("gets_lags"),
        name_contains_any(RATE_KEYWORDS, "tag_name").alias("gets_rates"),
    )


def sku_margin_check(skus: DataFrame) -> DataFrame:
    """Check that each SKU's stated margin equals price minus cost, and flag the current record for each SKU code."""
    computed_margin = col("selling_price") - col("raw_material_cost")
    difference = col("margin_estimate") - computed_margin
    status = first_match(
        [(difference.isNull(), "incomplete"), (difference == 0, "ok")], "mismatch"
    )
    current_ids = skus.groupBy("sku_code").agg(F.max("id").alias("current_id"))
    return skus.join(current_ids, "sku_code", "left").select(
        "id",
        "sku_code",
        "margin_estimate",
        computed_margin.alias("computed_margin"),
        difference.alias("difference"),
        status.alias("verdict"),
        col("id").eqNullSafe(col("current_id")).alias("is_current"),
    )
