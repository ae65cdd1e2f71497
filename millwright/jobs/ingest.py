"""Ingest uploaded samples into the sensor readings table."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    localtimestamp,
    replace,
    struct,
    to_date,
    when,
)

from millwright.analytics.readings import deduplicate_by_latest_load
from millwright.functions.clock import timestamp_literal, floor_to_minute
from millwright.functions.numbers import zero_if_null
from millwright.functions.rules import first_match
from millwright.functions.text import is_blank
from millwright.operators.joins import lookup_join
from millwright.sources.plant import in_period
from millwright.sources.scratch import materialize
from millwright.sources.table import distinct_days
from millwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Timestamps are `yyyy-MM-dd HH:mm:ss` with optional fractional seconds; values are plain decimals or product codes.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
VALUE_PATTERN = r"\A(-?\d+(\.\d+)?|SKU_\d+)\z"
PRODUCT_PREFIX = "SKU_"

SAMPLE_COLUMNS = ("time", "tag", "value", "info")


class AppendResult(NamedTuple):
    """The rows appended by a load, and a report of their row count, time range and distinct tag count."""

    rows: DataFrame
    report: Row


def validate(inbound: DataFrame, tags: DataFrame) -> DataFrame:
    """Add `outcome` (the first failed rule, or `valid`) to each row, and parse `time` and `value` for valid rows."""
    time_text = col("time_text")
    value_text = col("value_text")
    known_tags = tags.select(
        col("tag_name").alias("tag"), (~is_blank("label")).alias("has_label")
    )
    rejection_rules = [
        (col("time").isNull(), "bad_time"),
        (is_blank("tag"), "no_tag"),
        (col("has_label").isNull(), "unknown_tag"),
        (~col("has_label"), "no_label"),
        (is_blank(value_text), "no_value"),
        (~value_text.rlike(VALUE_PATTERN), "bad_value"),
    ]
    is_valid = col("outcome") == "valid"
    return (
        lookup_join(inbound, known_tags, "tag", spread_by="time_text", how="left")
        .withColumn(
            "time",
            when(time_text.rlike(TIME_PATTERN), time_text.try_cast("timestamp_ntz")),
        )
        .withColumn("outcome", first_match(rejection_rules, "valid"))
        .select(
            *inbound.columns,
            "outcome",
            when(is_valid, col("time")).alias("time"),
            when(
                is_valid, replace(value_text, lit(PRODUCT_PREFIX)).try_cast("double")
            ).alias("value"),
        )
    )


def valid_samples(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed `validate`."""
    return validated.filter(col("outcome") == "valid").select(
        "batch_id", *SAMPLE_COLUMNS
    )


def ingest_uploads(
    inbound: DataFrame, tags: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the parsed valid rows and quarantine the rest unchanged. Return a summary per batch and outcome."""
    validated = materialize(validate(inbound, tags))
    warehouse.valid_samples.replace(valid_samples(validated))
    warehouse.quarantine.replace(
        validated.filter(col("outcome") != "valid").select(*inbound.columns, "outcome")
    )
    return validated.groupBy("batch_id", "outcome").agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("value").alias("max_value"),
    )


def append_readings(
    inbound: DataFrame,
    tags: DataFrame,
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    write: bool = True,
    loaded_at: datetime | None = None,
) -> AppendResult:
    """Append the valid samples in a period, skipping minutes that already have a reading for any tag.

    The load is atomic and idempotent: a rerun skips the minutes it already wrote. With `write=False`, this is
    a dry run that returns what would be appended.
    """
    samples = materialize(
        valid_samples(validate(inbound, tags)).filter(in_period(start, end))
    )
    existing = warehouse.readings.read_days(distinct_days(samples, "time"))
    existing_minutes = existing.select(
        floor_to_minute("time").alias("minute")
    ).distinct()
    new_rows = samples.withColumn("minute", floor_to_minute("time")).join(
        existing_minutes, "minute", "left_anti"
    )
    if write:
        _append_readings(new_rows, warehouse, loaded_at)
        new_rows = warehouse.readings.last_written()
    report = new_rows.agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        count_distinct("tag").alias("tag_count"),
    ).first()
    log.info("%s %s", "appended" if write else "would append", report.asDict())
    return AppendResult(new_rows.select(*SAMPLE_COLUMNS), report)


def backfill_readings(
    inbound: DataFrame,
    tags: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Insert the first valid sample for each tag and minute that has no reading. Return the inserted rows."""
    key_columns = ["tag", "minute_start"]
    sort_key = struct("batch_id", "time", "value", col("info").isNull(), "info")
    candidates = materialize(
        valid_samples(validate(inbound, tags))
        .groupBy("tag", floor_to_minute("time").alias("minute_start"))
        .agg(F.min(sort_key).alias("first"), count("*").alias("offered"))
        .select(*key_columns, "first.time", "first.value", "first.info", "offered")
    )
    # Readings before the earliest candidate cannot conflict with a candidate or mark it as late.
    existing = warehouse.readings.read(
        since=candidates.agg(F.min(to_date("time"))).first()[0]
    )
    # Build one row per tag and day, with a bitmap per hour marking the minutes that have a reading.
    bitmap_columns = {
        "day": to_date("time"),
        "hour": F.hour("time"),
        "bit": expr("shiftleft(1L, minute(time))"),
    }
    hourly_bitmaps = (
        bit_or(when(col("hour") == hour, col("bit")).otherwise(0)) for hour in range(24)
    )
    coverage = (
        existing.withColumns(bitmap_columns)
        .groupBy("tag", "day")
        .agg(array(*hourly_bitmaps).alias("taken"))
    )
    latest_times = existing.groupBy("tag").agg(F.max("time").alias("newest"))
    inserted = materialize(
        candidates.withColumns(bitmap_columns)
        .join(coverage, ["tag", "day"], "left")
        .filter(zero_if_null(get("taken", "hour")).bitwiseAND(col("bit")) == 0)
        .join(latest_times, "tag", "left")
        .select(
            *candidates.columns,
            (col("time") < col("newest")).eqNullSafe(True).alias("is_late"),
        )
    )
    _append_readings(inserted, warehouse, loaded_at)
    return inserted


def compact_readings(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the log with one row per tag and time, beside the original. Returns the compacted log."""
    warehouse.compacted_readings.replace(deduplicate_by_latest_load(readings))
    return warehouse.compacted_readings.read()


def _append_readings(
    samples: DataFrame, warehouse: Warehouse, loaded_at: datetime | None
) -> None:
    load_timestamp = timestamp_literal(loaded_at) if loaded_at else localtimestamp()
    warehouse.readings.append(
        samples.select(*SAMPLE_COLUMNS, load_timestamp.alias("loaded_at"))
    )
