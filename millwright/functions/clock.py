"""Helpers for plant-local timestamps.

Every timestamp in the library is a `timestamp_ntz`: the plant's wall-clock time, with no time zone or daylight saving.
`date_trunc`, `unix_timestamp`, `timestampdiff` and datetime literals all convert through the session time zone and
shift timestamps that fall in a daylight-saving gap, so use these helpers instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofmonth,
    expr,
    lit,
    month,
    sequence,
    transform,
    window,
)

from millwright.functions.rules import first_match, lookup_value

DEFAULT_WINDOW = "10 minutes"

# End hour of each work shift.
SHIFT_ENDS = {"madrugada": 6, "manha": 14, "tarde": 22, "noite": 24}


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal, independent of the session time zone."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_time(time: str | Column, window_duration: str = DEFAULT_WINDOW) -> Column:
    """Return the start of the tumbling window containing `time`.

    Spark allows only one time window per projection and drops rows with a null timestamp.
    """
    return window(time, window_duration)["start"]


def durations_to_microseconds(spark: SparkSession, *durations: str) -> list[int]:
    """Convert duration strings such as `10 minutes` to microseconds."""
    intervals = (
        spark.range(1, numPartitions=1)
        .select(*(expr(f"INTERVAL '{duration}'") for duration in durations))
        .first()
    )
    return [interval // timedelta.resolution for interval in intervals]


def window_start(window_duration: str = DEFAULT_WINDOW) -> Column:
    """Return the start of a reading's window, aliased as `window_start`."""
    return floor_time("time", window_duration).alias("window_start")


def floor_to_minute(time: str | Column) -> Column:
    """Truncate `time` to the minute."""
    return floor_time(time, "1 minute")


def date_range(start: str | Column, end: str | Column) -> Column:
    """Return an array of the calendar dates from `start` to `end`, inclusive."""
    return transform(
        sequence(lit(0), datediff(end, start)), lambda offset: date_add(start, offset)
    )


def to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(20,6)").cast("double")


def to_minutes(interval: Column) -> Column:
    """Convert an interval to fractional minutes."""
    return to_seconds(interval) / 60


def to_hours(interval: Column) -> Column:
    """Convert an interval to fractional hours."""
    return to_seconds(interval) / 3600


def shift_name(time: str | Column) -> Column:
    """Return the name of the work shift containing `time`."""
    return first_match(
        (F.hour(time) < end_hour, shift) for shift, end_hour in SHIFT_ENDS.items()
    )


def calendar_columns(time: str | Column) -> dict[str, Column]:
    """Build calendar and shift features. Shifts are encoded alphabetically, regardless of which occur in the data."""
    hour = F.hour(time)
    weekday = F.weekday(time)
    shift = shift_name(time)
    return {
        "hour": hour,
        "day_of_week": weekday,
        "day_of_month": dayofmonth(time),
        "month": month(time),
        "is_weekend": (weekday >= 5).cast("int"),
        "is_night": (~hour.between(6, 21)).cast("int"),
        "shift": shift,
        "shift_encoded": lookup_value(
            shift, {name: code for code, name in enumerate(sorted(SHIFT_ENDS))}
        ),
    }
