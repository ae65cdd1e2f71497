"""Sensor readings and the master data used to enrich them."""

from __future__ import annotations

from collections.abc import Set
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from millwright.functions.clock import timestamp_literal
from millwright.functions.sensors import has_label
from millwright.functions.tallies import (
    MERGE_FUNCTIONS,
    merged,
    reading_to_partial_aggregate,
)
from millwright.operators.joins import with_shuffle_hash_hint, join_master, lookup_join
from millwright.operators.reducing import reduce_within_partitions
from millwright.operators.sizes import fits_broadcast, materialize_for_broadcast
from millwright.sources.log_files import LogFiles
from millwright.sources.schemas import read_input
from millwright.sources.scratch import materialize
from millwright.sources.versions import DAY_COLUMN


def in_period(
    start: datetime | None, end: datetime | None, time_column: str = "time"
) -> Column:
    """Build a filter for `time_column` between `start` and `end`. Both bounds are inclusive and optional."""
    condition = lit(True)
    if start is not None:
        condition &= col(time_column) >= timestamp_literal(start)
    if end is not None:
        condition &= col(time_column) <= timestamp_literal(end)
    return condition


def machine_filter(
    machine_id: int | None = None, machine_name: str | None = None
) -> Column:
    """Build a location filter by id, falling back to name. Match all locations if neither is given."""
    if machine_id is not None:
        return col("location_id") == machine_id
    if machine_name is not None:
        return col("location_name") == machine_name
    return lit(True)


def max_timestamp(readings: DataFrame, time_column: str = "time") -> datetime | None:
    """Return the maximum value of a timestamp column."""
    return readings.agg(F.max(time_column)).first()[0]


def preaggregate_readings(
    readings: DataFrame, sensors: DataFrame, *keys: Column
) -> DataFrame:
    """Return partial aggregates joined with the sensor columns, ready to be grouped by those columns and `keys`.

    `keys` are named expressions on a reading with bounded cardinality, such as its window. If `sensors` is small
    enough to broadcast, it is joined directly to the readings. Otherwise the readings are first aggregated by tag and
    `keys`, which avoids shuffling raw readings and keeps high-frequency sensors from skewing the join.
    """
    partials = readings.select("tag", *keys, *reading_to_partial_aggregate())
    if not fits_broadcast(sensors):
        partials = partials.groupBy(partials.drop(*MERGE_FUNCTIONS).columns).agg(
            *merged()
        )
    return join_master(partials, sensors, "tag")


def partial_tally(readings: DataFrame, sensors: DataFrame, *keys: Column) -> DataFrame:
    """Return the counts and sums of `preaggregate_readings`, aggregated only within partitions to save a shuffle."""
    partials = readings.select("tag", *keys, *reading_to_partial_aggregate()).drop(
        "min_value", "max_value"
    )
    if fits_broadcast(sensors):
        return join_master(partials, sensors, "tag")
    aggregations = dict.fromkeys(("reading_count", "finite_count", "finite_sum"), "sum")
    return reduce_within_partitions(partials, aggregations).join(
        with_shuffle_hash_hint(sensors), "tag"
    )


@dataclass(frozen=True, eq=False)
class Plant:
    """Readings, sensor tags and locations of one plant or a whole fleet, from any source.

    The filter methods return a new `Plant`, so any report can run for a time range, for one machine, or as of an
    earlier time. `clock` sets the current time, which defaults to the latest reading's timestamp. Time range filters
    prune the scan to the overlapping day partitions of a stored log, or the overlapping `files` of a data folder.
    """

    readings: DataFrame
    tags: DataFrame
    locations: DataFrame
    clock: datetime | None = None
    files: LogFiles | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Plant:
        """Create a `Plant` from the Parquet tables in a data folder."""
        log, tags, locations = (
            read_input(spark, data_dir, name)
            for name in ("readings", "sensor_tags", "locations")
        )
        return cls(log, tags, locations, files=LogFiles(log))

    @cached_property
    def now(self) -> datetime | None:
        """The current time: `clock` if set, otherwise the latest reading's timestamp, or None for an empty log."""
        is_unfiltered = self.files is not None and self.readings is self.files.log
        return self.clock or (
            self.files.newest() if is_unfiltered else max_timestamp(self.readings)
        )

    def days_ago(self, days: float) -> datetime | None:
        """Return the timestamp `days` days before `now`."""
        return self.now and self.now - timedelta(days=days)

    def midnight(self, days_ago: int = 0) -> datetime | None:
        """Return the start of the day `days_ago` days before `now`."""
        return self.now and datetime.combine(
            self.days_ago(days_ago), datetime.min.time()
        )

    def with_readings(self, readings: DataFrame) -> Plant:
        """Return a copy with the same master data and the given batch or streaming readings."""
        return replace(self, readings=readings, files=None)

    def where(self, condition: Column) -> Plant:
        """Filter to readings that match `condition`."""
        return replace(self, readings=self.readings.filter(condition))

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> Plant:
        """Filter to readings from `start` to `end`, both inclusive."""
        filtered = self._within(start, end, "time")
        if DAY_COLUMN not in self.readings.columns:
            return filtered
        first_day = (start or datetime.min).date()
        last_day = (end or datetime.max).date()
        return filtered.where(col(DAY_COLUMN).between(str(first_day), str(last_day)))

    def on_days(self, days: Set[str]) -> Plant:
        """Filter to readings on the given ISO dates. `days` must not be empty."""
        span = self.between(datetime.fromisoformat(min(days))).before(
            datetime.fromisoformat(max(days)) + timedelta(1)
        )
        day = (
            col(DAY_COLUMN) if DAY_COLUMN in self.readings.columns else to_date("time")
        )
        return span.where(day.isin(*map(date.fromisoformat, days)))

    def before(self, timestamp: datetime | None) -> Plant:
        """Filter to readings strictly before `timestamp`."""
        return self.between(end=timestamp and timestamp - timedelta.resolution)

    def last_days(self, days: float) -> Plant:
        """Filter to readings from the last `days` days, up to `now`."""
        return replace(self.between(self.days_ago(days), self.clock), clock=self.now)

    def as_of(self, timestamp: datetime | None) -> Plant:
        """Return a point-in-time view with `clock` set to `timestamp` and later readings excluded."""
        return replace(self.between(end=timestamp), clock=timestamp)

    def loaded_by(self, timestamp: datetime | None) -> Plant:
        """Filter to readings ingested at or before `timestamp`."""
        return self.where(in_period(None, timestamp, "loaded_at"))

    def loaded_after(self, timestamp: datetime | None) -> Plant:
        """Filter to readings ingested after `timestamp`."""
        return self._within(
            timestamp and timestamp + timedelta.resolution, None, "loaded_at"
        )

    def with_tags(self, condition: Column) -> Plant:
        """Filter to sensors whose row in `tags` matches `condition`."""
        return replace(self, tags=self.tags.filter(condition))

    def with_labels(self, *labels: str) -> Plant:
        """Filter to sensors whose label exactly matches one of `labels`."""
        return self.with_tags(has_label(*labels))

    def extract(self, *labels: str) -> Plant:
        """Apply `with_labels` for repeated use, materializing the readings if selecting them shuffles the whole log."""
        filtered = self.with_labels(*labels)
        if fits_broadcast(filtered.sensors):
            return filtered
        return filtered.with_readings(
            materialize(filtered.located.select(self.readings.columns))
        )

    def machines(self) -> Plant:
        """Filter to locations flagged as machines."""
        return replace(self, locations=self.locations.filter("is_machine"))

    def machine(
        self, machine_id: int | None = None, machine_name: str | None = None
    ) -> Plant:
        """Filter locations and their tags by id, falling back to name. Apply no filter if neither is given."""
        if machine_id is None and machine_name is None:
            return self
        locations = self.locations.filter(machine_filter(machine_id, machine_name))
        return replace(
            self,
            locations=locations,
            tags=self.tags.join(locations, "location_id", "left_semi"),
        )

    @cached_property
    def sensors(self) -> DataFrame:
        """One row per `tag` with a known location, including both tag and location attributes."""
        locations = self.locations.select(
            "location_id", "location_name", "equipment_code"
        )
        return materialize_for_broadcast(self._signals.join(locations, "location_id"))

    @cached_property
    def located(self) -> DataFrame:
        """Readings enriched with the columns of `sensors`. Unmatched readings are dropped."""
        return lookup_join(self.readings, self.sensors, "tag", spread_by="time")

    @cached_property
    def registered(self) -> DataFrame:
        """Readings of registered tags, enriched with the tag columns, whether or not the location exists."""
        return lookup_join(
            self.readings,
            materialize_for_broadcast(self._signals),
            "tag",
            spread_by="time",
        )

    def tallies(self, *keys: Column) -> DataFrame:
        """Return partial aggregates for `sensors`. Prefer this to `located` unless individual readings are needed."""
        return preaggregate_readings(self.readings, self.sensors, *keys)

    def named(self, df: DataFrame) -> DataFrame:
        """Add `location_name` after `location_id`. `df` should already be aggregated to a few rows per location."""
        return self.locations.select("location_id", "location_name").join(
            df, "location_id"
        )

    def _within(
        self, start: datetime | None, end: datetime | None, time_column: str
    ) -> Plant:
        if start is None and end is None:
            return self
        condition = in_period(start, end, time_column)
        return self.where(
            condition & self.files.overlap(start, end, time_column)
            if self.files
            else condition
        )

    @property
    def _signals(self) -> DataFrame:
        return self.tags.select(
            col("tag_name").alias("tag"), "location_id", "label", "unit", "is_critical"
        )
