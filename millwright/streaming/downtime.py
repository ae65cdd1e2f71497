"""Streaming job that maintains the live table of machine stops."""

from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, struct, to_date
from pyspark.sql.streaming import DataStreamWriter

from millwright.analytics.reliability import state_moments, stops
from millwright.functions.states import DOWN_STATES, has_priority_of
from millwright.operators.joins import lookup_join
from millwright.operators.timeline import as_of
from millwright.sources.plant import Plant
from millwright.sources.scratch import materialize
from millwright.sources.warehouse import Warehouse
from millwright.streaming.sink import table_writer

# Limits the number of location id ranges pushed down to the scan when rereading state events.
ID_RANGES = 256


def track_stops(plant: Plant, warehouse: Warehouse) -> DataStreamWriter:
    """Open, close and correct stops as readings arrive. Use `current_stops` to read the result.

    A late reading may extend, split or remove a stop, so the underlying state events are also kept, in `live_moments`.
    """

    def extract_state_events(readings: DataFrame) -> DataFrame:
        return state_moments(plant.with_readings(readings))

    def compute_stop_updates(_: DataFrame) -> DataFrame:
        events = warehouse.live_moments.last_written()
        if warehouse.live_stops.exists():
            events = find_conflicting_moments(
                events,
                _join_affected_stops(
                    _earliest_time_per_location(events), warehouse, "inner"
                ),
            )
        return _recompute_stops(_earliest_time_per_location(events), warehouse)

    steps = (warehouse.live_moments, extract_state_events), (
        warehouse.live_stops,
        compute_stop_updates,
    )
    return table_writer(plant.readings, warehouse.checkpoint("stops"), *steps)


def current_stops(warehouse: Warehouse) -> DataFrame:
    """Return open and closed stops, excluding those withdrawn because of late readings."""
    return warehouse.live_stops.read().filter(~col("is_withdrawn")).drop("is_withdrawn")


def find_conflicting_moments(events: DataFrame, known_stops: DataFrame) -> DataFrame:
    """Return the state events that conflict with the known stops. Most events, even late ones, only confirm them."""
    history = known_stops.select(
        "location_id",
        col("start_time").alias("time"),
        struct("end_time", "is_breakdown").alias("stop"),
    )
    is_in_stop = col("stop").isNotNull() & ~(
        col("stop.end_time") <= col("time")
    ).eqNullSafe(True)
    is_state_mismatch = has_priority_of(*DOWN_STATES) != is_in_stop
    is_new_breakdown = has_priority_of("failure") & ~col("stop.is_breakdown")
    return as_of(events, history, "location_id").filter(
        is_state_mismatch | is_new_breakdown
    )


def read_moments_since_restart(restarts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read each location's state events from its `restart` time onward. The result may include some extra rows.

    Events are partitioned by day and sorted by location, so id range filters skip the pages of other machines. Ranges
    with a similar lookback share a scan, so one very late reading causes old partitions to be read only for its range.
    """
    table = warehouse.live_moments
    location_id = col("location_id")
    min_id, max_id = restarts.agg(F.min(location_id), F.max(location_id)).first()
    if min_id is None:
        return table.read(since=date.max)
    id_ranges = restarts.groupBy(
        floor(location_id / ((max_id - min_id) // ID_RANGES + 1))
    ).agg(
        F.min(location_id).alias("low"),
        F.max(location_id).alias("high"),
        to_date(F.min("restart")).alias("day"),
    )
    by_age = defaultdict(list)
    last_day = table.last_day()
    for id_range in id_ranges.collect():
        by_age[(last_day - id_range.day).days.bit_length()].append(id_range)
    scans = (
        table.read(since=min(row.day for row in group)).filter(_in_any_range(group))
        for group in by_age.values()
    )
    return reduce(DataFrame.union, scans)


def _in_any_range(id_ranges: list[Row]) -> Column:
    """Combine the id range predicates with OR, using a balanced tree to keep the expression shallow."""
    if len(id_ranges) == 1:
        return col("location_id").between(id_ranges[0].low, id_ranges[0].high)
    return _in_any_range(id_ranges[::2]) | _in_any_range(id_ranges[1::2])


def _earliest_time_per_location(events: DataFrame) -> DataFrame:
    return events.groupBy("location_id").agg(F.min("time").alias("since"))


def _join_affected_stops(
    earliest_times: DataFrame, warehouse: Warehouse, how: str
) -> DataFrame:
    """Join each location to its stops that are still open or ended at or after its `since` time."""
    known_stops = current_stops(warehouse).withColumnRenamed("location_id", "stopped")
    is_affected = col("end_time").isNull() | (col("end_time") >= col("since"))
    return earliest_times.join(
        known_stops, (col("location_id") == col("stopped")) & is_affected, how
    )


def _recompute_stops(earliest_times: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute each location's stops from `since`, or from the start of the stop that contains that time.

    Stops that ended earlier cannot change. An affected stop missing from the recomputed result is marked as withdrawn.
    """
    affected_stops = materialize(
        _join_affected_stops(earliest_times, warehouse, "left")
    )
    restarts = affected_stops.groupBy("location_id").agg(
        F.min(least("since", "start_time")).alias("restart")
    )
    history = (
        lookup_join(
            read_moments_since_restart(restarts, warehouse),
            restarts,
            "location_id",
            spread_by="time",
        )
        .filter(col("time") >= col("restart"))
        .groupBy("location_id", "time")
        .agg(F.max("priority").alias("priority"))
    )
    join_keys = list(warehouse.live_stops.key)
    return (
        stops(history)
        .join(affected_stops.select(*join_keys).dropna(), join_keys, "full")
        .withColumn("is_withdrawn", col("is_breakdown").isNull())
    )
