"""Machine states and training labels derived from a reading's `info` column."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when

from millwright.functions.clock import timestamp_literal
from millwright.functions.rules import first_match, lookup_value
from millwright.functions.tallies import count_readings

# Maps machine condition messages to states. Messages must match exactly.
INFO_TO_STATE = {
    "normal": "normal",
    "warning_detected": "degrading",
    "anomaly_detected": "pre_failure",
    "critical_failure": "failure",
    "scheduled_maintenance": "maintenance",
}
UNKNOWN = "unknown"

# When readings with the same timestamp conflict, the highest-priority state takes precedence.
STATE_PRIORITIES = {
    "normal": 0,
    "degrading": 1,
    "maintenance": 2,
    "pre_failure": 3,
    "failure": 4,
}

DOWN_STATES = ("failure", "maintenance")
WARNING_STATES = ("degrading", "pre_failure")

# The nominal wear cycle: its length, its origin, and the fraction of the cycle at which each phase ends.
CYCLE_DAYS = 10
CYCLE_ORIGIN = datetime(2026, 1, 1)
PHASE_ENDS = {
    "normal": 0.70,
    "degrading": 0.85,
    "pre_failure": 0.92,
    "failure": 0.95,
    "maintenance": 0.98,
    "recovery": 1.00,
}


def machine_state() -> Column:
    """Map a reading's `info` to a machine state. Null and unrecognized values map to `unknown`."""
    return lookup_value(col("info"), INFO_TO_STATE, UNKNOWN)


def reports_state(*states: str) -> Column:
    """Check whether a reading's `info` maps to one of `states`. Tests `info` directly to allow predicate pushdown."""
    return col("info").isin(
        [info for info, state in INFO_TO_STATE.items() if state in states]
    )


def known_info() -> Column:
    """Replace unrecognized `info` values with null, limiting the grouping key to six distinct values."""
    return when(col("info").isin(*INFO_TO_STATE), col("info")).alias("info")


def state_priority() -> Column:
    """Return the priority of a reading's state, or null if the state is unknown."""
    return lookup_value(
        col("info"),
        {info: STATE_PRIORITIES[state] for info, state in INFO_TO_STATE.items()},
    )


def priority_to_state(priority: Column) -> Column:
    """Map a priority from `state_priority` back to its state."""
    return lookup_value(
        priority, {rank: state for state, rank in STATE_PRIORITIES.items()}
    )


def has_priority_of(*states: str) -> Column:
    """Check whether the `priority` column corresponds to one of `states`."""
    return col("priority").isin([STATE_PRIORITIES[state] for state in states])


def failure_labels() -> dict[str, Column]:
    """Return the two binary training labels for a reading."""
    return {
        "is_failure": when(reports_state("failure"), 1).otherwise(0),
        "is_pre_failure": when(reports_state(*WARNING_STATES), 1).otherwise(0),
    }


def aggregate_failure_labels() -> list[Column]:
    """Aggregate the training labels: each is 1 if it is 1 for any reading in the group."""
    return [F.max(label).alias(name) for name, label in failure_labels().items()]


def state_counts() -> dict[str, Column]:
    """Count readings per state, including `unknown`, from partial aggregates."""
    counts = {
        state: count_readings(reports_state(state)) for state in INFO_TO_STATE.values()
    }
    return counts | {UNKNOWN: F.sum("reading_count") - sum(counts.values())}


def window_labels(counts: Mapping[str, Column]) -> list[Column]:
    """Derive both training labels and the most frequent state from `state_counts`, breaking ties alphabetically."""
    max_count = greatest(*counts.values())
    return [
        (counts["failure"] > 0).cast("int").alias("is_failure"),
        (sum(counts[state] for state in WARNING_STATES) > 0)
        .cast("int")
        .alias("is_pre_failure"),
        first_match(
            (counts[state] == max_count, state) for state in sorted(counts)
        ).alias("machine_state"),
    ]


def severity_counts() -> list[Column]:
    """Count failure, anomaly and warning readings from partial aggregates."""
    return [
        count_readings(reports_state("failure")).alias("critical_failures"),
        count_readings(reports_state("pre_failure")).alias("anomalies"),
        count_readings(reports_state("degrading")).alias("warnings"),
    ]


def cycle_phase(
    time: Column, origin: datetime = CYCLE_ORIGIN, cycle_days: int = CYCLE_DAYS
) -> Column:
    """Return the nominal wear cycle phase at `time`, based on whole hours elapsed since `origin`."""
    cycle_hours = 24 * cycle_days
    hour_in_cycle = pmod(
        (time - timestamp_literal(origin)).cast("interval hour").cast("long"),
        lit(cycle_hours),
    )
    return first_match(
        (hour_in_cycle < fraction * cycle_hours, phase)
        for phase, fraction in PHASE_ENDS.items()
    )
