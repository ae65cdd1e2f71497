"""Condition monitoring: check sensor signals for consistency with the reported machine state and with each other."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    inline,
    last,
    least,
    lit,
    lower,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from millwright.functions.clock import to_minutes, window_start
from millwright.functions.numbers import EPSILON, is_finite, safe_divide
from millwright.functions.rules import first_match, grade_by_thresholds, lookup_value
from millwright.functions.sensors import ANALOG_LABELS, has_label, value_for_label
from millwright.functions.states import (
    CYCLE_DAYS,
    CYCLE_ORIGIN,
    DOWN_STATES,
    cycle_phase,
    known_info,
    machine_state,
    reports_state,
)
from millwright.functions.tallies import count_readings, mean_value, merged, peak_value
from millwright.operators.timeline import forward_fill
from millwright.sources.plant import Plant

Bands = dict[str, dict[str, tuple[float, float]]]

# Expected value range (inclusive) for each sensor type and machine state. The bands are not contiguous.
VALUE_BANDS: Bands = {
    "temperature": {
        "normal": (55, 65),
        "degrading": (66, 75),
        "pre_failure": (76, 88),
        "failure": (90, 110),
    },
    "pressure": {
        "normal": (3.5, 5.0),
        "degrading": (5.1, 6.2),
        "pre_failure": (6.3, 7.5),
        "failure": (7.6, 10.0),
    },
    "vacuum": {
        "normal": (55, 70),
        "degrading": (71, 85),
        "pre_failure": (86, 100),
        "failure": (101, 120),
    },
    "flow": {
        "normal": (80, 120),
        "degrading": (70, 79),
        "pre_failure": (55, 69),
        "failure": (0, 54),
    },
    "vibration": {
        "normal": (1.0, 2.5),
        "degrading": (2.6, 4.0),
        "pre_failure": (4.1, 6.0),
        "failure": (6.1, 10.0),
    },
    "current": {
        "normal": (18, 28),
        "degrading": (29, 35),
        "pre_failure": (36, 42),
        "failure": (43, 55),
    },
    "level": {
        "normal": (45, 85),
        "degrading": (35, 44),
        "pre_failure": (20, 34),
        "failure": (0, 19),
    },
}

# Expected fraction of alarm readings that are active in each state.
EXPECTED_ALARM_RATES = {
    "normal": 0.01,
    "degrading": 0.08,
    "pre_failure": 0.30,
    "failure": 0.90,
}

# Minimum relative deviation from the baseline for each drift severity.
DRIFT_THRESHOLDS = {"failure": 0.10, "pre_failure": 0.05, "degrading": 0.02}

# Pairs of physically related signals.
CORRELATION_PAIRS = (
    ("pressure", "temperature"),
    ("vacuum", "temperature"),
    ("vibration", "current"),
    ("flow", "production"),
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_RANK_ERROR = 0.001


def state_bands(plant: Plant, bands: Bands = VALUE_BANDS) -> DataFrame:
    """Count analog readings by location, sensor type, value band and reported machine state."""
    band_by_label = {
        label: first_match(
            (
                (col("value").between(*bounds), state)
                for state, bounds in ranges.items()
            ),
            "none",
        )
        for label, ranges in bands.items()
    }
    return (
        plant.with_labels(*bands)
        .located.filter(is_finite())
        .withColumns(
            {
                "band": lookup_value(col("label"), band_by_label),
                "machine_state": machine_state(),
            }
        )
        .groupBy("location_id", "label", "band", "machine_state")
        .agg(count("*").alias("reading_count"))
    )


def compute_state_quantiles(plant: Plant) -> DataFrame:
    """Compute the min, max and approximate quantiles per analog sensor type and state, for recalibrating the bands."""
    approx_quantiles = percentile_approx(
        "value", list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return (
        plant.with_labels(*ANALOG_LABELS)
        .registered.filter(is_finite())
        .groupBy("label", machine_state().alias("machine_state"))
        .agg(
            count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )


def compute_alarm_rates(
    plant: Plant, expected_rates: dict[str, float] = EXPECTED_ALARM_RATES
) -> DataFrame:
    """Compute the alarm rate per location and state, and its excess over the expected rate."""
    return (
        plant.with_tags(lower("label").contains("alarm"))
        .where(is_finite())
        .tallies(known_info(), (col("value") != 0).alias("is_on"))
        .groupBy("location_id", machine_state().alias("machine_state"))
        .agg(*merged("reading_count"), count_readings(col("is_on")).alias("alarms"))
        .withColumn("alarm_rate", col("alarms") / col("reading_count"))
        .withColumn("expected_rate", lookup_value(col("machine_state"), expected_rates))
        .withColumn("excess", col("alarm_rate") - col("expected_rate"))
    )


def sensor_drift(plant: Plant, recent_windows: int = 12) -> DataFrame:
    """Compute and grade the relative drift of each analog sensor's rolling mean from its mean in normal operation."""
    normal_value = when(reports_state("normal"), col("value"))
    analog_tags = plant.tags.filter(has_label(*ANALOG_LABELS)).select(
        col("tag_name").alias("tag")
    )
    window_stats = (
        plant.readings.filter(is_finite())
        .groupBy("tag", window_start())
        .agg(
            avg("value").alias("value"),
            F.sum(normal_value).alias("normal_sum"),
            count(normal_value).alias("normal_count"),
        )
        .join(analog_tags, "tag", "left_semi")
    )
    tag_window = Window.partitionBy("tag").orderBy("window_start")
    unbounded_window = tag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        window_stats.select(
            "tag",
            "window_start",
            try_divide(
                F.sum("normal_sum").over(unbounded_window),
                F.sum("normal_count").over(unbounded_window),
            ).alias("baseline"),
            avg("value")
            .over(tag_window.rowsBetween(1 - recent_windows, 0))
            .alias("recent_mean"),
        )
        .filter(F.abs("baseline") >= EPSILON)
        .withColumn("drift", (col("recent_mean") - col("baseline")) / F.abs("baseline"))
        .withColumn(
            "severity", grade_by_thresholds(F.abs("drift"), DRIFT_THRESHOLDS, "normal")
        )
    )


def compute_sensor_correlations(
    plant: Plant, pairs: tuple[tuple[str, str], ...] = CORRELATION_PAIRS
) -> DataFrame:
    """Compute the Pearson correlation of each signal pair per location, separately for healthy and degraded windows.

    Each signal is the per-window mean for a sensor label, except the production counter, which is converted to a rate.
    """
    mean_labels = sorted({label for pair in pairs for label in pair} - {"production"})
    is_degraded = bool_or(reports_state("degrading", "pre_failure", "failure"))
    window_stats = (
        plant.tallies(window_start(), known_info())
        .groupBy("location_id", "window_start")
        .agg(
            *(mean_value(has_label(label)).alias(label) for label in mean_labels),
            peak_value(has_label("production")).alias("counter"),
            when(is_degraded, "degraded").otherwise("healthy").alias("regime"),
        )
    )

    preceding_window = (
        Window.partitionBy("location_id")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counter_sample = when(col("counter").isNotNull(), struct("counter", "window_start"))
    delta = col("counter") - col("before.counter")
    rate = when(
        delta >= 0, delta / to_minutes(col("window_start") - col("before.window_start"))
    )
    signals = window_stats.withColumn(
        "before", last(counter_sample, ignorenulls=True).over(preceding_window)
    ).withColumn("production", rate)

    pair_structs = [
        struct(lit(f"{x}_{y}").alias("pair"), col(x).alias("x"), col(y).alias("y"))
        for x, y in pairs
    ]
    both_vary = least(F.max("x") - F.min("x"), F.max("y") - F.min("y")) >= EPSILON
    # The built-in `corr` raises an error on a constant signal in ANSI mode.
    pearson = safe_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        signals.select("location_id", "regime", inline(array(*pair_structs)))
        .dropna(subset=["x", "y"])
        .groupBy("location_id", "regime", "pair")
        .agg(count("*").alias("windows"), when(both_vary, pearson).alias("correlation"))
    )


def audit_cycle_phases(
    plant: Plant, origin: datetime = CYCLE_ORIGIN, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Count the readings that report the expected state, per location and phase of the nominal wear cycle."""
    phase = col("phase")
    expected_state = when(phase == "recovery", "normal").otherwise(phase)
    match_count = count_readings(machine_state() == expected_state)
    return (
        plant.tallies(
            cycle_phase(col("time"), origin, cycle_days).alias("phase"), known_info()
        )
        .groupBy("location_id", "phase")
        .agg(
            *merged("reading_count"),
            match_count.alias("matching"),
            (match_count / F.sum("reading_count")).alias("match_rate"),
            (~phase.isin(*DOWN_STATES)).alias("planned_available"),
            count_readings(reports_state(*DOWN_STATES)).alias("down_readings"),
        )
    )


def info_from_signals(plant: Plant) -> DataFrame:
    """Derive a condition message per location and time from the latest signals, and flag if any reading matches it."""
    vibration_threshold, _ = VALUE_BANDS["vibration"]["pre_failure"]
    # Signal -> (predicate on its latest value, resulting message), in descending priority order.
    rules = {
        "status": (col("status") == 0, "critical_failure"),
        "vibration": (col("vibration") >= vibration_threshold, "anomaly_detected"),
        "maintenance": (col("maintenance") != 0, "scheduled_maintenance"),
        "alarm": (col("alarm") != 0, "warning_detected"),
    }
    messages = [message for _, message in rules.values()] + ["normal"]
    signals = (
        plant.with_labels(*rules)
        .located.filter(is_finite())
        .groupBy("location_id", "time")
        .agg(
            *(F.max(value_for_label(signal)).alias(signal) for signal in rules),
            *(
                bool_or(col("info").eqNullSafe(message)).alias(message)
                for message in messages
            ),
        )
    )
    is_confirmed = lookup_value(
        col("derived_info"), {message: col(message) for message in messages}
    )
    return (
        forward_fill(signals, "location_id", list(rules))
        .withColumn("derived_info", first_match(rules.values(), "normal"))
        .select(
            "location_id", "time", "derived_info", is_confirmed.alias("is_confirmed")
        )
    )
