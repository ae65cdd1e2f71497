"""Sensor classification by label or name."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from millwright.functions.numbers import finite_or_null
from millwright.functions.rules import first_match
from millwright.functions.text import contains_any, is_blank

# Labels of the continuous process measurements.
ANALOG_LABELS = (
    "temperature",
    "pressure",
    "vacuum",
    "flow",
    "vibration",
    "current",
    "level",
)

# Labels of the cumulative counters.
COUNTER_LABELS = ("production", "rejects", "runtime", "failure_counter", "trip_counter")

# Labels of the discrete signals, where only value changes matter.
DISCRETE_LABELS = ("alarm", "maintenance", "status", "current_sku", "setup_change")

# Labels of the signals that report the SKU in production.
PRODUCT_LABELS = ("current_sku", "running_sku")

# Name keywords for sensors where a high value indicates stress. Used for lag features and the health score.
STRESS_KEYWORDS = ("temp", "pressure", "vibration", "current")

# Name keywords for sensors whose rate of change indicates wear.
RATE_KEYWORDS = ("temp", "pressure", "vibration")

# Name keywords for signals that are consequences of a failure. Exclude them from models to prevent target leakage.
LEAKAGE_KEYWORDS = (
    "production",
    "counter",
    "runtime",
    "downtime",
    "rejects",
    "efficiency",
    "maintenance_flag",
    "batch_time",
    "setup_change",
    "days_since_last_maintenance",
)

# Label keywords for each signal kind, in order of precedence.
KIND_KEYWORDS = {
    "analog": (
        "temp",
        "pressure",
        "vacuum",
        "flow",
        "vibration",
        "current",
        "level",
        "wear",
        "health",
        "lubrication",
    ),
    "counter": (
        "production",
        "runtime",
        "hourmeter",
        "hours",
        "maintenance",
        "failure_counter",
        "trip_counter",
        "start_counter",
    ),
    "alarm": ("alarm",),
    "sku": ("sku",),
    "status": ("status",),
}

# Temperature thresholds in degrees Celsius. An alert is raised when its threshold is exceeded.
TEMPERATURE_LIMITS = {"critical": 250, "attention": 230}


def has_label(*labels: str) -> Column:
    """Check whether the sensor's label exactly matches one of `labels`."""
    return col("label").isin(*labels)


def name_contains_any(keywords: tuple[str, ...], tag_col: str = "tag") -> Column:
    """Check whether the lowercased sensor name contains any of the keywords."""
    return contains_any(lower(tag_col), keywords)


def value_for_label(label: str) -> Column:
    """Return a reading's value if it is finite and the sensor's label equals `label`, otherwise null."""
    return when(has_label(label), finite_or_null())


def tag_kind(tag_name: str | Column, label: str | Column) -> Column:
    """Classify a signal by its label: `skipped` if the name or label is blank, `other` if no keyword matches."""
    kind_rules = [
        (contains_any(lower(label), keywords), kind)
        for kind, keywords in KIND_KEYWORDS.items()
    ]
    return first_match(
        [(is_blank(tag_name) | is_blank(label), "skipped"), *kind_rules], "other"
    )


def temperature_alert(temperature: Column) -> Column:
    """Return the alert level for a temperature, or null if it exceeds no threshold."""
    return first_match(
        (temperature > threshold, alert)
        for alert, threshold in TEMPERATURE_LIMITS.items()
    )
