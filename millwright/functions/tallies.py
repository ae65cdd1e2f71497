"""Partial aggregates of readings (counts, sum, min and max) that can be merged in any number of stages.

A partial aggregate represents one or more readings from the same sensor. These functions give the same result either
way, so reports do not need to know whether the sensor log was pre-aggregated before the join with master data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from millwright.functions.numbers import finite_or_null

# Maps each partial aggregate column to the aggregate function that merges it.
MERGE_FUNCTIONS = {
    "reading_count": F.sum,
    "finite_count": F.sum,
    "finite_sum": F.sum,
    "min_value": F.min,
    "max_value": F.max,
}


def reading_to_partial_aggregate() -> list[Column]:
    """Convert a single reading to partial aggregate columns."""
    return [
        lit(1).alias("reading_count"),
        finite_or_null().isNotNull().cast("int").alias("finite_count"),
        *(
            finite_or_null().alias(col_name)
            for col_name in ("finite_sum", "min_value", "max_value")
        ),
    ]


def merged(*col_names: str) -> list[Column]:
    """Return expressions that merge the given partial aggregate columns within a group, or all of them by default."""
    return [
        MERGE_FUNCTIONS[col_name](col_name).alias(col_name)
        for col_name in col_names or MERGE_FUNCTIONS
    ]


def has_value() -> Column:
    """Check whether a partial aggregate includes at least one finite value."""
    return col("finite_count") > 0


def count_readings(condition: Column) -> Column:
    """Count the readings across partial aggregates matching `condition`."""
    return F.sum(when(condition, col("reading_count")).otherwise(0))


def mean_value(condition: Column | None = None) -> Column:
    """Return the mean finite value across partial aggregates matching the optional `condition`, or null if none."""
    return try_divide(
        F.sum(_column_when(condition, "finite_sum")),
        F.sum(_column_when(condition, "finite_count")),
    )


def peak_value(condition: Column) -> Column:
    """Return the maximum finite value across partial aggregates matching `condition`, or null if none."""
    return F.max(_column_when(condition, "max_value"))


def _column_when(condition: Column | None, col_name: str) -> Column:
    return col(col_name) if condition is None else when(condition, col(col_name))
