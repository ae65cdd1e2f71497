"""Ordered operations on time series of any length.

A window partitioned only by sensor or machine sorts that key's entire history in one task, and the data is skewed: a
single high-frequency sensor can account for a third of the log. These operators partition each series into time slices,
process each slice independently, and then reconcile the slice boundaries. Results are exact for any slice length.

All operators order by a column named `time`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from millwright.functions.clock import floor_time
from millwright.operators.partitions import repartition_by_size
from millwright.sources.scratch import materialize

# Splits a hot key into 144 slices per day, leaving at most twice that many boundary rows per day to regroup.
DEFAULT_SLICE_LENGTH = "10 minutes"

# Most individual sensors have so few samples in a short slice that nearly all of them would be boundary rows.
SENSOR_SLICE_LENGTH = "1 day"

Aggregations = Mapping[str, Callable[[str], Column]]


def in_slices(
    rows: DataFrame, key: str, slice_length: str = DEFAULT_SLICE_LENGTH
) -> DataFrame:
    """Add `_slice` and repartition by key and slice. A groupBy on both and the next operator reuse this shuffle."""
    return (
        rows
        if "_slice" in rows.columns
        else repartition_by_size(_with_time_slice(rows, slice_length), key, "_slice")
    )


def with_previous(
    samples: DataFrame,
    key: str,
    columns: Sequence[str],
    slice_length: str = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's previous sample, or null. Times must be unique per key."""
    slice_window = Window.partitionBy(key, "_slice").orderBy("time")
    lagged = lag(struct(*columns)).over(slice_window)
    return (
        in_slices(samples, key, slice_length)
        .withColumns(
            {
                "previous": lagged,
                "_has_next": lead("time").over(slice_window).isNotNull(),
            }
        )
        .transform(
            _group_slice_boundaries, key, col("previous").isNotNull() & col("_has_next")
        )
        .withColumn("previous", coalesce("previous", lagged))
        .drop("_slice", "_has_next")
    )


def find_runs(
    samples: DataFrame,
    key: str,
    value: str,
    totals: Aggregations | None = None,
    slice_length: str = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Return one row per maximal run of consecutive samples with the same value for a key (gaps and islands).

    Times must be unique per key and values non-null. Each run has the key, the value, the `start_time` and `last_time`
    of its samples, the count `samples`, the preceding run's `previous_value` and the following run's `next_start`.
    `totals` maps additional columns to aggregate functions that can be applied in stages, such as sum, min and max.
    """
    totals = {"last_time": F.max, "samples": F.sum, **(totals or {})}
    single_sample_runs = in_slices(samples, key, slice_length).withColumns(
        {
            "start_time": col("time"),
            "last_time": col("time"),
            "samples": lit(1),
            "previous_value": lit(None),
            "next_start": lit(None),
        }
    )
    return (
        single_sample_runs.transform(_merge_adjacent_runs, key, value, totals)
        .transform(
            _group_slice_boundaries,
            key,
            col("previous_value").isNotNull() & col("next_start").isNotNull(),
        )
        .transform(_merge_adjacent_runs, key, value, totals)
        .drop("_slice")
    )


def forward_fill(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    tiebreak: Sequence[Column] = (),
    slice_length: str = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Fill nulls in `columns` with the key's last non-null value, with no limit on lookback.

    `tiebreak` orders rows with the same timestamp; each column may be non-null in at most one of those rows.
    """
    sliced = materialize(_with_time_slice(rows, slice_length))
    slice_last_values = sliced.groupBy(key, "_slice").agg(
        *(
            max_by(name, when(col(name).isNotNull(), col("time"))).alias(name)
            for name in columns
        )
    )
    prior_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with an extra row that has a null time and carries forward the last values of earlier slices.
    seed_rows = slice_last_values.withColumns(
        {name: last(name, ignorenulls=True).over(prior_slices) for name in columns}
    )
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(asc_nulls_first("time"), *tiebreak)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: last(name, ignorenulls=True).over(fill_window) for name in columns}
        )
        .filter(col("time").isNotNull())
        .drop("_slice")
    )


def as_of(
    events: DataFrame,
    history: DataFrame,
    key: str,
    inclusive: bool = True,
    slice_length: str = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """As-of join each event to the latest preceding `history` row for its key, with nulls if there is none.

    If `inclusive`, a row with the same timestamp also matches. `history` must have unique times per key and no nulls.
    """
    value_columns = [name for name in history.columns if name not in (key, "time")]
    combined = events.withColumn("_is_event", lit(True)).unionByName(
        history.withColumn("_is_event", lit(False)), allowMissingColumns=True
    )
    tiebreak = asc("_is_event") if inclusive else desc("_is_event")
    return (
        forward_fill(combined, key, value_columns, [tiebreak], slice_length)
        .filter("_is_event")
        .drop("_is_event")
    )


def _with_time_slice(rows: DataFrame, slice_length: str) -> DataFrame:
    return rows.withColumn("_slice", floor_time("time", slice_length))


def _group_slice_boundaries(rows: DataFrame, key: str, is_inner: Column) -> DataFrame:
    """Move each slice's first and last row into one partition per key, so rows across a boundary become adjacent."""
    return repartition_by_size(
        rows.withColumn("_slice", when(is_inner, col("_slice"))), key, "_slice"
    )


def _merge_adjacent_runs(
    pieces: DataFrame, key: str, value: str, totals: Aggregations
) -> DataFrame:
    """Merge adjacent partial runs that have the same value within a slice."""
    slice_window = Window.partitionBy(key, "_slice").orderBy("start_time")
    with_neighbours = pieces.withColumns(
        {
            "previous_value": coalesce("previous_value", lag(value).over(slice_window)),
            "next_start": coalesce("next_start", lead("start_time").over(slice_window)),
        }
    )
    is_run_start = ~col(value).eqNullSafe(col("previous_value"))
    run_start = F.max(when(is_run_start, col("start_time"))).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_neighbours.withColumn("_run", run_start)
        .groupBy(key, "_slice", "_run", value)
        .agg(
            min_by("previous_value", "start_time").alias("previous_value"),
            max_by("next_start", "start_time").alias("next_start"),
            *(agg_func(name).alias(name) for name, agg_func in totals.items()),
        )
        .withColumnRenamed("_run", "start_time")
    )
