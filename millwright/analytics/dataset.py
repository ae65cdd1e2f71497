"""Build the labelled training dataset of per-window sensor values for every machine.

The dataset uses long format (one row per window, location and tag) because one column per tag would require millions
of columns at fleet scale. `pivot_machine_dataset` pivots a single machine to wide format on demand.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from millwright.analytics.alignment import build_sensor_blocks, explode_sensor_block
from millwright.analytics.readings import build_label_table
from millwright.functions.clock import DEFAULT_WINDOW
from millwright.functions.numbers import finite_or_null, zero_if_null, safe_divide
from millwright.functions.tallies import has_value
from millwright.operators.joins import join_master
from millwright.sources.plant import Plant
from millwright.sources.table import partition_by_day

HISTORY_DAYS = 90

# Columns that precede and follow the sensor columns in wide format.
LEADING_COLUMNS = ("timestamp", "location_id", "location_name")
LABEL_COLUMNS = ("is_failure", "is_pre_failure", "machine_state")


def build_labelled_windows(
    plant: Plant, window_duration: str = DEFAULT_WINDOW
) -> DataFrame:
    """Return one training example per location and window that has a finite value, labelled from all its readings."""
    return build_label_table(plant, labels=(), every=window_duration)


def build_dataset_rows(
    plant: Plant,
    window_duration: str = DEFAULT_WINDOW,
    window_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per example and tag at its location, with the tag's window mean, or 0 if missing.

    `window_keys` optionally restricts which examples are built. Rows are partitioned by day before the sensor blocks
    are exploded, so writing them needs no further shuffle.
    """
    blocks = partition_by_day(
        build_sensor_blocks(plant, window_duration, window_keys).filter(has_value()),
        "window_start",
    )
    long_df = blocks.select(
        "window_start",
        "location_id",
        "location_name",
        explode_sensor_block(),
        *LABEL_COLUMNS,
    )
    return long_df.withColumn("value", zero_if_null("value"))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Return a one-row summary of size, time range and class balance. `examples` must have a `tags` count column."""
    subtotals = examples.groupingSets(
        [["window_start"], ["location_id"]], "window_start", "location_id"
    ).agg(
        count("*").alias("examples"),
        F.max("tags").alias("tag_count"),
        F.sum("is_failure").alias("failures"),
        F.sum("is_pre_failure").alias("pre_failures"),
    )

    def sum_over_locations(col_name: str) -> Column:
        return zero_if_null(
            F.sum(when(col("location_id").isNotNull(), col(col_name)))
        ).alias(col_name)

    totals = subtotals.agg(
        sum_over_locations("examples"),
        count("location_id").alias("location_count"),
        count("window_start").alias("window_count"),
        sum_over_locations("tag_count"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        sum_over_locations("failures"),
        sum_over_locations("pre_failures"),
    )
    return totals.withColumns(
        {
            "failure_percent": safe_divide(100 * col("failures"), col("examples")),
            "pre_failure_percent": safe_divide(
                100 * col("pre_failures"), col("examples")
            ),
        }
    )


def summarize_dataset(plant: Plant, window_duration: str = DEFAULT_WINDOW) -> DataFrame:
    """Summarize what `build_dataset_rows` would return, using the labelled windows instead of building the rows."""
    tag_counts = plant.tags.groupBy("location_id").agg(count("*").alias("tags"))
    return summarize_examples(
        build_labelled_windows(plant, window_duration).join(tag_counts, "location_id")
    )


def summarize_dataset_rows(dataset: DataFrame) -> DataFrame:
    """Compute the same summary as `summarize_dataset` from the rows written by a dataset build."""
    by_example = dataset.groupBy(
        "window_start", "location_id", "is_failure", "is_pre_failure"
    )
    return summarize_examples(by_example.agg(count("*").alias("tags")))


def pivot_machine_dataset(dataset: DataFrame, machine_id: int) -> DataFrame:
    """Pivot one machine's rows to wide format, with one column per tag, sorted by name."""
    machine_df = dataset.filter(col("location_id") == machine_id)
    tags = sorted(tag for (tag,) in machine_df.select("tag").distinct().collect())
    tag_aggs = (F.max(when(col("tag") == tag, col("value"))) for tag in tags)
    wide_df = machine_df.groupBy("window_start", "location_id", "location_name").agg(
        *tag_aggs, *map(F.max, LABEL_COLUMNS)
    )
    return wide_df.toDF(*LEADING_COLUMNS, *tags, *LABEL_COLUMNS)


def unpivot_wide_table(wide_df: DataFrame, tags: DataFrame) -> DataFrame:
    """Unpivot a wide table into dataset rows, keeping each sensor's values only for the location it belongs to."""
    id_cols = [*LEADING_COLUMNS, *LABEL_COLUMNS]
    quoted_tag_cols = (
        "`" + name.replace("`", "``") + "`"
        for name in wide_df.columns
        if name not in id_cols
    )
    long_df = wide_df.unpivot(id_cols, list(quoted_tag_cols), "tag", "value")
    return join_master(
        long_df,
        tags.select("location_id", col("tag_name").alias("tag")),
        "location_id",
        "tag",
    ).select(
        col("timestamp").cast("timestamp_ntz").alias("window_start"),
        col("location_id").cast("long"),
        *("location_name", "tag"),
        zero_if_null(finite_or_null()).cast("double").alias("value"),
        *(col(label).cast("int") for label in ("is_failure", "is_pre_failure")),
        "machine_state",
    )
