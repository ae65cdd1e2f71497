"""Windowed streaming jobs: mean value per sensor and failure risk per machine."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    to_date,
    try_divide,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from millwright.functions.clock import window_start
from millwright.functions.numbers import finite_or_null
from millwright.functions.states import failure_labels
from millwright.functions.tallies import reading_to_partial_aggregate
from millwright.ml.examples import TARGET
from millwright.ml.machine_models import score_windows
from millwright.operators.joins import join_master
from millwright.operators.partitions import shuffle_partitions
from millwright.operators.reducing import reduce_within_partitions
from millwright.sources.plant import Plant
from millwright.sources.scratch import materialize
from millwright.sources.warehouse import MACHINE_WINDOW_KEY, Warehouse
from millwright.streaming.sink import changes_writer
from millwright.streaming.state import with_daily_state

# Each micro-batch writes one additional file per day for every this many shuffle partitions.
PARTITIONS_PER_FILE = 32


def window_means(plant: Plant, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the count, mean and labels per tag and window in `live_windows`. Late readings update their window."""
    table = warehouse.live_windows
    sensors = plant.sensors.select("tag", "location_id")
    labels = failure_labels()
    sum_columns = ("reading_count", "finite_count", "finite_sum")
    aggregations = dict.fromkeys(sum_columns, "sum") | dict.fromkeys(labels, "max")

    def update_state(incoming: pa.Table, state: pa.Table) -> tuple[pa.Table, pa.Table]:
        is_updated = pc.is_in(state["cell"], incoming["cell"])
        combined = pa.concat_tables(
            [state.filter(is_updated), incoming.select(state.column_names)]
        )
        merged = combined.group_by("cell", use_threads=False).aggregate(
            list(aggregations.items())
        )
        merged = merged.select(
            ["cell", *map("_".join, aggregations.items())]
        ).rename_columns(state.column_names)
        keys = incoming.select(["tag", "window_start"]).take(
            pc.index_in(merged["cell"], incoming["cell"])
        )
        updates = pa.table(
            keys.columns + merged.columns, keys.column_names + merged.column_names
        )
        return updates, pa.concat_tables([state.filter(pc.invert(is_updated)), merged])

    partials = plant.readings.withColumns(labels).select(
        "tag", window_start(), *reading_to_partial_aggregate(), *labels
    )
    partials = reduce_within_partitions(
        partials.select("tag", "window_start", *aggregations), aggregations
    )
    mean = try_divide("finite_sum", "finite_count").alias("mean_value")
    means = with_daily_state(
        partials, "window_start", list(aggregations), update_state
    ).select("tag", "window_start", "reading_count", mean, *labels)

    def enrich_and_repartition(batch_df: DataFrame) -> DataFrame:
        enriched = join_master(batch_df, sensors, "tag").select(
            "tag", *MACHINE_WINDOW_KEY, *batch_df.columns[2:]
        )
        # Stateful streams ignore the table's rebalance hint, so every task would otherwise write one file per day.
        files_per_day = (
            1 + shuffle_partitions(batch_df.sparkSession) // PARTITIONS_PER_FILE
        )
        return enriched.repartition(
            to_date("window_start"), pmod(xxhash64("tag"), lit(files_per_day))
        )

    return changes_writer(
        means, warehouse.checkpoint("window_means"), (table, enrich_and_repartition)
    )


def failure_scores(plant: Plant, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the failure risk per machine and window in `live_scores`, rescoring windows that receive new readings.

    The saved models are reloaded for every micro-batch, so retraining takes effect without a restart.
    """
    partial_sums = join_master(
        _partial_sums(plant.readings), plant.sensors.select("tag", "location_id"), "tag"
    )
    windows = partial_sums.groupBy(*MACHINE_WINDOW_KEY).agg(
        F.max(TARGET).alias(TARGET),
        collect_list(struct("tag", "value_sum", "value_count")).alias("sums"),
    )

    def rescore(batch_df: DataFrame) -> DataFrame:
        updates = materialize(batch_df)
        tag_means = (
            updates.select(*MACHINE_WINDOW_KEY, TARGET, inline("sums"))
            .groupBy(*MACHINE_WINDOW_KEY, TARGET, "tag")
            .agg(try_divide(F.sum("value_sum"), F.sum("value_count")).alias("value"))
        )
        models = warehouse.models.read().join(
            updates.select("location_id").distinct(), "location_id", "left_semi"
        )
        return score_windows(tag_means, models)

    return changes_writer(
        windows,
        warehouse.checkpoint("failure_scores"),
        (warehouse.live_scores, rescore),
    )


def _partial_sums(readings: DataFrame) -> DataFrame:
    """Pre-aggregate each Arrow batch by tag and window, so high-frequency sensors add little to per-machine state.

    A stream that updates its results allows only one aggregation, so this first stage runs map-side.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(
                ["tag", "window_start", TARGET], use_threads=False
            )
            yield from groups.aggregate(
                [("value", "sum"), ("value", "count")]
            ).to_batches()

    values = readings.select(
        "tag",
        window_start(),
        failure_labels()[TARGET].alias(TARGET),
        finite_or_null().alias("value"),
    )
    output_schema = f"tag string, window_start timestamp_ntz, {TARGET} int, value_sum double, value_count bigint"
    return values.mapInArrow(aggregate_batches, output_schema)
