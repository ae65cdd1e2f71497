"""Align each location's sensors on the time windows in which that location has readings.

Sensors are indexed per location and grouped into fixed-size blocks, and a single aggregation pivots each block to
one column per sensor. This scans the readings once, shuffles one row per block instead of one per sensor, and yields
nulls for sensors without readings without joining to a full window-by-sensor grid. Row width is bounded regardless
of how many sensors a machine has.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lag,
    lead,
    row_number,
    sequence,
    sort_array,
    when,
)

from millwright.functions.clock import DEFAULT_WINDOW, window_start
from millwright.functions.states import known_info, state_counts, window_labels
from millwright.functions.tallies import mean_value, merged
from millwright.operators.joins import join_master
from millwright.operators.partitions import repartition_by_size
from millwright.operators.sizes import fits_broadcast
from millwright.sources.plant import Plant, partial_tally

# Most machines need only one block of this size.
SENSORS_PER_BLOCK = 16

BLOCK_KEYS = ("location_id", "block")


def build_sensor_blocks(
    plant: Plant,
    window_duration: str = DEFAULT_WINDOW,
    window_keys: DataFrame | None = None,
    preaggregate: Callable[..., DataFrame] = partial_tally,
) -> DataFrame:
    """Return one row per window and block with its `tags` and mean `values`, for use with `explode_sensor_block`.

    Each row also includes the labels and `finite_count` computed across all blocks of that location and window.
    `window_keys` restricts the result to the given (`window_start`, `location_id`) pairs. `preaggregate` is the
    function that pre-aggregates the readings and joins them to their sensors.
    """
    sensors = _assign_block_slots(plant.sensors)
    block_tags = sensors.groupBy(*BLOCK_KEYS, "location_name").agg(
        sort_array(collect_list("tag")).alias("tags")
    )
    partial_aggs = preaggregate(
        plant.readings, sensors, window_start(window_duration), known_info()
    )
    return join_master(
        _fill_missing_blocks(_aggregate_blocks(partial_aggs, sensors, window_keys)),
        block_tags,
        *BLOCK_KEYS,
    )


def explode_sensor_block() -> Column:
    """Explode a `build_sensor_blocks` row into (`tag`, `value`) rows. `value` is null for sensors without readings."""
    return inline(arrays_zip("tags", F.slice("values", 1, array_size("tags")))).alias(
        "tag", "value"
    )


def _assign_block_slots(sensors: DataFrame) -> DataFrame:
    location_window = Window.partitionBy("location_id").orderBy("tag")
    sensor_index = row_number().over(location_window) - 1
    last_index = F.count("*").over(Window.partitionBy("location_id")) - 1
    return sensors.withColumns(
        {
            "block": floor(sensor_index / SENSORS_PER_BLOCK),
            "slot": sensor_index % SENSORS_PER_BLOCK,
            "last_block": floor(last_index / SENSORS_PER_BLOCK),
        }
    )


def _aggregate_blocks(
    partial_aggs: DataFrame, sensors: DataFrame, window_keys: DataFrame | None
) -> DataFrame:
    group_keys = ("window_start", *BLOCK_KEYS, "last_block")
    if window_keys is not None:
        partial_aggs = partial_aggs.join(
            window_keys, ["window_start", "location_id"], "left_semi"
        )
    if not fits_broadcast(sensors):
        # The shuffle join spreads a machine's sensors across partitions, so co-locate them before the rows are widened.
        partial_aggs = repartition_by_size(partial_aggs, "window_start", "location_id")
    return partial_aggs.groupBy(*group_keys).agg(
        array(
            *(mean_value(col("slot") == slot) for slot in range(SENSORS_PER_BLOCK))
        ).alias("values"),
        *merged("finite_count"),
        *(count.alias(state) for state, count in state_counts().items()),
    )


def _fill_missing_blocks(blocks: DataFrame) -> DataFrame:
    """Propagate labels to all blocks in a window, generating empty rows for missing blocks from adjacent ones."""
    block_window = Window.partitionBy("window_start", "location_id").orderBy("block")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_last = lead("block").over(block_window).isNull()
    return (
        blocks.select(
            *("window_start", "location_id", "values"),
            col("block").alias("reported"),
            (lag("block", default=-1).over(block_window) + 1).alias("first"),
            when(is_last, col("last_block")).otherwise(col("block")).alias("last"),
            F.sum("finite_count").over(unbounded_window).alias("finite_count"),
            *(
                F.sum(state).over(unbounded_window).alias(state)
                for state in state_counts()
            ),
        )
        .withColumn("block", explode(sequence("first", "last")))
        .select(
            *("window_start", *BLOCK_KEYS, "finite_count"),
            when(col("block") == col("reported"), col("values"))
            .otherwise(array())
            .alias("values"),
            *window_labels({state: col(state) for state in state_counts()}),
        )
    )
