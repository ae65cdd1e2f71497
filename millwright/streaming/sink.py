"""Exactly-once writes of streaming micro-batches to tables.

After a restart, Spark replays the unfinished micro-batch with the same batch id. Each table commits that id atomically
with the data, which makes the writes idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millwright.sources.scratch import scratch_scope
from millwright.sources.table import Table

# Keep state on local disk and checkpoint only each micro-batch's changes. Explicit session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A target table, and the function that transforms a micro-batch into the rows to write to it.
Step = tuple[Table, Callable[[DataFrame], DataFrame]]


def write_micro_batch(batch_df: DataFrame, batch_id: int, *steps: Step) -> None:
    """Run, in order, the steps that have not committed this micro-batch. Upsert into keyed tables; append to others.

    A step's scratch files are removed when it ends, so it must not keep a DataFrame for a later step.
    """
    for table, transform in steps:
        last_batch_id = table.notes().get("increment", -1)
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{table.path} is ahead of its stream; was the checkpoint lost?"
            )
        if last_batch_id < batch_id:
            write_fn = table.upsert if table.key else table.append
            with scratch_scope():
                write_fn(transform(batch_df), increment=batch_id)
        else:
            # Force evaluation: Spark commits streaming aggregation state only when the micro-batch is computed.
            batch_df.write.format("noop").mode("append").save()


def table_writer(
    stream_df: DataFrame, checkpoint_location: str, *steps: Step
) -> DataStreamWriter:
    """Return a stream writer that runs `steps` on every micro-batch."""
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_location
    ).foreachBatch(
        lambda batch_df, batch_id: write_micro_batch(batch_df, batch_id, *steps)
    )


def changes_writer(
    aggregated_df: DataFrame, checkpoint_location: str, step: Step
) -> DataStreamWriter:
    """Return an update-mode stream writer that runs `step` on the aggregates changed by each micro-batch."""
    conf = aggregated_df.sparkSession.conf
    for key, default in STATE_DEFAULTS.items():
        conf.set(key, conf.get(key, default))
    return table_writer(aggregated_df, checkpoint_location, step).outputMode("update")
