"""Map-side partial aggregation, for when the next shuffle uses only a subset of the grouping keys."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

# Approximate number of rows that a task buffers at a time.
CHUNK_ROWS = 500_000


def reduce_within_partitions(df: DataFrame, aggs: Mapping[str, str]) -> DataFrame:
    """Aggregate columns with `sum`, `min`, `max` or `list`, grouping by all other columns, without a shuffle.

    A group may produce several partial results, which the caller must aggregate again. Each output chunk is sorted
    by the grouping keys so that the next shuffle compresses well.
    """
    keys = [name for name in df.columns if name not in aggs]
    int_sum_cols = [
        name for name, dtype in df.dtypes if aggs.get(name) == "sum" and dtype == "int"
    ]
    df = df.withColumns({name: col(name).cast("long") for name in int_sum_cols}).select(
        *keys, *aggs
    )

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = (
            pa.Table.from_batches(chunk)
            .group_by(keys, use_threads=False)
            .aggregate(list(aggs.items()))
        )
        groups = groups.select([*keys, *map("_".join, aggs.items())]).rename_columns(
            [*keys, *aggs]
        )
        return (
            groups.combine_chunks()
            .sort_by([(key, "ascending") for key in keys])
            .to_batches(10_000)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= CHUNK_ROWS:
                yield from aggregate_chunk(chunk)
                chunk = []
        if chunk:
            yield from aggregate_chunk(chunk)

    array_cols = {
        name: array(name, lit(None))
        for name, agg_func in aggs.items()
        if agg_func == "list"
    }
    return df.mapInArrow(
        aggregate_partition, df.withColumns(array_cols).schema.toNullable()
    )
