"""Global row numbers and cumulative sums, computed without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, spark_partition_id

from millwright.sources.scratch import materialize


def running_counts(
    df: DataFrame, order_by: Sequence[Column], counts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive cumulative sum column for each entry in `counts`. `order_by` must have no ties.

    Rows are range-partitioned, summed within each partition, and offset by the totals of the preceding partitions.
    Only those totals, one row per partition, are collected to the driver. Returns the DataFrame and the grand totals.
    """
    # Range boundaries are resampled on every evaluation, so materialize the partitioning before using it twice.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    range_sums = {row["_range"]: row for row in subtotals_df.collect()}

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_cols, totals = {}, {}
    for name, count in counts.items():
        subtotals = (
            range_sums[i][name] if i in range_sums else 0
            for i in range(max(range_sums, default=0) + 1)
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        cumulative_cols[name] = F.sum(count).over(window) + get(lit(offsets), "_range")
    return partitioned_df.withColumns(cumulative_cols).drop("_range"), totals


def with_row_number(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a `place` column with the 1-based global row number, ordered by `order_by`."""
    numbered_df, _ = running_counts(df, order_by, {"place": lit(1)})
    return numbered_df
