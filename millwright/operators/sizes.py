"""Estimate the size of a DataFrame from query plan statistics, without evaluating it."""

from pyspark.sql import DataFrame

from millwright.sources.scratch import materialize


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of `df`. Sources of unknown size use Spark's very large default."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def known_source_bytes(df: DataFrame) -> int | None:
    """Return `source_bytes`, or None if `df` is streaming or has a source of unknown size."""
    if df.isStreaming:
        return None
    size = source_bytes(df)
    return (
        size
        if size
        < df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the sources of `rows` add up to no more than `spark.sql.autoBroadcastJoinThreshold`.

    Spark's own estimate of a join is the product of its sides, which rules out even tiny ones. For master tables
    joined on their keys, the sum of the sources is the better measure.
    """
    return source_bytes(df) <= _broadcast_threshold(df)


def materialize_for_broadcast(dim_df: DataFrame) -> DataFrame:
    """Materialize `dim_df` if its actual size is needed to decide whether it can be broadcast.

    A filtered result, such as the sensors of one machine, may be only a few rows even if its source tables are large.
    """
    return (
        dim_df
        if _broadcast_threshold(dim_df) < 0 or fits_broadcast(dim_df)
        else materialize(dim_df)
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
