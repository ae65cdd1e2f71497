"""Join large, skewed fact tables to dimension tables of any size."""

from collections import defaultdict
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, lit, pmod, sequence

from millwright.functions.rules import first_match
from millwright.operators.partitions import shuffle_partitions
from millwright.operators.sizes import fits_broadcast, known_source_bytes

# Fraction of fact rows sampled to detect hot keys. Affects only partitioning, never the join result.
SKEW_SAMPLE_FRACTION = 0.01

# Maximum number of most frequent keys to salt. Any other key holds under 0.1% of the rows and is joined unsalted.
MAX_SALTED_KEYS = 1000

# Salt buckets are this many times smaller than a partition, so a few landing in the same partition cause no skew.
SALTS_PER_PARTITION = 8

# Maximum dimension data, measured by source file size, that one task can hold as a hash table.
HASH_JOIN_BYTES_PER_TASK = 8 * 2**20


def join_master(
    df: DataFrame, dim_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join unskewed data, such as per-window aggregates, to a dimension table of any size."""
    return df.join(
        broadcast(dim_df) if fits_broadcast(dim_df) else dim_df, list(keys), how
    )


def with_shuffle_hash_hint(dim_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if each partition of `dim_df` is small enough, to avoid sorting the fact table."""
    size_bytes = known_source_bytes(dim_df)
    fits = (
        size_bytes is not None
        and size_bytes
        <= HASH_JOIN_BYTES_PER_TASK * shuffle_partitions(dim_df.sparkSession)
    )
    return dim_df.hint("shuffle_hash") if fits else dim_df


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a possibly skewed `fact_df` to `dim_df`, which must have no hot keys of its own.

    If `dim_df` is small enough, it is broadcast to avoid shuffling `fact_df`. Otherwise both sides are shuffled: fact
    rows with a hot key are salted by the hash of `spread_by`, and the matching dimension row is replicated per salt.
    Adaptive query execution splits partitions that are still too large, for example due to many identical rows.
    Streams cannot be sampled in advance and are not salted, so join inside `foreachBatch` if a stream has hot keys.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), join_key, how)
    if fact_df.isStreaming:
        return fact_df.join(dim_df, join_key, how)
    num_salts = _salts_per_key(fact_df, join_key)
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(
        with_shuffle_hash_hint(replicated_df), [join_key, "_salt"], how
    ).drop("_salt")


def _salts_per_key(fact_df: DataFrame, join_key: str) -> Column:
    """Return each key's salt count: a power of two proportional to its share of the fact rows, and 1 for most keys."""
    num_buckets = SALTS_PER_PARTITION * shuffle_partitions(fact_df.sparkSession)
    key_counts = (
        fact_df.select(join_key)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .rollup(join_key)
        .count()
    )
    top_counts = key_counts.orderBy(desc("count")).take(1 + MAX_SALTED_KEYS)
    sample_size = top_counts[0]["count"] if top_counts else 0

    keys_by_num_salts = defaultdict(list)
    for value, count in top_counts:
        if value is not None and count * num_buckets > sample_size:
            keys_by_num_salts[
                2 ** ceil(log2(count * num_buckets / sample_size))
            ].append(value)
    salt_rules = [
        (col(join_key).isin(values), num_salts)
        for num_salts, values in keys_by_num_salts.items()
    ]
    return first_match([(col(join_key).isNull(), num_buckets), *salt_rules], 1)
