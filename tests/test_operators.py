"""Test join, ranking, hierarchy and phrase search operators against brute-force implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    desc,
    desc_nulls_last,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from millwright.operators.hierarchy import subtree_totals
from millwright.operators.joins import lookup_join
from millwright.operators.phrases import find_phrases
from millwright.operators.ranking import running_counts, with_row_number
from millwright.operators.sizes import fits_broadcast, materialize_for_broadcast
from millwright.session import session_settings
from tests.building import arrow_table, collect_column, make_df
from tests.comparing import assert_same_rows


def test_fits_broadcast_requires_known_size_within_threshold(spark, awkward):
    assert fits_broadcast(awkward.sensors)
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.createDataFrame([(1,)], "unknown_size int"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert not fits_broadcast(awkward.sensors)


def test_small_subset_of_large_table_fits_broadcast_after_materialization(spark):
    large_df = spark.range(10**7)
    assert not fits_broadcast(large_df.filter("id < 5"))
    subset_df = materialize_for_broadcast(large_df.filter("id < 5"))
    assert fits_broadcast(subset_df) and collect_column(subset_df, "id") == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert not fits_broadcast(
        materialize_for_broadcast(large_df.select(xxhash64("id").alias("id")))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(
    spark, large_cluster, how
):
    fact_df = spark.range(6000).withColumn(
        "key", when(col("id") < 5000, 0).otherwise(nullif("id", lit(5500)))
    )
    lookup_df = spark.range(5800).select(
        col("id").alias("key"), (col("id") * 2).alias("fact")
    )
    joined_df = lookup_join(fact_df, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
    assert (
        max(collect_column(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 3500
    )


def test_row_numbers_are_consecutive_across_partitions(spark, large_cluster):
    df = spark.range(1000).withColumn("score", nullif(col("id") % 7, lit(3)))
    sort_cols = desc_nulls_last("score"), asc("id")
    ranked_df = with_row_number(df, *sort_cols)
    assert collect_column(ranked_df, "place") == list(range(1, 1001))
    assert collect_column(ranked_df, "id", "place") == [
        row.id for row in df.orderBy(*sort_cols).collect()
    ]


def test_running_counts_continue_across_partitions(spark, large_cluster):
    cumulative_df, totals = running_counts(
        spark.range(500), [desc("id")], {"sum": col("id")}
    )
    assert collect_column(cumulative_df, "sum") == list(accumulate(range(499, -1, -1)))
    assert totals == {"sum": sum(range(500))}


def random_parents() -> dict[int, int | None]:
    rng = random.Random(5)
    return {node: rng.choice([None, 999, *range(60)]) for node in range(60)}


HIERARCHIES = {
    "deep chain": {node: node - 1 for node in range(70)},
    "long loop with a tail": {
        node: (node + 1) % 37 if node < 37 else node - 1 for node in range(60)
    },
    "loops of even length": {
        0: 1,
        1: 0,
        2: 3,
        3: 4,
        4: 5,
        5: 2,
        6: 6,
        -1: 4,
        -2: 5,
        -3: -1,
    },
    "only roots": {1: None, 2: 77},
    "random": random_parents(),
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_totals(spark, shape):
    parents, paths = HIERARCHIES[shape], {}
    for node in parents:
        path = paths[node] = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
    expected = []
    for node, path in paths.items():
        root_and_depth = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
        expected.append(
            (
                node,
                *root_and_depth,
                sum(
                    descendant**2 + 1
                    for descendant in paths
                    if node in paths[descendant]
                ),
            )
        )

    nodes_df = make_df(
        spark,
        [(node, parent, node**2 + 1) for node, parent in parents.items()],
        "node long, up long, size long",
    )
    assert_same_rows(
        subtree_totals(nodes_df, "node", "up", ["size"]),
        arrow_table(expected, "node long, root_id long, depth int, size long"),
    )


@pytest.mark.parametrize("lengths", [(1, 2, 5), (13, 14, 300)])
def test_find_phrases(spark, lengths):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("aaaç🔧\n", k=size))
        for size in (0, 1, 13, 255, 256, 257, 512, 900)
    ]
    phrases = {
        text[start : start + n]
        for text in texts
        for n in lengths
        for start in (0, 250, len(text) - n)
    }
    phrases = sorted(phrase for phrase in phrases if len(phrase) in lengths)
    expected = [
        (phrase, text_id, text[start + len(phrase) :][:1])
        for text_id, text in enumerate(texts)
        for phrase in phrases
        for start in range(len(text))
        if text.startswith(phrase, start)
    ]
    matches_df = find_phrases(
        make_df(spark, [*enumerate(texts), (99, None)], "number int, text string"),
        make_df(spark, [(phrase,) for phrase in phrases], "phrase string"),
    )
    assert_same_rows(
        matches_df,
        arrow_table(expected, "phrase string, number int, next_character string"),
    )


def test_find_phrases_distributes_hot_phrase_across_partitions(spark, large_cluster):
    machine_name = when(col("id") % 10 > 0, "Caldeira 7").otherwise("Prensa 1")
    texts_df = spark.range(20_000).withColumn("text", concat(machine_name, lit("?")))
    matches_df = find_phrases(
        texts_df,
        make_df(
            spark, [("Caldeira 7",), ("Prensa 1",), ("Moinho 2",)], "phrase string"
        ),
    )
    counts = matches_df.groupBy("phrase", spark_partition_id()).count().collect()
    hot_key_counts = [row["count"] for row in counts if row.phrase == "Caldeira 7"]
    assert (sum(hot_key_counts), sum(row["count"] for row in counts)) == (
        18_000,
        20_000,
    )
    assert len(hot_key_counts) == 3 and max(hot_key_counts) < 0.6 * sum(hot_key_counts)
