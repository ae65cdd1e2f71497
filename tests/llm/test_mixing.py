import random

import pytest
from pyspark.sql.functions import expr

from millwright.llm.mixing import (
    apply_mix,
    weights_by_name,
    plan_mix,
    cyclic_weights,
    water_fill,
)
from millwright.llm.queries import source_mix
from tests.building import collect_column, make_df, collect_tuples
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


@pytest.mark.parametrize(
    "budget, targets",
    [
        (16, [10, 4, 2, 0]),
        (50, [20, 20, 10, 0]),
        (200, [20, 60, 120, 0]),
        (9000, [20, 60, 2000, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, budget, targets
):
    sources = make_df(
        spark,
        [("a", 10, 5), ("b", 30, 2), ("c", 1000, 1), ("d", 50, 0)],
        SOURCES_SCHEMA,
    )
    assert collect_column(
        water_fill(sources, budget, 2), "target", "source"
    ) == pytest.approx(targets)


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (
            i,
            "w " * rng.randrange(1, 40),
            None,
            rng.choice(["B", "a", "a", "a", "é", None]),
        )
        for i in range(900)
    ]
    docs = make_documents(spark, rows)
    weights = cyclic_weights([5, 2, 1])
    plan = plan_mix(docs, weights)
    sources = plan.groupBy("source", "source_size", "target").agg(
        expr("sum(size * repeats) AS taken")
    )
    source_stats = {row.source: row for row in sources.collect()}
    assert all(abs(row.taken - row.target) <= 20 for row in source_stats.values())
    assert sum(row.target for row in source_stats.values()) == pytest.approx(
        1.5 * sum(len(row[1]) // 2 for row in rows)
    )
    assert all(
        source_stats[name].target == 2 * source_stats[name].source_size
        for name in ("B", None)
    )
    assert source_stats["a"].target == pytest.approx(2 * source_stats["é"].target)

    repeats = collect_by_doc_id(plan, "repeats")
    assert set(repeats.values()) == {1, 2}
    assert (
        collect_by_doc_id(plan_mix(docs.repartition(5), weights), "repeats") == repeats
    )
    assert collect_by_doc_id(plan_mix(docs, weights, seed=1), "repeats") != repeats


def test_edge_case_rows_are_repeated_as_planned(spark):
    rows = edge_case_rows() + [
        (9100, None, None, "silent"),
        (9101, "not wanted", None, "unnamed"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    plan = plan_mix(
        docs,
        weights_by_name({"web": 1, "books": 1, "silent": 1, None: 1}),
        total_epochs=5,
    )
    assert plan.count() == len(rows) and collect_by_doc_id(plan, "size") == {
        row[0]: len(split_words(row[1])) for row in rows
    }
    mixed = collect_tuples(apply_mix(docs, plan), "doc_id", "epoch", "key")
    assert sorted(mixed, key=str) == sorted(
        ((row[0], epoch, "own") for row in rows[:-2] for epoch in (0, 1)), key=str
    )


def test_empty_corpus_returns_empty_mix(spark):
    docs = make_documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, cyclic_weights([1]))).isEmpty()


def test_query_samples_150_percent_of_corpus_size(spark, medium_dir):
    mix = source_mix(spark, medium_dir).toArrow().to_pandas()
    assert mix.doc_id.is_unique and (mix.taken <= 2 * mix["size"]).all()
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.01)
