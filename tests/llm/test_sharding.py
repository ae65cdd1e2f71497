import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from millwright.llm import sharding
from millwright.llm.sharding import ShardedCorpus, reshard, write_shards
from millwright.llm.transfers import plan_transfers, allocate_proportionally
from tests.building import collect_column
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)


def assert_gapless(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected = {(shard, slot) for shard in counts for slot in range(counts[shard])}
    assert {(row.shard, row.slot) for row in rows} == expected


def test_transfer_plan_cost_matches_brute_force_minimum():
    rng = random.Random(10)
    for _ in range(60):
        sources, target_slots = rng.choices(range(3), k=5), rng.choices(range(4), k=6)
        costs = {
            (source, target): rng.randrange(6)
            for source in range(3)
            for target in range(4)
        }
        plan = plan_transfers(
            Counter(sources),
            [target_slots.count(target) for target in range(4)],
            lambda *edge: costs[edge],
        )
        moves = [(source, target) for source, target, size in plan for _ in range(size)]
        assert Counter(source for source, _ in moves) == Counter(sources)
        assert Counter(target for _, target in moves) <= Counter(target_slots)
        min_cost = min(
            sum(map(costs.get, zip(sources, assignment)))
            for assignment in permutations(target_slots, 5)
        )
        assert sum(map(costs.get, moves)) == min_cost


def test_capacities_are_allocated_and_validated():
    assert allocate_proportionally(10, [1, 1, 2, 0]) == [2, 3, 5, 0]
    with pytest.raises(ValueError):
        allocate_proportionally(10, [0])
    with pytest.raises(ValueError):
        plan_transfers({0: 5}, [4])


def test_reshard_moves_only_excess_rows_and_reuses_unchanged_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 7)
    docs = make_documents(
        spark, [(doc_id, "x" * 9) for doc_id in range(400)]
    ).repartition(4)
    skewed_shard_id = when(col("doc_id") < 40, 1).when(col("doc_id") < 60, 7)
    old = write_shards(docs, skewed_shard_id, str(tmp_path / "old layout"))
    new = reshard(old, [2, 1, 1], str(tmp_path / "new"))
    assert (old.sizes(), new.sizes()) == (
        {0: 3400, 1: 400, 7: 200},
        {0: 2000, 1: 1000, 2: 1000},
    )

    before = collect_by_doc_id(old.read(), "shard", "slot")
    after = collect_by_doc_id(ShardedCorpus(spark, new.folder).read(), "shard", "slot")
    assert (
        sum(before[doc_id][0] != after[doc_id][0] for doc_id in range(400)) == 140 + 20
    )
    assert all(before[doc_id] == after[doc_id] for doc_id in range(40))
    assert_gapless(new.read().collect())
    reused_df = (
        new.listing.join(old.listing.select("file"), "file")
        .groupBy("shard")
        .agg(F.sum("bytes").alias("bytes"))
    )
    first_shard_bytes, second_shard_bytes = collect_column(reused_df, "bytes", "shard")
    assert 1000 < first_shard_bytes <= 2000 and second_shard_bytes == 400


def test_reshard_preserves_edge_case_rows_and_input_columns(spark, tmp_path):
    rows = edge_case_rows()
    old = write_shards(
        with_conflicting_columns(make_documents(spark, rows)),
        col("doc_id") % 2,
        str(tmp_path / "old"),
    )
    actual = reshard(old, [1] * 8, str(tmp_path / "new")).read().collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in rows
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in actual)
    assert all(row.file == row["_metadata"] == "own" for row in actual)
    assert_gapless(actual)


def test_reshard_leaves_empty_and_balanced_corpora_unchanged(spark, tmp_path):
    empty = write_shards(make_documents(spark, []), lit(0), str(tmp_path / "empty"))
    assert reshard(empty, [1, 1], str(tmp_path / "still empty")).read().isEmpty()
    balanced = write_shards(
        make_documents(spark, [(0, "a"), (1, "b")]),
        col("doc_id"),
        str(tmp_path / "even"),
    )
    assert collect_column(
        reshard(balanced, [1, 1], str(tmp_path / "same")).listing, "file"
    ) == collect_column(balanced.listing, "file")
