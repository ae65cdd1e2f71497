import random

import pytest

from millwright.llm.line_dedup import dedup_batch, dedup_lines
from millwright.llm.line_index import LineIndex
from millwright.llm.queries import line_dedup
from tests.building import collect_column, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    collect_by_doc_id,
    make_documents,
    in_corpus_order,
    edge_case_rows,
    run_statement,
    with_conflicting_columns,
)


def brute_force(ordered_docs: list[tuple]) -> dict:
    first_doc_ids, results = {}, {}
    for doc_id, text in ordered_docs:
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\x0b\x0c\r")) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


def make_rows_with_shared_lines(doc_ids: range) -> list[tuple]:
    rng = random.Random(doc_ids.start)
    templates = [
        "shared line {}",
        "  SHARED line {}\r",
        "É shared LINE {}",
        "é shared line {}",
        "ok {}",
        "ééééééé {}",
        "",
    ]
    return [
        (
            i,
            "\n".join(
                rng.choice(templates).format(rng.randrange(30)) for _ in range(8)
            ),
        )
        for i in doc_ids
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_dedup_matches_brute_force_for_any_batch_count(spark, batches):
    rows = (
        make_rows_with_shared_lines(range(-20, 60))
        + edge_case_rows()[:-1]
        + [(None, "shared line 3\nonly in the last one")]
    )
    deduped = dedup_lines(
        with_conflicting_columns(make_documents(spark, rows)), batches=batches
    )
    assert collect_by_doc_id(deduped, "text", "n_lines", "n_dropped") == brute_force(
        in_corpus_order(rows)
    )
    assert collect_column(deduped, "key") == ["own"] * len(rows)


def test_treats_rows_with_same_id_as_one_document(spark):
    rows = [
        (1, "a line of both"),
        (1, "a line of both\nand more"),
        (2, "a line of both"),
    ]
    assert collect_column(
        dedup_lines(make_documents(spark, rows)), "n_dropped", "doc_id"
    ) == [0, 0, 1]
    assert dedup_lines(make_documents(spark, [])).isEmpty()


def test_index_supports_compaction_reopening_and_idempotent_replay(spark, tmp_path):
    batches = [
        make_rows_with_shared_lines(range(start, start + 4)) for start in (40, 30, 20)
    ]
    expected = brute_force([row for batch in batches for row in batch])
    for batch_id in (0, 1, 2, 1):
        deduped = dedup_batch(
            make_documents(spark, batches[batch_id]),
            batch_id,
            LineIndex(spark, str(tmp_path), 2, fanout=2),
        )
        assert (
            collect_by_doc_id(deduped, "text", "n_lines", "n_dropped").items()
            <= expected.items()
        )
    runs = sorted(path.name.partition("-buckets")[0] for path in tmp_path.iterdir())
    assert runs == [
        "batches-0-to-0",
        "batches-0-to-1",
        "batches-1-to-1",
        "batches-2-to-2",
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="batch 3"):
        dedup_batch(
            make_documents(spark, batches[0]),
            4,
            LineIndex(spark, str(tmp_path), 2, fanout=2),
        )


def test_index_runs_are_levelled_and_not_shuffled_in_joins(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    assert index.runs_before(16) == [
        range(0, 9),
        range(9, 12),
        range(12, 15),
        range(15, 16),
    ]
    lines = make_df(spark, [(b"a", 1), (b"b", 2)], "line_hash binary, doc_id bigint")
    plan = (
        lines.join(index.add(0, lines).hint("merge"), "line_hash", "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "SortMergeJoin" in plan.toString() and plan.toString().count("Exchange") == 1


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        line_dedup(spark, small_dir), run_statement("line_dedup", small_dir)
    )
