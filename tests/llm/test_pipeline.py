import random
from collections import Counter

import pytest

import corpus_pipeline
from millwright.sources.scratch import materialize
from tests.building import collect_column, make_df
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rng = random.Random(13)
    text_a, text_b = (" ".join(random_words(rng, 200)) for _ in range(2))
    footer = "A notice at the foot of every page"
    texts = {
        1: f"{text_a}\n{footer}",
        2: f"{text_b}\n{footer}",
        3: f"{text_b} and more",
        4: "too short",
        5: text_a,
    }
    docs = make_documents(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in texts.items()]
        + edge_case_rows(),
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(
            stage(spark, with_conflicting_columns(docs), data_dir)
        )
    assert all(
        result.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        for result in list(results.values())[:-1]
    )
    assert collect_column(results["quality_rules"], "doc_id") == [
        None,
        1,
        2,
        3,
        5,
        9003,
        9005,
        9005,
    ]
    deduped = collect_by_doc_id(results["line_dedup"], "text", "n_chars")
    assert (deduped[1][0], deduped[2], deduped[5]) == (
        texts[1],
        (text_b, len(text_b)),
        ("", 0),
    )
    assert collect_column(results["near_duplicates"], "doc_id") == [
        None,
        1,
        2,
        5,
        9003,
        9005,
    ]
    repeat_counts = Counter(collect_column(results["source_mixing"], "doc_id"))
    assert repeat_counts[1] == repeat_counts[2] == 2 and repeat_counts[9003] == 1
    assert (
        Counter(
            collect_column(results["best_fit_packing"].filter("piece = 0"), "doc_id")
        )
        == repeat_counts
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed.columns
    )
