import random

from pyspark.sql.functions import lit

from millwright.llm.fingerprints import (
    IBLT_WIDTH,
    compare_versions,
    diff_fingerprints,
    paragraph_digests,
)
from tests.building import make_df
from tests.llm.corpora import edge_case_rows, with_conflicting_columns

VERSIONS_SCHEMA = "doc_id bigint, old string, new string"


def paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")} - {""}


def numbered_paragraphs(*ranges: range) -> str:
    return "\n".join(f"paragraph {number}" for numbers in ranges for number in numbers)


def test_iblt_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    texts = [row[1] for row in edge_case_rows()] + [
        "\n".join(f" p{rng.randrange(size)}\t" for _ in range(rng.randrange(size)))
        for size in (3, 20, 150) * 40
    ]
    rows = [
        (doc_id, old, new)
        for doc_id, (old, new) in enumerate(zip(texts, texts[3:] + texts[:3]))
    ]
    result = compare_versions(
        make_df(spark, rows, VERSIONS_SCHEMA), "old", "new"
    ).withColumns(
        {"before": paragraph_digests("old"), "after": paragraph_digests("new")}
    )
    for row in result.collect():
        old, new = paragraphs(row.old), paragraphs(row.new)
        assert row.new_change.removed == sorted(set(row.before) - set(row.after))
        assert row.new_change.added == sorted(set(row.after) - set(row.before))
        assert row.new_change.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_small_diff_decodes_from_fingerprints_and_large_diff_retries_with_wider_iblt(
    spark,
):
    original = numbered_paragraphs(range(4000))
    rows = [
        (0, original, numbered_paragraphs(range(5, 4003))),
        (1, original, numbered_paragraphs(range(3000), range(5000, 6000))),
    ]
    result = compare_versions(make_df(spark, rows, VERSIONS_SCHEMA), "old", "new")
    small, large = result.withColumn(
        "stored", diff_fingerprints("old_fingerprint", "new_fingerprint")
    ).collect()
    assert len(small.old_fingerprint.split()) <= 1 + 3 * IBLT_WIDTH
    assert small.stored == small.new_change and (
        len(small.stored.removed),
        len(small.stored.added),
    ) == (5, 3)
    assert (
        large.stored is None
        and large.new_change.width > IBLT_WIDTH
        and large.new_change.likeness == 0.6
    )


def test_treats_null_as_empty_text_and_preserves_other_columns(spark):
    df = with_conflicting_columns(
        make_df(spark, [(None, None, "")] * 2, VERSIONS_SCHEMA)
    ).withColumn("new_change", lit(0))
    result = compare_versions(df, "old", "new")
    first, second = result.collect()
    assert first == second and first.key == "own"
    assert (
        first.old_fingerprint == first.new_fingerprint
        and first.new_change.likeness == 1
    )
    assert (
        result.limit(0).isEmpty()
        and compare_versions(
            make_df(spark, [], VERSIONS_SCHEMA), "old", "new"
        ).isEmpty()
    )
