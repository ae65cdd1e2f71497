import random
from os.path import commonprefix

import pytest

from millwright.llm.queries import substring_dedup
from millwright.llm.substring_dedup import SUBTREE_BYTES, dedup_substrings
from millwright.llm.suffix_tree import longest_earlier_matches, internal_nodes
from tests.building import collect_column
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    in_corpus_order,
    edge_case_rows,
    random_words,
    run_statement,
    with_conflicting_columns,
    split_words,
)


def expected_retained_words(rows: list[tuple], width: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in in_corpus_order(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ], len(removed)
    return results


def test_internal_nodes_are_branching_repeats():
    suffixes = [" ".join("banana$"[start:]).encode() for start in range(6)]
    assert sorted(
        (depth, sorted(leaves)) for depth, leaves in internal_nodes(suffixes)
    ) == [
        (1, [1, 5]),
        (2, [2, 4]),
        (3, [1, 3]),
    ]


def test_longest_earlier_matches_agree_with_brute_force():
    rng = random.Random(8)
    sequences = [
        rng.choices(["a", "ab", "b", "a\x01", "é"], k=rng.randint(1, 6))
        for _ in range(300)
    ]
    prefix_lengths = [
        [len(commonprefix([current, earlier])) for earlier in sequences[:i]]
        for i, current in enumerate(sequences)
    ]
    max_lengths = [max(lengths, default=0) for lengths in prefix_lengths]
    actual = longest_earlier_matches(
        [" ".join(sequence).encode() for sequence in sequences], 2
    )
    assert actual == [length if length >= 2 else 0 for length in max_lengths]


@pytest.mark.parametrize("subtree_bytes", [SUBTREE_BYTES, 1000])
def test_dedup_matches_brute_force_with_any_memory_budget(spark, subtree_bytes):
    """With the small budget, prefixes reach full length and the frequent passage's subtree still exceeds the limit."""
    rng = random.Random(9)
    frequent_passage = random_words(rng, 9)
    endings = [random_words(rng, 8) for _ in range(12)]
    texts = [random_words(rng, rng.randrange(60), vocabulary=3) for _ in range(40)]
    texts += [
        random_words(rng, rng.randrange(3)) + frequent_passage + rng.choice(endings)
        for _ in range(50)
    ]
    texts += [
        ["la"] * 50,
        ["tick", "tock"] * 30,
        frequent_passage[:5],
        frequent_passage[:6],
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in enumerate(texts)
    ] + edge_case_rows()

    deduplicated_df = dedup_substrings(
        with_conflicting_columns(make_documents(spark, rows)), 6, subtree_bytes
    )
    actual = {
        doc_id: (split_words(text), n_removed)
        for doc_id, (text, n_removed) in collect_by_doc_id(
            deduplicated_df, "text", "n_removed"
        ).items()
    }
    assert actual == expected_retained_words(rows, 6)
    assert collect_column(deduplicated_df, "key") == ["own"] * len(rows)


def test_dedup_preserves_first_occurrence_and_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, " start\na  b c d\n\nend\tA b c"),
        (3, None),
        (None, "b c d"),
    ]
    assert collect_by_doc_id(
        dedup_substrings(make_documents(spark, rows), width=3), "text", "removed"
    ) == {
        1: ("a b c d", []),
        2: (" start\n\nend\tA b c", [(1, 5)]),
        3: (None, []),
        None: ("", [(0, 3)]),
    }
    assert dedup_substrings(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        substring_dedup(spark, small_dir), run_statement("substring_dedup", small_dir)
    )
