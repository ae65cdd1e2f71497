import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millwright.llm import encoders
from millwright.llm.arrays import RaggedArray
from millwright.llm.encoders import MergingEncoder, WordEncoder, tokenizer_path
from millwright.llm.merging import apply_merges, build_merge_table
from millwright.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    read_table,
    token_counts,
)
from millwright.llm.token_counts import count_tokens
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x7f\x85\xa0  　​́﻿",
    *[
        "  ",
        " ",
        " ",
        "the",
        "The",
        "'s",
        "'ll",
        "'",
        "aaaa",
        "a",
        "123",
        "²",
        "!!",
        ".",
        "é",
        "e",
        "à",
        "Σ",
        "İ",
        "ß",
    ],
    *[
        "日本",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
        "internationalization",
        "==========",
    ],
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@pytest.mark.parametrize(
    "kind, name",
    [(MergingEncoder, COUNTING_TOKENIZER), (WordEncoder, PACKING_TOKENIZER)],
)
def test_token_ids_match_reference_on_edge_cases_across_cache_evictions(
    kind, name, monkeypatch
):
    monkeypatch.setattr(encoders, "REMEMBERED_IDS", 20_000)
    rng = random.Random(5)
    tokenizer = load_reference_tokenizer(name)
    encoder = kind(tokenizer.to_str())
    for _ in range(8):
        code_points = rng.sample(range(0xD800), 5) + rng.sample(
            range(0xE000, 0x32000), 4
        )
        fragments = FRAGMENTS + list(map(chr, code_points))
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)
        ]
        ids, offsets = encoder.ids(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            ), repr(text)


@pytest.mark.parametrize(
    "kind, name",
    [(MergingEncoder, PACKING_TOKENIZER), (WordEncoder, COUNTING_TOKENIZER)],
)
def test_encoder_rejects_incompatible_tokenizer(kind, name):
    with pytest.raises(ValueError):
        kind(load_reference_tokenizer(name).to_str())


def test_merges_apply_per_sequence_by_rank_then_left_to_right():
    table = build_merge_table([(1, 2, 7), (0, 0, 5), (0, 1, 8), (5, 5, 6)])
    sequences = RaggedArray(
        np.array([0, 0, 0, 0, 0, 0, 1, 2, 0, 1, 2]), np.array([0, 5, 8, 8, 10, 11])
    )
    merged = apply_merges(sequences, table)
    assert (merged.values.tolist(), merged.offsets.tolist()) == (
        [6, 0, 0, 7, 8, 2],
        [0, 2, 4, 4, 5, 6],
    )


def test_count_tokens_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [(1, " a" * 512), (2, " a" * 513)]
    tokenizer = load_reference_tokenizer(COUNTING_TOKENIZER)
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows)),
        tokenizer_path(COUNTING_TOKENIZER),
    )
    actual = collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit", "key")
    assert counts_df.count() == len(rows) and (actual[1][2], actual[2][2]) == (
        False,
        True,
    )
    for doc_id, text, *_ in rows:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert actual[doc_id] == (
            len((text or "").encode()),
            n_tokens,
            n_tokens > 512,
            "own",
        )
    assert (
        count_tokens(
            make_documents(spark, []), tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, small_dir):
    tokenizer = load_reference_tokenizer(COUNTING_TOKENIZER)
    texts = collect_by_doc_id(read_table(spark, small_dir), "text")
    expected = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    assert collect_by_doc_id(token_counts(spark, small_dir), "n_tokens") == expected
