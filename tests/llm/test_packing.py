import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from millwright.llm.bin_packing import (
    BinPattern,
    best_fit_decreasing,
    fix_dominant_sets,
    pack_histogram,
)
from millwright.llm.encoders import tokenizer_path
from millwright.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from millwright.llm.queries import PACKING_TOKENIZER, packed_pieces, read_table
from tests.building import make_df
from tests.llm.corpora import make_documents, edge_case_rows, with_conflicting_columns


def expand_bin_patterns(patterns: list[BinPattern]) -> list[tuple]:
    return [lengths for lengths, num_bins in patterns for _ in range(num_bins)]


@cache
def fewest_bins(items: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Return the minimum number of bins by exhaustive search over item orderings."""
    bin_counts = (
        (item > room)
        + fewest_bins(
            items[:i] + items[i + 1 :],
            capacity,
            (capacity if item > room else room) - item,
        )
        for i, item in enumerate(items)
    )
    return min(bin_counts, default=0)


def count_pieces(rows, capacity: int = 2048) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    piece_counts = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_counts[
                doc_id, piece, start, zlib.crc32(token_ids[start : start + capacity])
            ] += 1
    return piece_counts


def assert_gapless(rows, capacity: int = 2048) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_fix_dominant_sets_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(6), set()
    for _ in range(400):
        items = sorted(
            rng.randint(rng.choice([2, 6]), rng.choice([14, 22]))
            for _ in range(rng.randint(1, 8))
        )
        remaining_counts = np.bincount(items, minlength=31)
        fixed_bins = expand_bin_patterns(fix_dominant_sets(remaining_counts))
        remaining_items = tuple(np.repeat(np.arange(31), remaining_counts).tolist())
        assert (
            sorted(
                [
                    *remaining_items,
                    *(item for bin_items in fixed_bins for item in bin_items),
                ]
            )
            == items
        )
        assert len(fixed_bins) + fewest_bins(remaining_items, 30) == fewest_bins(
            tuple(items), 30
        )
        set_sizes |= set(map(len, fixed_bins))
    assert set_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(7)
    for _ in range(100):
        items, loads = [rng.randint(1, rng.choice([10, 40])) for _ in range(200)], []
        for item in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + item <= 40), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        packed = expand_bin_patterns(
            best_fit_decreasing(np.bincount(items, minlength=41))
        )
        assert sorted(map(sum, packed)) == sorted(loads)
        assert sorted(item for bin_items in packed for item in bin_items) == sorted(
            items
        )


def test_packs_billions_of_items_with_few_patterns():
    counts = {length: 10**10 // (length + 200) for length in range(1, 2049)}
    patterns = pack_histogram(counts, 2048)
    assert len(patterns) < 4 * 2048
    assert (
        sum(num_bins for _, num_bins in patterns)
        <= 1.0001 * sum(length * n for length, n in counts.items()) / 2048
    )


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    rows = edge_case_rows() + [(1, "a " * 2047), (2, "a " * 2048)]
    packed = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(make_documents(spark, rows)),
            tokenizer_path(PACKING_TOKENIZER),
        )
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert_gapless(pieces)
    stored_ids = (
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        for row in pieces
    )
    actual = Counter(
        (row.doc_id, row.piece, row.start, zlib.crc32(token_ids))
        for row, token_ids in zip(pieces, stored_ids)
    )
    assert actual == count_pieces(rows)


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, []), tokenizer_path(PACKING_TOKENIZER)
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="cannot pack"):
        pack_pieces(
            make_df(spark, [(1, 0, 11)], "doc_id bigint, piece int, length bigint"),
            capacity=10,
        )


def test_query_is_within_one_sequence_of_lower_bound(spark, small_dir):
    rows = packed_pieces(spark, small_dir).collect()
    actual = Counter((row.doc_id, row.piece, row.start, row.ids_crc32) for row in rows)
    assert actual == count_pieces(read_table(spark, small_dir).collect())
    assert assert_gapless(rows) <= sum(row.length for row in rows) // 2048 + 2
