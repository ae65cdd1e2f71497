"""Vectorized byte-pair encoding (BPE) over ragged arrays of sequences."""

from typing import NamedTuple

import numpy as np

from millwright.llm.arrays import RaggedArray, lengths_to_offsets, find_run_starts


class MergeTable(NamedTuple):
    """BPE merge rules: `pairs` packed into sorted integer keys, their `ranks`, and the `merged` symbol per rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray


def build_merge_table(merges: list[tuple[int, int, int]]) -> MergeTable:
    """Build a merge table from (left, right, merged) symbol triples in rank order."""
    left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
    pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
    ranks = np.argsort(pairs, kind="stable")
    return MergeTable(pairs[ranks], ranks.astype(np.int32), merged.astype(np.int32))


def apply_merges(sequences: RaggedArray, table: MergeTable) -> RaggedArray:
    """Apply BPE merges to each sequence and return the resulting symbols.

    Each pass merges all occurrences of the lowest-ranked pair in each sequence. Sequences with no mergeable pair are
    removed from the working arrays, and ranks are recomputed only for pairs adjacent to a merge.
    """
    num_sequences = len(sequences.offsets) - 1
    sentinel_rank = len(table.merged)
    symbols = sequences.values.astype(np.int32)
    sequence_ids = np.repeat(
        np.arange(num_sequences, dtype=np.int32), np.diff(sequences.offsets)
    )
    ranks = _lookup_pair_ranks(np.arange(len(symbols)), symbols, sequence_ids, table)
    finished = [(symbols[:0], sequence_ids[:0])]
    while len(symbols):
        starts = find_run_starts(sequence_ids)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts),
            np.diff(starts, append=len(sequence_ids)),
        )
        is_active = min_ranks < sentinel_rank
        finished.append((symbols[~is_active], sequence_ids[~is_active]))

        left_indices = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[left_indices] = table.merged[ranks[left_indices]]
        ranks[left_indices] = ranks[left_indices - 1] = -1
        is_active[left_indices + 1] = False
        symbols = symbols[is_active]
        sequence_ids = sequence_ids[is_active]
        ranks = ranks[is_active]
        stale_indices = np.flatnonzero(ranks < 0)
        ranks[stale_indices] = _lookup_pair_ranks(
            stale_indices, symbols, sequence_ids, table
        )

    symbols, sequence_ids = (np.concatenate(parts) for parts in zip(*finished))
    return RaggedArray(
        symbols[np.argsort(sequence_ids, kind="stable")],
        lengths_to_offsets(np.bincount(sequence_ids, minlength=num_sequences)),
    )


def _lookup_pair_ranks(
    left_indices: np.ndarray,
    symbols: np.ndarray,
    sequence_ids: np.ndarray,
    table: MergeTable,
) -> np.ndarray:
    right_indices = np.minimum(left_indices + 1, len(symbols) - 1)
    pairs = symbols[left_indices].astype(np.int64) << 32 | symbols[right_indices]
    table_indices = np.searchsorted(table.pairs, pairs)
    is_mergeable = (
        (table.pairs[table_indices] == pairs)
        & (right_indices > left_indices)
        & (sequence_ids[left_indices] == sequence_ids[right_indices])
    )
    return np.where(
        is_mergeable, table.ranks[table_indices], np.int32(len(table.merged))
    )


def _drop_overlapping_pairs(left_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as "aaaa", since pairs merge left to right."""
    starts = find_run_starts(left_indices - np.arange(len(left_indices)))
    first_of_run = np.repeat(
        left_indices[starts], np.diff(starts, append=len(left_indices))
    )
    return left_indices[(left_indices - first_of_run) % 2 == 0]
