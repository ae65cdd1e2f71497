"""Build per-document word shingle sets, keeping only the data needed for a similarity join."""

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.arrays import (
    RaggedArray,
    ascii_lower,
    strings_to_bytes,
    lengths_to_offsets,
    find_run_starts,
    hash_spans,
    hash_windows,
    find_word_spans,
)
from millwright.llm.census import WindowAggregator, apply_with_window_aggregates
from millwright.llm.documents import KEY_TYPE

SHINGLE_SET_SCHEMA = f"key {KEY_TYPE}, repeats bigint, n_shingles bigint, digest binary, shared binary, prefix array<bigint>"


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per `key` with its shingle set's size and `digest` (null for an empty set).

    `shared` is the sorted array of shingle hashes that also occur in other documents. `prefix` holds the shared
    shingles used for prefix filtering: with shingles ordered by ascending frequency, two sets can only meet the
    threshold if their prefixes overlap. Both columns are null for sets with too many unique shingles to meet the
    threshold, which applies to most of a corpus.
    """
    aggregator = WindowAggregator(
        partial(_emit_shingle_counts, width=width), np.add.reduceat, _frequency_class
    )
    return apply_with_window_aggregates(
        docs,
        aggregator,
        partial(_build_shingle_set_table, width=width, threshold=threshold),
        SHINGLE_SET_SCHEMA,
    )


def compute_sorted_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> RaggedArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than `width` words is one shingle."""
    data = ascii_lower(strings_to_bytes(texts))
    spans = find_word_spans(data)
    word_hashes = hash_spans(data, spans)
    window_hashes = hash_windows(word_hashes, width)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return hash_windows(word_hashes[start:end], width)[:1]
        sorted_hashes = np.sort(window_hashes[start : end - width + 1])
        return sorted_hashes[find_run_starts(sorted_hashes)]

    sets = [
        get_distinct_shingles(start, end)
        for start, end in zip(spans.offsets.tolist(), spans.offsets[1:].tolist())
    ]
    return RaggedArray(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))


def _emit_shingle_counts(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles = compute_sorted_shingles(block["text"], width).values
    return shingles, np.ones(len(shingles), np.uint32)


def _frequency_class(documents: np.ndarray) -> np.ndarray:
    """Bucket document frequencies on a log scale: 0 for a single document, plus 4 per doubling."""
    return (4 * np.log2(documents)).astype(np.uint8)


def _build_shingle_set_table(
    block: pa.Table, classes: np.ndarray, width: int, threshold: Fraction
) -> pa.Table:
    shingles, offsets = compute_sorted_shingles(block["text"], width)
    digests, shared_buffers, prefixes = [], [], []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        doc_shingles = shingles[start:end]
        freq_classes = classes[start:end]
        digests.append(
            blake2b(doc_shingles, digest_size=16).digest()
            if len(doc_shingles)
            else None
        )
        shared = doc_shingles[freq_classes > 0]
        min_overlap = -(
            -len(doc_shingles) * threshold.numerator // threshold.denominator
        )
        if len(shared) >= min_overlap > 0:
            freq_order = np.argsort(freq_classes[freq_classes > 0], kind="stable")
            shared_buffers.append(shared.tobytes())
            prefixes.append(
                shared[freq_order[: len(shared) - min_overlap + 1]].view(np.int64)
            )
        else:
            shared_buffers.append(None)
            prefixes.append(None)
    return pa.table(
        {
            "key": block["key"],
            "repeats": block["repeats"],
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_buffers, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
