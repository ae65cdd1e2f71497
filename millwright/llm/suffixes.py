"""Extract the candidate suffixes of a corpus at which a long maximal repeat can start.

A repeat is left-maximal if its occurrences are not all preceded by the same word. A suffix is therefore a candidate
only if its first `width` words occur elsewhere after a different word, which is determined by aggregating the windows
at all word positions. Each candidate is truncated where its words stop repeating or the next candidate in the document
covers the rest. This bounds the total size of the suffixes to a small multiple of the repeated text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.arrays import (
    Spans,
    strings_to_bytes,
    mix64,
    concat_ranges,
    hash_spans,
    hash_windows,
    find_word_spans,
)
from millwright.llm.census import WindowAggregator, apply_with_window_aggregates
from millwright.llm.documents import KEY_TYPE

SUFFIX_SCHEMA = f"key {KEY_TYPE}, start int, length int, suffix string"

# A window's aggregate value is a hash tag of the preceding word. The lowest bit is set once the window is seen twice.
REPEATED_FLAG = np.uint32(1)
NO_COMMON_PREDECESSOR = np.uint32(0)
UNIQUE, CONTINUES, OPENS = 0, 1, 2


def extract_candidate_suffixes(docs: DataFrame, width: int) -> DataFrame:
    """Return each candidate's document `key`, `start` and `length` in words, and single-spaced `suffix` text."""
    aggregator = WindowAggregator(
        partial(_hash_windows, width=width), _combine_predecessors, _classify_windows
    )
    return apply_with_window_aggregates(
        docs, aggregator, partial(_slice_suffixes, width=width), SUFFIX_SCHEMA
    )


def _window_starts(spans: Spans, width: int) -> np.ndarray:
    return concat_ranges(
        spans.offsets[:-1], np.maximum(np.diff(spans.offsets) - width + 1, 0)
    )


def _hash_windows(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    data = strings_to_bytes(block["text"])
    spans = find_word_spans(data)
    word_hashes = hash_spans(data, spans)
    tags = np.maximum(
        mix64(word_hashes).astype(np.uint32) & ~REPEATED_FLAG, np.uint32(2)
    )
    predecessor_tags = np.insert(tags, 0, NO_COMMON_PREDECESSOR)
    predecessor_tags[spans.offsets] = NO_COMMON_PREDECESSOR
    starts = _window_starts(spans, width)
    return hash_windows(word_hashes, width)[starts], predecessor_tags[starts]


def _combine_predecessors(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    tags = values & ~REPEATED_FLAG
    cumulative_changes = np.cumsum(np.diff(tags, prepend=tags[:1]) != 0, dtype=np.int32)
    last_indices = np.append(starts, len(values))[1:] - 1
    combined = np.where(
        cumulative_changes[last_indices] == cumulative_changes[starts],
        values[starts],
        NO_COMMON_PREDECESSOR,
    )
    return combined | (last_indices > starts) * REPEATED_FLAG


def _classify_windows(values: np.ndarray) -> np.ndarray:
    return np.select(
        [values == NO_COMMON_PREDECESSOR | REPEATED_FLAG, values & REPEATED_FLAG > 0],
        [OPENS, CONTINUES],
        UNIQUE,
    )


def _slice_suffixes(block: pa.Table, verdicts: np.ndarray, width: int) -> pa.Table:
    data = strings_to_bytes(block["text"])
    spans = find_word_spans(data)
    start_windows = np.flatnonzero(verdicts == OPENS)
    # A document's first window never continues a repeat, so suffixes cannot cross document boundaries.
    boundaries = np.append(np.flatnonzero(verdicts != CONTINUES), len(verdicts))
    lengths = (
        boundaries[np.searchsorted(boundaries, start_windows, "right")]
        - start_windows
        + width
        - 1
    )
    start_words = _window_starts(spans, width)[start_windows]
    row_indices = np.searchsorted(spans.offsets, start_words, "right") - 1

    raw_bytes = data.values.tobytes()
    byte_ranges = zip(
        spans.starts[start_words].tolist(),
        spans.ends[start_words + lengths - 1].tolist(),
    )
    texts = pa.array(
        [b" ".join(raw_bytes[start:end].split()) for start, end in byte_ranges],
        pa.binary(),
    )
    return pa.table(
        {
            "key": block["key"].take(row_indices),
            "start": (start_words - spans.offsets[row_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "suffix": texts.view(pa.string()),
        }
    )
