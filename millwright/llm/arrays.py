"""NumPy helpers for vectorized word-level processing of text batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per batch. The derived arrays use about twenty times as much memory.
BATCH_BYTES = 4 << 20

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte ranges within texts. The spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `BATCH_BYTES` of `text` each. A longer text is kept whole."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        bounds = [*find_run_starts(byte_offsets // BATCH_BYTES), len(batch)]
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def strings_to_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the bytes of each string, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(rows: RaggedArray) -> pa.Array:
    """Convert each row to an Arrow binary value containing its raw bytes."""
    offsets = pa.py_buffer(rows.offsets.astype(np.int64) * rows.values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(rows.values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(rows.offsets) - 1, [None, offsets, data]
    ).cast(pa.binary())


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(texts: RaggedArray) -> RaggedArray:
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return RaggedArray(texts.values + is_upper * np.uint8(0x20), texts.offsets)


def find_word_spans(texts: RaggedArray) -> Spans:
    """Return the byte spans of words delimited by ASCII whitespace."""
    in_word = ~is_whitespace(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return Spans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= MIX_SECOND
    return values ^ (values >> np.uint64(31))


def hash_spans(texts: RaggedArray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values), "<u8", padded, strides=1)

    def load_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return uint64_view[starts] << (8 * np.maximum(8 - (ends - starts), 0)).view(
            np.uint64
        )

    lengths = spans.ends - spans.starts
    hashes = (
        mix64(load_chunks(spans.starts, spans.ends))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_idx = concat_ranges(np.ones_like(long_spans), extra_chunks)
    span_idx = np.repeat(long_spans, extra_chunks)
    chunk_hashes = mix64(
        load_chunks(spans.starts[span_idx] + 8 * chunk_idx, spans.ends[span_idx])
    )
    np.add.at(
        hashes, span_idx, mix64(chunk_hashes + chunk_idx.view(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` words starting at each position, zero-padding past the end of the array."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    hashes = np.zeros_like(word_hashes)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    return mix64(hashes)
