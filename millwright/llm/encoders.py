"""Batch tokenization on Spark workers.

Texts are split into roughly word-sized chunks at boundaries that no token crosses. Most chunks in a corpus repeat, so
each worker caches token ids by chunk and encodes only cache misses.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millwright.llm.arrays import (
    RaggedArray,
    Spans,
    strings_to_bytes,
    is_whitespace,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    find_word_spans,
)
from millwright.llm.merging import apply_merges, build_merge_table

# A worker clears its cache once it holds more token ids than this, which bounds its memory at about 100 MB.
REMEMBERED_IDS = 8_000_000
CHUNKS_PER_CALL = 20_000


class Encoder:
    """Base class for encoders that cache token ids by chunk. Subclasses implement `cut` and `encode_chunks`."""

    def __init__(self) -> None:
        self._forget()

    def cut(self, texts: RaggedArray) -> Spans:
        raise NotImplementedError

    def encode_chunks(self, chunks: list[str]) -> RaggedArray:
        raise NotImplementedError

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has no tokens."""
        cache_indices, offsets = self._look_up(texts)
        lengths = self._lengths[cache_indices]
        return RaggedArray(
            self._ids[concat_ranges(self._starts[cache_indices], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._lengths[cache_indices])[offsets])

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new chunks, then return each chunk's cache index and the offsets that group chunks by text."""
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        data = strings_to_bytes(texts)
        spans = self.cut(data)
        hashes, inverse = np.unique(hash_spans(data, spans), return_inverse=True)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))

        is_miss = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, "right"
        )
        raw = data.values.tobytes()
        miss_indices = unique_indices[is_miss]
        bounds = zip(
            spans.starts[miss_indices].tolist(), spans.ends[miss_indices].tolist()
        )
        self._remember(
            hashes[is_miss],
            [raw[start:end].decode(errors="replace") for start, end in bounds],
        )
        return np.searchsorted(self._hashes, hashes)[inverse], spans.offsets

    def _remember(self, hashes: np.ndarray, chunks: list[str]) -> None:
        if not chunks:
            return
        encoded_batches = [
            self.encode_chunks(chunks[i : i + CHUNKS_PER_CALL])
            for i in range(0, len(chunks), CHUNKS_PER_CALL)
        ]
        lengths = np.concatenate([np.diff(batch.offsets) for batch in encoded_batches])
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts,
            insert_indices,
            len(self._ids) + lengths_to_offsets(lengths)[:-1],
        )
        self._lengths = np.insert(self._lengths, insert_indices, lengths)
        self._ids = np.concatenate(
            [self._ids, *(batch.values.astype("<u4") for batch in encoded_batches)]
        )


class MergingEncoder(Encoder):
    """Encoder for byte-level BPE with the GPT-2 split pattern. Merges are vectorized across uncached chunks."""

    def __init__(self, definition: str):
        super().__init__()
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_gpt2_style = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_gpt2_style
            or config["normalizer"]
            or model["type"] != "BPE"
            or model.get("end_of_word_suffix")
        ):
            raise ValueError(
                "array merging needs a byte-level BPE without normalizer, prefix space or word suffix"
            )

        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._table = build_merge_table(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._pre_tokenize = Tokenizer.from_str(
            definition
        ).pre_tokenizer.pre_tokenize_str

        # Pre-tokens use one character per byte. Assign each special token an unused code point as a placeholder.
        id_by_code_point = {
            ord(token): token_id
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        self._specials = []
        for special_token in sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        ):
            code_point = max(id_by_code_point) + 1
            id_by_code_point[code_point] = special_token["id"]
            self._specials.append((special_token["content"], chr(code_point)))
        self._symbol_of_letter = np.zeros(max(id_by_code_point) + 1, np.int32)
        self._symbol_of_letter[list(id_by_code_point)] = list(id_by_code_point.values())

    def cut(self, texts: RaggedArray) -> Spans:
        """Split before whitespace that follows a visible ASCII character, and before a space that precedes one."""
        data = texts.values
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & is_whitespace(data[1:])
        is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
        )

    def encode_chunks(self, chunks: list[str]) -> RaggedArray:
        pre_tokens_by_chunk = [self._pre_tokens(chunk) for chunk in chunks]
        pre_tokens = list(chain.from_iterable(pre_tokens_by_chunk))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        unmerged = RaggedArray(
            self._symbol_of_letter[code_points],
            lengths_to_offsets(list(map(len, pre_tokens))),
        )
        merged = apply_merges(unmerged, self._table)
        return RaggedArray(
            merged.values,
            merged.offsets[lengths_to_offsets(list(map(len, pre_tokens_by_chunk)))],
        )

    def _pre_tokens(self, chunk: str) -> list[str]:
        for content, placeholder in self._specials:
            if content in chunk:
                return [
                    token
                    for part in chunk.split(content)
                    for token in (placeholder, *self._pre_tokens(part))
                ][1:]
        return [token for token, _ in self._pre_tokenize(chunk)]


class WordEncoder(Encoder):
    """Encoder for tokenizers that drop whitespace and encode words independently. Cache misses use `tokenizers`."""

    PROBE = "Two  words,\tthen 1 more\nline "

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        expected = self._tokenizer.encode(self.PROBE, add_special_tokens=False).ids
        if self.ids(pa.array([self.PROBE])).values.tolist() != expected:
            raise ValueError(
                "this tokenizer's ids depend on the white space between words"
            )

    def cut(self, texts: RaggedArray) -> Spans:
        return find_word_spans(texts)

    def encode_chunks(self, chunks: list[str]) -> RaggedArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )


def tokenizer_path(name: str) -> str:
    """Return the path of `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_worker_encoder_factory(
    spark: SparkSession, kind: Callable[[str], Encoder], tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the fixed-size tokenizer definition and return a function that lazily builds one encoder per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # A worker reuses its copy of a broadcast across tasks, so the encoder and its cache are reused too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["encoder"] = kind(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
