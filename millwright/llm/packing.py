"""Pack documents into training sequences with little padding, splitting only those that exceed the sequence length."""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from millwright.llm.arrays import (
    RaggedArray,
    as_binary,
    split_batches_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from millwright.llm.bin_packing import BinPattern, pack_histogram
from millwright.llm.documents import unpack_row, pack_row
from millwright.llm.encoders import Encoder, WordEncoder, make_worker_encoder_factory
from millwright.operators.ranking import with_row_number
from millwright.session import session_settings
from millwright.sources.scratch import materialize

CAPACITY = 2048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Token ids are small integers stored in four bytes, so they only compress well with an entropy-coding codec.
ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    encoder_cls: Callable[[str], Encoder] = WordEncoder,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of `capacity` tokens; the last may be shorter.

    `start` is the piece's token offset in the document, and `ids` holds its tokens as little-endian 32-bit integers.
    Null or empty text yields one piece containing only `eos_id`. Rows with a null id are included, and duplicate rows
    yield duplicate pieces. Other columns are not read. Use `MergingEncoder` for byte-level vocabularies.
    """
    get_encoder = make_worker_encoder_factory(
        docs.sparkSession, encoder_cls, tokenizer_file
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids, offsets = get_encoder().ids(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": as_binary(
                        RaggedArray(
                            np.insert(ids, offsets[1:], eos_id),
                            lengths_to_offsets(lengths),
                        )
                    ),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a 0-based `sequence_id` and a contiguous `offset` within it.

    Equal-length pieces are interchangeable, so the corpus is bin-packed as one histogram of at most `capacity` counts,
    and partitioning does not reduce packing efficiency. Pieces are then ranked by length and joined to their slots,
    with ties broken by `doc_id`. Duplicates each get a slot. Other columns pass through; empty input gives no rows.
    """
    with session_settings(pieces.sparkSession, ZSTD_COMPRESSION_CONF):
        materialized = materialize(
            pieces.select(monotonically_increasing_id().alias("row_id"), pack_row())
        )
    piece_lengths = materialized.select(
        "row_id", "row.doc_id", "row.piece", "row.length"
    )
    histogram = dict(
        piece_lengths.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    slots = _build_pattern_slots(
        pieces.sparkSession, pack_histogram(histogram, capacity)
    )

    # Copies of a document sort together, so round-robin assignment puts them in different sequences where possible.
    slot_index = col("place") - col("first_place")
    assignments = (
        with_row_number(
            piece_lengths, *map(col, ("length", "doc_id", "piece", "row_id"))
        )
        .join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < col("bins") * col("per_bin")))
        .select(
            "row_id",
            (col("first_bin") + slot_index % col("bins")).alias("sequence_id"),
            (
                col("first_offset") + floor(slot_index / col("bins")) * col("length")
            ).alias("offset"),
        )
    )
    return unpack_row(
        materialized.join(assignments, "row_id"),
        {name: col(name) for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `ids`, `length`, and its pieces' `doc_ids` and `offsets` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .withColumns(
            {
                "ids": concatenated_ids,
                "doc_ids": col("parts.doc_id"),
                "offsets": col("parts.offset"),
            }
        )
        .drop("parts")
    )


def _build_pattern_slots(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build one row per (pattern, length), mapping a range of piece ranks to bins and offsets.

    Each length produces only a few patterns, and a pattern has fewer than sqrt(2 * capacity) distinct lengths. The
    table's size is therefore bounded by the capacity alone, so it is safe to broadcast.
    """
    slots, first_bin = [], 0
    for lengths, num_bins in patterns:
        offset = 0
        for length, group in groupby(lengths):
            pieces_per_bin = len(list(group))
            slots.append((length, first_bin, offset, num_bins, pieces_per_bin))
            offset += pieces_per_bin * length
        first_bin += num_bins
    column_names = "length", "first_bin", "first_offset", "bins", "per_bin"
    columns = dict(
        zip(
            column_names,
            np.array(sorted(slots), np.int64).reshape(-1, len(column_names)).T,
        )
    )
    columns["first_place"] = (
        1 + lengths_to_offsets(columns["bins"] * columns["per_bin"])[:-1]
    )
    return spark.createDataFrame(pa.table(columns))
