"""Compute a corpus-wide aggregate for every word window (n-gram), shuffling only a few bytes per window.

Exploding to one row per window, aggregating and joining back would shuffle ten times the corpus size. Instead,
documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its windows, so a hot window is
emitted only once per block, and sends one packed array per hash bucket. Each bucket merges the partial aggregates from
all blocks and returns a one-byte result per window to each block.

Within a bucket, windows are identified by a 32-bit hash, so about one in ten thousand collides with another and shares
its result. All occurrences of a window always get the same result. Use the results as a prefilter, and verify the
remaining candidates against the actual data.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from millwright.llm.arrays import (
    BATCH_BYTES,
    RaggedArray,
    as_binary,
    strings_to_bytes,
    lengths_to_offsets,
    find_run_starts,
)
from millwright.llm.documents import row_key, text_or_empty
from millwright.operators.partitions import shuffle_partitions, spread

# Per-row overhead in a block, excluding the text.
ROW_BYTES = 64


class WindowAggregator(NamedTuple):
    """The functions that define a per-window aggregation.

    `observe` returns a 64-bit hash and a 32-bit value for each window in a block. `combine(values, starts)` reduces
    each run to one value and must be associative and commutative. `judge` maps each final value to a one-byte result.
    """

    observe: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    judge: Callable[[np.ndarray], np.ndarray]


def apply_with_window_aggregates(
    docs: DataFrame,
    aggregator: WindowAggregator,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func` with each block (`key`, `text`) and its per-window results, in the order returned by `observe`.

    Blocks are deduplicated by key, and `repeats` holds the number of input rows with that key.
    """
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_partitions = max(
        ceil(total_bytes / BATCH_BYTES), shuffle_partitions(docs.sparkSession)
    )

    def aggregate_block(block: pa.Table) -> pa.Table:
        hashes, values = aggregator.observe(_deduplicate_block(block))
        slots, order, starts = _group_slots(_compute_slots(hashes, num_partitions))
        records = np.stack(
            [
                slots.astype("<u4"),
                aggregator.combine(values[order], starts).astype("<u4"),
            ],
            axis=1,
        )
        buckets = (slots >> np.uint64(32)).astype(np.int32)
        bucket_starts = find_run_starts(buckets)
        payloads = [
            _pack_records(records[start:end])
            for start, end in zip(bucket_starts, [*bucket_starts[1:], len(records)])
        ]
        block_ids = pa.repeat(block["block"][0], len(payloads))
        return pa.table(
            {
                "block": block_ids,
                "bucket": buckets[bucket_starts],
                "data": pa.array(payloads, pa.binary()),
            }
        )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        payloads = [_unpack_records(payload) for payload in bucket["data"].to_pylist()]
        slots, values = np.concatenate(payloads).T
        _, order, starts = _group_slots(slots)
        results = _expand_to_occurrences(
            aggregator.judge(aggregator.combine(values[order], starts)), order, starts
        )
        packed_results = as_binary(
            RaggedArray(
                results, lengths_to_offsets([len(payload) for payload in payloads])
            )
        )
        return bucket.select(["block", "bucket"]).append_column("data", packed_results)

    def apply_to_block(block: pa.Table, results: pa.Table) -> pa.Table:
        block = _deduplicate_block(block)
        _, order, starts = _group_slots(
            _compute_slots(aggregator.observe(block)[0], num_partitions)
        )
        return func(
            block,
            _expand_to_occurrences(
                strings_to_bytes(results.sort_by("bucket")["data"]).values,
                order,
                starts,
            ),
        )

    def build_blocks() -> DataFrame:
        return spread(
            texts.withColumn("block", pmod(F.hash("key"), lit(num_partitions))), "block"
        )

    payload_schema = "block int, bucket int, data binary"
    partial_aggs = (
        build_blocks().groupBy("block").applyInArrow(aggregate_block, payload_schema)
    )
    final_aggs = (
        spread(partial_aggs, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, payload_schema)
    )
    return (
        build_blocks()
        .groupBy("block")
        .cogroup(spread(final_aggs, "block").groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _deduplicate_block(block: pa.Table) -> pa.Table:
    """Deduplicate and sort a block by key, so the result does not depend on the input row order."""
    keys = block["key"].combine_chunks()
    key_pairs = np.stack(
        [keys.field("id").to_numpy(), keys.field("hash").to_numpy()], axis=1
    )
    unique_pairs, first_idx, counts = np.unique(
        key_pairs, axis=0, return_index=True, return_counts=True
    )
    unique_keys = pa.StructArray.from_arrays(list(unique_pairs.T), ["id", "hash"])
    return pa.table(
        {"key": unique_keys, "text": block["text"].take(first_idx), "repeats": counts}
    )


def _compute_slots(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a 64-bit slot: the bucket id in the high 32 bits, followed by the low 32 bits of the hash."""
    shift = np.uint64(32)
    return (
        (hashes >> shift) * np.uint64(num_buckets)
    ) >> shift << shift | hashes & np.uint64(0xFFFFFFFF)


def _group_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct slots, the argsort indices, and the start of each slot's run in sorted order."""
    order = np.argsort(slots)
    sorted_slots = slots[order]
    starts = find_run_starts(sorted_slots)
    return sorted_slots[starts], order, starts


def _expand_to_occurrences(
    results: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    expanded = np.empty(len(order), np.uint8)
    expanded[order] = np.repeat(results, np.diff(starts, append=len(order)))
    return expanded


def _pack_records(records: np.ndarray) -> bytes:
    """Serialize records with byte stream split encoding, so low-entropy bytes compress well in the shuffle."""
    return records.view(np.uint8).T.tobytes()


def _unpack_records(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, np.uint8).reshape(8, -1).T.copy().view("<u4")
