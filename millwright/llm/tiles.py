"""Comparing shingle sets in size-banded tiles: bitmap signatures bound the overlap, and sorted arrays settle it.

A tile gathers the sets that have one shingle in their prefixes and whose partners may lie in one band of sizes. Two
sets that reach the threshold always meet in some tile. The signature of a set flips one bit per shingle, so two
signatures differ in no more bits than the sets do in shingles (Sandes, Teodoro and Melo, 2020).
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    concat,
    explode,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from millwright.operators.joins import lookup_join
from millwright.operators.partitions import spread
from millwright.sources.scratch import materialize

# A larger tile is cut into a grid of cells with about this many sets on each side.
CELL_SIDE = 512
# A signature has four to eight bits per shingle, up to this many bytes.
MAX_SIGNATURE_LENGTH = 1 << 15


def with_signatures(sets: DataFrame) -> DataFrame:
    """Add the number of `shared` shingles as `n_shared`, and their bitmap as `signature`."""
    n_shared = (octet_length("shared") / 8).cast("bigint")
    return sets.withColumns(
        {"n_shared": n_shared, "signature": arrow_udf(_signatures, "binary")("shared")}
    )


def tile_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """One row per `tile` and `set_id`, with the tile's `n_members`.

    `n_rarer` counts the set's shingles that come before the tile's own. Tiles of one set are left out, and so are all
    but one of the tiles that have the same members, as near copies meet at nearly every shingle of their prefixes.
    """
    size = col("n_shingles")
    n_shared = col("n_shared")
    smallest_partner = ceil(size * threshold.numerator / threshold.denominator)
    postings = (
        sets.select(
            "set_id",
            size,
            (size - n_shared).alias("n_own"),
            posexplode("prefix").alias("place", "shingle"),
        )
        .withColumn(
            "band", explode(sequence(_size_band(smallest_partner), _size_band(size)))
        )
        .select(
            xxhash64("shingle", "band").alias("tile"),
            "set_id",
            (col("n_own") + col("place")).alias("n_rarer"),
        )
    )
    membership = [
        bit_xor(xxhash64("set_id", lit(half))).alias(f"members_{half}")
        for half in (0, 1)
    ]
    tiles = materialize(
        postings.groupBy("tile")
        .agg(F.count("*").alias("n_members"), *membership)
        .filter("n_members > 1")
        .groupBy("n_members", "members_0", "members_1")
        .agg(F.min("tile").alias("tile"))
        .select("tile", "n_members")
    )
    return lookup_join(postings, tiles, "tile", spread_by="set_id")


def join_on_tile(members: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per `tile` and its `n_members`, salted in proportion to that number."""
    salts = ceil(col("n_members") / CELL_SIDE)
    salted = members.withColumn("salt", pmod(xxhash64("set_id"), salts))
    copies = tiles.withColumn("salt", explode(sequence(lit(0), salts - 1)))
    return salted.join(copies.drop("n_members"), ["tile", "salt"]).drop("salt")


def select_center_probes(members: DataFrame) -> DataFrame:
    """Make the most typical member of each tile its only probe. Tiles of like size with the same probe become one."""
    most_typical = min_by("set_id", struct("n_rarer", "set_id"))
    centres = members.groupBy("tile", "n_members").agg(most_typical.alias("centre"))
    rounded_size = ceil(col("n_members") / CELL_SIDE) * CELL_SIDE
    probing = {
        "tile": xxhash64("centre", rounded_size),
        "n_members": rounded_size,
        "n_probes": lit(1),
        "is_probe": col("set_id") == col("centre"),
        "component": col("set_id"),
    }
    return (
        join_on_tile(members, centres)
        .withColumns(probing)
        .select("set_id", *probing)
        .distinct()
    )


def similar_in_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """The links (`set_id` < `other_id`, `jaccard`) between a tile's probes and its members of another `component`.

    Besides the columns of `tile_members`, a member has its `component`, `is_probe`, and the tile's rough `n_probes`.
    """

    def bound(cell: pa.Table) -> pa.Table:
        return _filter_by_overlap_bound(cell, threshold)

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_verify_pairs(batch, threshold) for batch in batches)

    cell = "tile", "row", "column"
    cells = spread(_assign_grid_cells(members.join(sets, "set_id")), *cell).groupBy(
        *cell
    )
    # Stored pairs have a known size, so when they are few, only the arrays that they need are shuffled.
    pairs = materialize(
        cells.applyInArrow(bound, "set_id bigint, other_id bigint").distinct()
    )
    arrays = sets.select("set_id", "n_shingles", "shared")
    others = arrays.toDF("other_id", "other_n_shingles", "other_shared").join(
        pairs, "other_id", "left_semi"
    )
    candidates = arrays.join(pairs, "set_id").join(others, "other_id")
    return candidates.mapInArrow(
        intersect, "set_id bigint, other_id bigint, jaccard double"
    )


def _size_band(size: Column) -> Column:
    """Sizes from one power of two to the next are a band."""
    return F.length(F.bin(size))


def _signatures(shared: pa.Array) -> pa.Array:
    def signature(shingles: np.ndarray) -> bytes:
        bits = min(max(4 << len(shingles).bit_length(), 64), 8 * MAX_SIGNATURE_LENGTH)
        flips = np.bincount(shingles.view(np.int64) & (bits - 1), minlength=bits)
        return np.packbits(flips & 1).tobytes()

    return pa.array(
        [signature(np.frombuffer(one.as_buffer(), np.uint64)) for one in shared],
        pa.binary(),
    )


def _assign_grid_cells(members: DataFrame) -> DataFrame:
    """Send each probe to one row of its tile's cells, and each member to one column."""

    def cells(own: str, every: str, cell: Callable[[Column, Column], tuple]) -> Column:
        own_stripes, all_stripes = (
            ceil(col(count) / CELL_SIDE) for count in (own, every)
        )
        own_stripe = pmod(xxhash64("set_id"), own_stripes)
        places = transform(
            sequence(lit(0), all_stripes - 1),
            lambda stripe: struct(*cell(own_stripe, stripe)),
        )
        return places.cast(
            "array<struct<row: bigint, column: bigint, is_probe: boolean>>"
        )

    as_probe = cells(
        "n_probes", "n_members", lambda row, column: (row, column, lit(True))
    )
    as_target = cells(
        "n_members", "n_probes", lambda column, row: (row, column, lit(False))
    )
    both = when(col("is_probe"), concat(as_probe, as_target)).otherwise(as_target)
    return members.select(
        "tile",
        "set_id",
        "component",
        "n_shingles",
        "n_shared",
        "signature",
        inline(both),
    )


def _meets_threshold(
    overlap: np.ndarray, both_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator >= (both_sizes - overlap) * threshold.numerator
    )


def _filter_by_overlap_bound(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """The pairs of a cell whose greatest possible overlap reaches the threshold."""
    ids = cell["set_id"].to_numpy()
    components = cell["component"].to_numpy()
    sizes = cell["n_shingles"].to_numpy()
    shared = cell["n_shared"].to_numpy()
    signatures = [
        np.frombuffer(signature, np.uint64)
        for signature in cell["signature"].to_pylist()
    ]
    # Folding a signature in half by XOR gives the set's signature of half the length.
    length = min(map(len, signatures))
    bitmaps = np.stack(
        [
            np.bitwise_xor.reduce(signature.reshape(-1, length))
            for signature in signatures
        ]
    )

    found = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(cell["is_probe"].to_numpy()):
        differing = np.bitwise_count(bitmaps ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            (shared + shared[probe] - differing) // 2, np.minimum(shared, shared[probe])
        )
        partners = ids[
            _meets_threshold(overlap, sizes + sizes[probe], threshold)
            & (components != components[probe])
        ]
        found.append(
            np.stack(
                [np.minimum(partners, ids[probe]), np.maximum(partners, ids[probe])]
            )
        )
    return pa.table(dict(zip(("set_id", "other_id"), np.concatenate(found, axis=1))))


def _verify_pairs(pairs: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    def common(left: pa.BinaryScalar, right: pa.BinaryScalar) -> int:
        a = np.frombuffer(left.as_buffer(), np.uint64)
        b = np.frombuffer(right.as_buffer(), np.uint64)
        return np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)

    overlap = np.fromiter(
        map(common, pairs["shared"], pairs["other_shared"]), np.int64, len(pairs)
    )
    both_sizes = pairs["n_shingles"].to_numpy() + pairs["other_n_shingles"].to_numpy()
    links = pairs.select(["set_id", "other_id"]).append_column(
        "jaccard", pa.array(overlap / (both_sizes - overlap))
    )
    return links.filter(_meets_threshold(overlap, both_sizes, threshold))
