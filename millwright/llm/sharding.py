"""Store a corpus as sharded Parquet files and reshard it with minimal data movement.

A row's size is the UTF-8 byte length of its text plus one, so null or empty text has size 1. Rows are never split,
merged or dropped, regardless of id: duplicate rows each get a slot, and a shard deviates from its target size by at
most half a row per transfer. All columns are stored, but `size`, `shard` and `slot` are overwritten. An empty corpus
has no data files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    octet_length,
    regexp_extract,
)
from pyspark.sql.types import StructType

from millwright.llm.documents import text_or_empty, unpack_row, pack_row
from millwright.llm.transfers import (
    CostFunction,
    Transfer,
    bytes_moved,
    plan_transfers,
    allocate_proportionally,
)
from millwright.operators.joins import join_master
from millwright.operators.partitions import spread
from millwright.sources.scratch import materialize, scratch_scope

# Rows per transfer block. Splitting files into blocks distributes a very large file across many tasks.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class ShardedCorpus:
    """One version of a sharded corpus. Its manifest, `listing`, may reference data files from older versions."""

    spark: SparkSession
    folder: str

    @property
    def listing(self) -> DataFrame:
        """The manifest: one row per `file` with its `shard`, `rows`, `bytes` and `first_slot` (its first row's slot)."""
        return self.spark.read.parquet(f"{self.folder}/listing")

    @property
    def schema(self) -> StructType:
        return self.spark.read.parquet(f"{self.folder}/schema").schema

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(self.listing.groupBy("shard").agg(F.sum("bytes")).collect())

    def read(self) -> DataFrame:
        """Read all rows with their `size`, `shard` and `slot`, a contiguous zero-based index within the shard."""
        rows = join_master(self._rows(self.listing), self.listing, "file")
        slot = col("first_slot") + col("position")
        return unpack_row(
            rows, {"size": col("size"), "shard": col("shard"), "slot": slot}
        )

    def _rows(self, files: DataFrame) -> DataFrame:
        """Scan the given files. Only their paths are collected to the driver, which needs them for any scan."""
        return _scan(
            self.spark,
            self.schema,
            [unquote(file) for (file,) in files.select("file").collect()],
        )


def write_shards(docs: DataFrame, shard: Column, folder: str) -> ShardedCorpus:
    """Write rows to a new folder, partitioned by the `shard` expression. Rows with a null shard go to shard 0."""
    rows = docs.select(coalesce(shard.cast("int"), lit(0)).alias("target"), pack_row())
    return _publish(rows, None, folder)


def reshard(
    corpus: ShardedCorpus,
    capacities: Sequence[float],
    folder: str,
    cost: CostFunction = bytes_moved,
) -> ShardedCorpus:
    """Rebalance the corpus into shards proportional to `capacities`, writing a new version to a new folder.

    Each source shard's blocks are ordered and its transfers are assigned consecutive byte ranges, starting with the
    range the shard retains. Files entirely within that range are neither read nor rewritten. The previous version is
    not modified.
    """
    sizes = corpus.sizes()
    transfers = plan_transfers(
        sizes, allocate_proportionally(sum(sizes.values()), capacities), cost
    )
    transfer_ranges = broadcast(_build_transfer_ranges(corpus.spark, transfers))

    shard_window = Window.partitionBy("shard").orderBy("first_slot")
    retained_bytes = transfer_ranges.filter("shard = target").select(
        "shard", col("end").alias("staying")
    )
    files = corpus.listing.withColumn(
        "file_end", F.sum("bytes").over(shard_window)
    ).join(retained_bytes, "shard", "left")
    needs_rewrite = col("file_end") > coalesce("staying", lit(0))

    with scratch_scope():
        rows = corpus._rows(files.filter(needs_rewrite)).withColumn(
            "block", floor(col("position") / BLOCK_ROWS)
        )
        bytes_to_file_end = F.sum("block_bytes").over(
            Window.partitionBy("file").orderBy(desc("block"))
        )
        blocks = materialize(
            rows.groupBy("file", "block")
            .agg(F.sum("size").alias("block_bytes"))
            .join(files, "file")
            .select(
                "file",
                "block",
                "shard",
                (col("file_end") - bytes_to_file_end).alias("block_start"),
            )
        )
        block_window = Window.partitionBy("file", "block").orderBy("position")
        row_midpoint = (
            col("block_start") + F.sum("size").over(block_window) - col("size") / 2
        )
        routed_rows = (
            join_master(spread(rows, "file", "block"), blocks, "file", "block")
            .withColumn("middle", row_midpoint)
            .join(transfer_ranges, "shard")
            .filter((col("middle") >= col("start")) & (col("middle") < col("end")))
        )
        return _publish(routed_rows, files.filter(~needs_rewrite), folder)


def _build_transfer_ranges(spark: SparkSession, transfers: list[Transfer]) -> DataFrame:
    """Compute each transfer's byte range within its source `shard`. There is at most one per pair of shards."""
    next_offsets, ranges = {}, []
    for source, target, size in sorted(
        transfers, key=lambda transfer: transfer.source != transfer.target
    ):
        start = next_offsets.get(source, 0)
        next_offsets[source] = start + size
        ranges.append(
            {"shard": source, "target": target, "start": start, "end": start + size}
        )
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "target": pa.int32(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(ranges, schema))


def _scan(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    metadata = rows.metadataColumn("_metadata")
    size = (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    return rows.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("position"),
        size,
        pack_row(),
    )


def _publish(
    routed_rows: DataFrame, unchanged_files: DataFrame | None, folder: str
) -> ShardedCorpus:
    """Write rows to their `target` shard. The manifest is written last, so a partially written version is unreadable."""
    spark = routed_rows.sparkSession
    rows = unpack_row(routed_rows, {"shard": col("target")})
    rows.write.partitionBy("shard").parquet(f"{folder}/rows")
    rows.drop("shard").limit(0).write.parquet(f"{folder}/schema")

    files = (
        _scan(spark, rows.drop("shard").schema, [f"{folder}/rows"])
        .groupBy("file")
        .agg(count("*").alias("rows"), F.sum("size").alias("bytes"))
        .withColumn(
            "shard", regexp_extract("file", r"/shard=(-?\d+)/[^/]+$", 1).cast("int")
        )
        .withColumn("first_slot", lit(None).cast("bigint"))
    )
    if unchanged_files is not None:
        files = files.unionByName(unchanged_files.select(files.columns))
    # Sort unchanged files first so their rows keep their slots.
    shard_window = Window.partitionBy("shard").orderBy(
        asc_nulls_last("first_slot"), "bytes", "rows", "file"
    )
    files.withColumn(
        "first_slot", F.sum("rows").over(shard_window) - col("rows")
    ).write.parquet(f"{folder}/listing")
    return ShardedCorpus(spark, folder)
