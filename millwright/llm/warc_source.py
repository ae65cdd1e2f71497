"""Spark data source for WARC archives, registered as "warc"."""

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.llm.warc_records import RecordReader, WarcError, gzip_record, split_http

# Maps column names to standard WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_FIELDS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "file": "string",
    "http_status": "int",
    "payload": "binary",
    "block": "binary",
}
BLOCK_COLUMNS = {"http_status", "payload", "block"}

# Predicate for each comparison filter type. These apply to non-null values only.
COMPARISONS = {
    "EqualTo": lambda value, operand: value == operand,
    "In": lambda value, operands: value in operands,
    "GreaterThan": lambda value, operand: value > operand,
    "GreaterThanOrEqual": lambda value, operand: value >= operand,
    "LessThan": lambda value, operand: value < operand,
    "LessThanOrEqual": lambda value, operand: value <= operand,
    "StringStartsWith": lambda value, operand: value.startswith(operand),
    "StringEndsWith": lambda value, operand: value.endswith(operand),
    "StringContains": lambda value, operand: operand in value,
}

BATCH_BYTES = 4 << 20
BATCH_ROWS = 4096
PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20


def read_warc(
    spark: SparkSession, path: str, *columns: str, where: Column | str | None = None
) -> DataFrame:
    """Read records from a WARC file or directory, selecting `columns` from `COLUMN_TYPES` (all by default).

    Predicates in `where` on header columns are pushed down and evaluated before a record's block is read. Blocks are
    decoded only if a selected column needs them. `headers` holds all fields keyed by lowercase name, and missing fields
    are null. A directory without archives yields no rows. A corrupt file fails the job with its path in the error.
    """
    _register(spark)
    schema = ", ".join(
        f"{name} {COLUMN_TYPES[name]}" for name in columns or COLUMN_TYPES
    )
    options = {"pushdown": True, "minPartitions": spark.sparkContext.defaultParallelism}
    records = spark.read.load(path, "warc", schema, **options)
    # Spark 4.1 reuses the last filters pushed to a Python source for all later queries on the same DataFrame. Pushdown
    # stops at a non-deterministic predicate, so this always-true one ensures that only `where` reaches the source.
    return (records if where is None else records.filter(where)).filter(
        spark_partition_id() >= 0
    )


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> None:
    """Append records to `output_dir` as new WARC files.

    Requires a `block` column. The `HEADER_FIELDS` columns and a `headers` map of extra fields are optional.
    """
    _register(records.sparkSession)
    records.write.save(output_dir, "warc", "append", fileBytes=file_bytes)


class WarcSource(datasource.DataSource):
    """Data source for WARC archives at any path that PyArrow can open.

    Read options: `partitionBytes`, `minPartitions` and `pushdown`. Write options: `fileBytes` and `level`.
    Pass a schema to the reader to select columns.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to")
        return WarcWriter(self.options)


@dataclass
class ArchiveFiles(datasource.InputPartition, datasource.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.takes_filters = options.get("pushdown", "false").lower() == "true"
        self.columns = to_arrow_schema(schema)
        self.filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = [
            predicate
            for predicate in filters
            if self.takes_filters and _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self.filters]

    def partitions(self) -> list[ArchiveFiles]:
        """Bin-pack whole files into partitions, largest first. Gzip files are not splittable."""
        filesystem, root = _resolve(self.path)
        root_info = filesystem.get_file_info(root)
        if root_info.is_file:
            return [ArchiveFiles([root_info.path])]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        archives = [
            file
            for file in entries
            if file.is_file and file.path.endswith((".warc", ".warc.gz"))
        ]
        target_bytes = min(
            self.partition_bytes,
            sum(file.size for file in archives) / self.min_partitions,
        )
        partitions, current_bytes = [ArchiveFiles([])], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(ArchiveFiles([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.paths:
            try:
                for row in self._rows(path):
                    rows.append(row)
                    buffered_bytes += len(row.get("block", b""))
                    if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, self.columns)
                        rows, buffered_bytes = [], 0
            except WarcError as error:
                raise WarcError(f"{path}: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.columns)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.isdisjoint(self.columns.names)
        with _resolve(self.path)[0].open_input_file(path) as file:
            reader = RecordReader(file)
            for headers in reader:
                row = {
                    column: headers.get(field.lower())
                    for column, field in HEADER_FIELDS.items()
                }
                row |= {
                    "content_length": int(headers["content-length"]),
                    "headers": headers,
                    "file": path,
                }
                if not all(
                    _evaluate_filter(predicate, row) for predicate in self.filters
                ):
                    continue
                if needs_block:
                    row["block"] = reader.block()
                    is_http = (row["content_type"] or "").startswith("application/http")
                    row["http_status"], row["payload"] = (
                        split_http(row["block"]) if is_http else (None, row["block"])
                    )
                yield row


class WarcWriter(datasource.DataSourceArrowWriter):
    """Write archives with a temporary ".open" suffix. Only files from committed task attempts are renamed."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self.level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveFiles:
        filesystem, root = _resolve(self.path)
        filesystem.create_dir(root)
        members = (self._member(row) for batch in iterator for row in batch.to_pylist())
        message = ArchiveFiles([])
        for first_member in members:
            message.paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz.open")
            with filesystem.open_output_stream(
                message.paths[-1], compression=None, buffer_size=BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return message

    def commit(self, messages: Sequence[ArchiveFiles]) -> None:
        filesystem, root = _resolve(self.path)
        filesystem.create_dir(root)
        for message in messages:
            for path in message.paths:
                filesystem.move(path, path.removesuffix(".open"))

    def _member(self, row: dict) -> bytes:
        fields = {
            field: row.get(column) for column, field in HEADER_FIELDS.items()
        } | dict(row.get("headers") or [])
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        return gzip_record(non_null_fields, row["block"] or b"", self.level)


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    filter_type = type(predicate).__name__
    if (
        filter_type not in (*COMPARISONS, "IsNull", "IsNotNull")
        or filter_type == "In"
        and None in predicate.value
    ):
        return False
    return ".".join(predicate.attribute) in (*HEADER_FIELDS, "content_length")


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic: a comparison with null returns None."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    filter_type = type(predicate).__name__
    value = row[predicate.attribute[0]]
    if filter_type in COMPARISONS:
        return (
            None if value is None else COMPARISONS[filter_type](value, predicate.value)
        )
    return (value is None) == (filter_type == "IsNull")
