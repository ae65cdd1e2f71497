"""An LSM-style index of previously seen lines, stored as levels of sorted runs of hashes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.files import SharedPath

RUN_SCHEMA = "line_hash binary, owner bigint"


class LineIndex:
    """A directory of sorted runs, each mapping the lines first seen in a range of batches to their `owner` document.

    A level-n run covers `fanout ** n` batches, and `fanout` runs of one level are compacted into one of the next, so
    each batch is checked against a logarithmic number of runs. Runs are Parquet tables bucketed and sorted by hash, so
    the sort-merge join shuffles only the batch. Always reopen an index with the same `buckets` and `fanout`.

    Committed runs are immutable and never deleted, so retrying or replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 3):
        if buckets < 1 or fanout < 2:
            raise ValueError(
                "an index needs at least one bucket and a fanout of at least two"
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.buckets = buckets
        self.fanout = fanout

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index a batch of (`line_hash`, `doc_id`) rows and return its run. Batch ids must be consecutive from 0."""
        batch_range = range(batch_id, batch_id + 1)
        if self._finished(batch_range) is None:
            new_lines = lines.groupBy("line_hash").agg(
                F.min("doc_id").cast("bigint").alias("owner")
            )
            for earlier_range in self.runs_before(batch_id):
                new_lines = new_lines.join(
                    self._run(earlier_range).hint("merge"), "line_hash", "left_anti"
                )
            self._write(batch_range, new_lines)
        return self._run(batch_range)

    def runs_before(self, batch_id: int) -> list[range]:
        """Return the run ranges covering all earlier batches. Each base-`fanout` digit gives one level's run count."""
        runs, span = [], 1
        while batch_id:
            if batch_id % (span * self.fanout):
                runs.append(range(batch_id - span, batch_id))
                batch_id -= span
            else:
                span *= self.fanout
        return runs[::-1]

    def _run(self, batch_range: range) -> DataFrame:
        if self._finished(batch_range) is None:
            self._compact(batch_range)
        with self._table_name() as name:
            location = self._finished(batch_range).replace("'", r"\'")
            bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {name} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _compact(self, batch_range: range) -> None:
        if len(batch_range) == 1:
            raise ValueError(
                f"batch {batch_range.start} is not in an index of {self.buckets} buckets at {self.folder}"
            )
        span = len(batch_range) // self.fanout
        input_runs = (
            self._run(range(start, start + span)) for start in batch_range[::span]
        )
        self._write(batch_range, reduce(DataFrame.union, input_runs))

    def _write(self, batch_range: range, run: DataFrame) -> None:
        writer = run.repartition(self.buckets, "line_hash").write.bucketBy(
            self.buckets, "line_hash"
        )
        with self._table_name() as name:
            writer.sortBy("line_hash").saveAsTable(
                name, "parquet", path=f"{self._prefix(batch_range)}{uuid.uuid4().hex}"
            )

    def _finished(self, batch_range: range) -> str | None:
        marker = SharedPath(
            self.spark, f"{self._prefix(batch_range)}*/_SUCCESS"
        ).last_match()
        return marker and marker.removesuffix("/_SUCCESS")

    def _prefix(self, batch_range: range) -> str:
        return f"{self.folder}/batches-{batch_range.start}-to-{batch_range[-1]}-buckets-{self.buckets}-"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name. Bucketing requires a catalog entry, but only to write or open the files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
