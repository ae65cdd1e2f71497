"""Tables backed by plain Parquet or CSV files, with atomic overwrite, append and upsert."""

from collections.abc import Sequence, Set
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date
from pyspark.sql.types import StructType

from millwright.operators.partitions import repartition_by_size
from millwright.sources.files import SharedPath
from millwright.sources.versions import (
    BATCH_COLUMN,
    DAY_COLUMN,
    Folder,
    Manifest,
    VersionedPath,
)

# Standard CSV quoting. Preserves whitespace and line breaks, and distinguishes empty strings from nulls.
WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"},
}
# Sorted tables use small Parquet pages so that filters on the sort column can skip more data.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

# The partition name Spark uses for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table(VersionedPath):
    """A versioned table. Its `folders` contain exactly the current rows and work with any Parquet or CSV reader.

    Rows that share `key` are replaced together. `time_column` partitions the files by day, and must be part of the key
    if there is one. Rows are repartitioned by day before writing, unless `arrive_by_day` says they already are.
    Each file is sorted by `sort_column`. A table with declared `columns` reads as empty until it is first written.
    `compression` overrides the format's default codec for new files.

    Keyword arguments to a write are saved as commit metadata (`notes`), atomically with the data.
    """

    key: tuple[str, ...] = ()
    time_column: str | None = None
    columns: str | None = None
    file_format: str = "parquet"
    arrive_by_day: bool = False
    sort_column: str | None = None
    compression: str | None = None

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current rows. With `since`, only partitions from that day onward are listed and scanned."""
        return self.read_by_day(since).drop(DAY_COLUMN)

    def read_by_day(self, since: date | None = None) -> DataFrame:
        """Like `read`, but keep the partition column so that callers can filter on it."""
        manifest = self.manifest()
        return self._current(
            manifest,
            [folder for folder in manifest.folders if not _is_before(folder, since)],
        )

    def read_days(self, days: Set[str]) -> DataFrame:
        """Read the current rows for the given ISO dates."""
        manifest = self.manifest()
        return self._current(
            manifest, [folder for folder in manifest.folders if folder.day in days]
        ).drop(DAY_COLUMN)

    def written_after(self, version: int) -> DataFrame:
        """Read the folders added after `version`, without scanning any other files."""
        manifest = self.manifest()
        return self._scan(manifest.schema, manifest.added_after(version)).drop(
            BATCH_COLUMN, DAY_COLUMN
        )

    def last_written(self) -> DataFrame:
        """Read the rows that were passed to the most recent write."""
        manifest = self.manifest()
        folders = [
            folder for folder in manifest.folders if folder.batch == manifest.last_batch
        ]
        return self._scan(manifest.schema, folders).drop(BATCH_COLUMN, DAY_COLUMN)

    def last_day(self) -> date | None:
        """Return the latest partition date without scanning any data files."""
        return max(
            (date.fromisoformat(folder.day) for folder in self.manifest().folders),
            default=None,
        )

    def newest(self) -> datetime | None:
        """Return the maximum value of `time_column`, scanning only the latest day partition."""
        last_day = self.last_day()
        return last_day and self.read(last_day).agg(F.max(self.time_column)).first()[0]

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the whole table with `df`. Only a full overwrite can change the schema."""
        manifest = self.manifest()
        self._publish(
            manifest, [], self._write(manifest, df), _nullable_schema_json(df), notes
        )

    def load(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with a historical bulk load. Range partitioning by time reads the input files twice."""
        replace(self, arrive_by_day=True).replace(
            repartition_by_size(df, self.time_column, in_ranges=True), **notes
        )

    def replace_unless_empty(self, df: DataFrame, **notes) -> bool:
        """Overwrite all day partitions with `df` unless it is empty. Return whether the table was overwritten."""
        manifest = self.manifest()
        written = self._write(manifest, df)
        if written:
            self._publish(manifest, [], written, _nullable_schema_json(df), notes)
        return bool(written)

    def replace_days(self, df: DataFrame, **notes) -> None:
        """Overwrite only the day partitions present in `df` (dynamic partition overwrite)."""
        base = self.manifest()
        schema = _validate_schema(base, df)
        written = self._write(base, df)
        days = {folder.day for folder in written}
        self._publish(
            base,
            [folder for folder in base.folders if folder.day not in days],
            written,
            schema,
            notes,
        )

    def append(self, df: DataFrame, **notes) -> None:
        """Append `df` to the table."""
        manifest = self.manifest()
        schema = _validate_schema(manifest, df)
        self._publish(
            manifest, manifest.folders, self._write(manifest, df), schema, notes
        )

    def upsert(self, df: DataFrame, **notes) -> None:
        """Insert `df`, replacing all existing rows with a matching key.

        Only folders that contain a matching key are rewritten, and the new rows go to separate folders. Repeated
        updates to the same keys, such as those of the latest window, therefore write just one small folder each.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        manifest, key = self.manifest(), list(self.key)
        schema = _validate_schema(manifest, df)
        written = self._write(manifest, df)
        days = {folder.day for folder in written}
        retained = [folder for folder in manifest.folders if folder.day not in days]
        if candidates := [folder for folder in manifest.folders if folder.day in days]:
            new_keys = self._scan(schema, written).select(key).distinct()
            replaced_fractions = _replaced_row_fractions(
                self._scan(schema, candidates), new_keys
            )
            retained += [
                folder
                for folder, fraction in replaced_fractions.items()
                if fraction == 0
            ]
            if to_rewrite := [
                folder
                for folder, fraction in replaced_fractions.items()
                if 0 < fraction < 1
            ]:
                unmatched_df = (
                    self._scan(schema, to_rewrite)
                    .join(new_keys, key, "left_anti")
                    .select(df.columns)
                )
                retained += self._write(manifest, unmatched_df, is_scattered=True)
        self._publish(manifest, retained, written, schema, notes)

    def mirror(self, source: "Table") -> None:
        """Incrementally sync from a table with the same partitioning, writing only the folders not yet copied."""
        target = self.manifest()
        snapshot = source.manifest()
        copies = {
            Folder(folder.origin, folder.day): folder for folder in target.folders
        }
        missing = [folder for folder in snapshot.folders if folder not in copies]
        for batch in {folder.batch for folder in missing}:
            df = source._scan(
                snapshot.schema, [folder for folder in missing if folder.batch == batch]
            ).drop(BATCH_COLUMN, DAY_COLUMN)
            copies |= {
                Folder(batch, copy.day): copy._replace(origin=batch)
                for copy in self._write(target, df)
            }
        if missing or len(copies) > len(snapshot.folders):
            older = [
                copies[folder]
                for folder in snapshot.folders
                if folder.batch != snapshot.last_batch
            ]
            latest = [
                copies[folder]
                for folder in snapshot.folders
                if folder.batch == snapshot.last_batch
            ]
            self._publish(target, older, latest, snapshot.schema, {})

    def compact(self, since: date | None = None) -> None:
        """Rewrite the table, or its partitions from `since` onward, as a single batch to speed up reads."""
        self.replace_days(self.read(since))

    def _write(
        self, manifest: Manifest, df: DataFrame, is_scattered: bool = False
    ) -> list[Folder]:
        batch = manifest.next_batch()
        partition_columns = []
        options = WRITE_OPTIONS[self.file_format]
        if self.time_column:
            df = (
                df
                if self.arrive_by_day and not is_scattered
                else partition_by_day(df, self.time_column)
            )
            df = df.withColumn(DAY_COLUMN, to_date(self.time_column))
            partition_columns = [DAY_COLUMN]
        if self.sort_column:
            df = df.sortWithinPartitions(*partition_columns, self.sort_column)
            options = options | SMALL_PAGE_OPTIONS
        if self.compression:
            options = options | {"compression": self.compression}
        location = self._location(Folder(batch))
        df.write.save(
            location, self.file_format, partitionBy=partition_columns or None, **options
        )
        if not self.time_column:
            return [Folder(batch)]
        days = [
            path.rpartition("=")[2]
            for path in SharedPath(self.spark, f"{location}/{DAY_COLUMN}=*").matches()
        ]
        if NULL_PARTITION in days:
            raise ValueError(
                f"{self.path} cannot store rows without a {self.time_column}"
            )
        return [Folder(batch, day) for day in days]

    def _publish(
        self,
        manifest: Manifest,
        retained: Sequence[Folder],
        written: Sequence[Folder],
        schema: dict,
        notes: dict,
    ) -> None:
        last_batch = written[0].batch if written else None
        self._commit(
            Manifest(
                manifest.version + 1,
                (*retained, *written),
                schema,
                manifest.notes | notes,
                last_batch,
            )
        )

    def _current(self, manifest: Manifest, folders: Sequence[Folder]) -> DataFrame:
        return self._scan(manifest.schema, folders).drop(BATCH_COLUMN)

    def _scan(self, stored_schema: dict | None, folders: Sequence[Folder]) -> DataFrame:
        if stored_schema is None and self.columns is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = (
            StructType.fromJson(stored_schema)
            if stored_schema
            else StructType.fromDDL(self.columns)
        )
        schema.add(BATCH_COLUMN, "string")
        if self.time_column:
            schema.add(DAY_COLUMN, "date")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.options(
            basePath=self.path, **READ_OPTIONS[self.file_format]
        )
        return reader.load(
            [self._location(folder) for folder in folders], self.file_format, schema
        )


class ChangeLog(Table):
    """A merge-on-read table for streams that frequently update old rows. Its folders hold every version of a row.

    Upserts only append, so a micro-batch never rewrites existing data. Reads return each key's latest `batch`.
    """

    def upsert(self, df: DataFrame, **notes) -> None:
        self.append(df, **notes)

    def _current(self, manifest: Manifest, folders: Sequence[Folder]) -> DataFrame:
        is_latest = col(BATCH_COLUMN) == F.max(BATCH_COLUMN).over(
            Window.partitionBy(*self.key)
        )
        versions = repartition_by_size(self._scan(manifest.schema, folders), *self.key)
        return (
            versions.withColumn(BATCH_COLUMN, is_latest)
            .filter(BATCH_COLUMN)
            .drop(BATCH_COLUMN)
        )


def distinct_days(df: DataFrame, time_column: str) -> set[str]:
    """Return the distinct ISO dates in a timestamp column."""
    return {
        day
        for (day,) in df.select(to_date(time_column).cast("string"))
        .distinct()
        .collect()
    }


def partition_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Rebalance `df` by day to avoid small files. Skewed days are split across multiple tasks."""
    return (
        df.withColumn(DAY_COLUMN, to_date(time_column))
        .hint("rebalance", DAY_COLUMN)
        .drop(DAY_COLUMN)
    )


def _is_before(folder: Folder, day: date | None) -> bool:
    return day is not None and folder.day is not None and folder.day < day.isoformat()


def _replaced_row_fractions(
    existing_df: DataFrame, new_keys: DataFrame
) -> dict[Folder, float]:
    """Return the fraction of rows that match `new_keys` in each non-empty folder."""
    day = (
        col(DAY_COLUMN).cast("string")
        if DAY_COLUMN in existing_df.columns
        else lit(None)
    )
    flagged_df = existing_df.join(
        new_keys.withColumn("_is_replaced", lit(True)), new_keys.columns, "left"
    )
    fractions_df = flagged_df.groupBy(BATCH_COLUMN, day).agg(
        count("_is_replaced") / count("*")
    )
    return {
        Folder(batch, day): fraction for batch, day, fraction in fractions_df.collect()
    }


def _nullable_schema_json(df: DataFrame) -> dict:
    return df.schema.toNullable().jsonValue()


def _validate_schema(manifest: Manifest, df: DataFrame) -> dict:
    """Check that `df` matches the stored schema, if there is one, and return the schema to commit."""

    def column_types(schema: StructType) -> set[tuple[str, str]]:
        return {(column.name, column.dataType.simpleString()) for column in schema}

    if manifest.schema and (
        mismatches := column_types(StructType.fromJson(manifest.schema))
        ^ column_types(df.schema)
    ):
        raise ValueError(
            f"the rows and the stored table differ in these columns: {sorted(mismatches)}"
        )
    return manifest.schema or _nullable_schema_json(df)
