"""File-level data skipping for time range scans of the log.

Spark does not push `timestamp_ntz` filters down to Parquet. Instead, one pass over a time column collects each file's
min and max, which also gives the latest reading time. Later scans open only the files that overlap their time range.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

FILE_ID = "xxhash64(_metadata.file_path)"


class LogFiles:
    """Cached min/max statistics per file and time column. `log` must be read directly from its source files."""

    def __init__(self, log: DataFrame):
        self.log = log
        self._ranges: dict[str, list[Row]] = {}

    def newest(self) -> datetime | None:
        """Return the timestamp of the latest reading, or None if the log is empty."""
        return max((stats.last for stats in self._ranges_of("time")), default=None)

    def overlap(
        self, start: datetime | None, end: datetime | None, time_column: str
    ) -> Column:
        """Build a predicate for files that may have values from `start` to `end`. Spark applies it before opening them."""
        file_stats, start, end = (
            self._ranges_of(time_column),
            start or datetime.min,
            end or datetime.max,
        )
        matching_ids = [
            f"{stats.id}L"
            for stats in file_stats
            if stats.last >= start and stats.first <= end
        ]
        if 0 < len(matching_ids) < len(file_stats):
            return expr(f"{FILE_ID} IN ({', '.join(matching_ids)})")
        return lit(bool(matching_ids))

    def _ranges_of(self, time_column: str) -> list[Row]:
        if time_column not in self._ranges:
            by_file = self.log.groupBy(expr(FILE_ID).alias("id"))
            self._ranges[time_column] = (
                by_file.agg(
                    F.min(time_column).alias("first"), F.max(time_column).alias("last")
                )
                .dropna()
                .collect()
            )
        return self._ranges[time_column]
