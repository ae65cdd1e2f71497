"""Read and write the plant's tables in a relational database using Spark's JDBC connector.

The database's JDBC driver must be on Spark's classpath. Credentials are passed as connection properties.
"""

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from millwright.sources.plant import Plant
from millwright.sources.schemas import SCHEMAS

# Default mapping from input table names to database table names. Unmapped names are used as is.
TABLE_NAMES = {
    "readings": "event",
    "sensor_tags": "tag",
    "locations": "location",
    "skus": "sku",
}

INSERT_BATCH_ROWS = 500


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties and the maximum number of concurrent connections per job."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    table_names: dict[str, str] = field(default_factory=TABLE_NAMES.copy)

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema. The log is read in parallel, one time range per connection."""
        predicates = (
            time_partition_predicates(*self._period, self.connections)
            if name == "readings"
            else None
        )
        return conform_to_schema(self._fetch(self._table(name), predicates), name)

    def plant(self) -> Plant:
        """Return the log and its master data as a `Plant`. Time range filters are pushed down to the database."""
        return Plant(
            self.read("readings"),
            self.read("sensor_tags"),
            self.read("locations"),
            clock=self._period[1],
        )

    def write(self, df: DataFrame, name: str, replace: bool = False) -> None:
        """Append to a table, or drop and recreate it if `replace` is set.

        Each task commits independently, so a retried task may insert duplicate rows. If that matters, write to a
        staging table and merge it in the database.
        """
        options = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url,
            self._table(name),
            "overwrite" if replace else "append",
            self.properties | options,
        )

    @cached_property
    def _period(self) -> Row:
        bounds_query = f'SELECT min("time") AS first_time, max("time") AS last_time FROM {self._table("readings")}'
        return self._fetch(f"({bounds_query}) extremes").first()

    def _table(self, name: str) -> str:
        return self.table_names.get(name, name)

    def _fetch(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = self.properties | {"preferTimestampNTZ": "true"}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def time_partition_predicates(
    min_time: datetime | None, max_time: datetime | None, num_partitions: int
) -> list[str] | None:
    """Build SQL predicates that split a time range into equal partitions, or return None if no split is needed.

    The first and last partitions are open-ended. Spark's own `partitionColumn` does not support `timestamp_ntz`.
    """
    if min_time == max_time or num_partitions < 2:
        return None
    boundaries = [
        f"TIMESTAMP '{min_time + (max_time - min_time) * i / num_partitions}'"
        for i in range(1, num_partitions)
    ]
    inner_predicates = [
        f'"time" >= {start} AND "time" < {end}'
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return [
        f'"time" < {boundaries[0]}',
        *inner_predicates,
        f'"time" >= {boundaries[-1]}',
    ]


def conform_to_schema(df: DataFrame, schema_name: str) -> DataFrame:
    """Cast to a declared schema. Missing columns are null, except `loaded_at`, which defaults to `time`."""
    schema = StructType.fromDDL(SCHEMAS[schema_name])
    source_columns = {"loaded_at": col("time")} | {
        name: df[name] for name in schema.names if name in df.columns
    }
    return df.select(
        *(
            source_columns.get(c.name, lit(None)).cast(c.dataType).alias(c.name)
            for c in schema
        )
    )
