"""Export the dataset as one wide CSV table per location, for spreadsheets and single-machine tools.

Each location has its own columns, but a DataFrame has a single schema. Rows are therefore formatted as text and
written by a single job partitioned by location, instead of one pivot and one job per machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    asc_nulls_first,
    avg,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    first,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millwright.analytics.dataset import LABEL_COLUMNS, LEADING_COLUMNS
from millwright.functions.arrays import values_for_keys
from millwright.functions.text import csv_field
from millwright.sources.scratch import materialize, scratch_scope
from millwright.sources.warehouse import Warehouse

# A single directory for all locations would be slow to list and could exceed file system limits.
NUM_SHARDS = 100

# Quotes inside a quoted field are escaped by doubling.
QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


@scratch_scope()
def export_wide(warehouse: Warehouse) -> None:
    """Overwrite the export with one time-ordered CSV file per location, under `shard=<id % 100>/location_id=<id>`."""
    dataset = warehouse.dataset.read()
    location_tags = materialize(
        dataset.groupBy("location_id").agg(sort_array(collect_set("tag")).alias("tags"))
    )
    headers = location_tags.select(
        "location_id",
        _to_csv_line(
            *map(lit, LEADING_COLUMNS),
            transform("tags", csv_field),
            *map(lit, LABEL_COLUMNS)
        ),
    )
    # A sensor gets an empty cell for windows stored before it was registered.
    cells = array_join(
        values_for_keys("values", "tags").cast("array<string>"),
        ",",
        null_replacement="",
    )
    rows = (
        dataset.groupBy("location_id", "window_start", "location_name", *LABEL_COLUMNS)
        .agg(map_from_entries(collect_list(struct("tag", "value"))).alias("values"))
        .join(location_tags, "location_id")
        .select(
            "location_id",
            "window_start",
            _to_csv_line(
                "window_start",
                "location_id",
                csv_field(col("location_name")),
                cells,
                *LABEL_COLUMNS
            ),
        )
    )
    lines = (
        rows.unionByName(headers, allowMissingColumns=True)
        .repartition("location_id")
        .withColumn("shard", pmod("location_id", lit(NUM_SHARDS)))
        .sortWithinPartitions("shard", "location_id", asc_nulls_first("window_start"))
        .drop("window_start")
    )
    warehouse.wide_export.publish(
        lines.write.partitionBy("shard", "location_id")
        .option("maxRecordsPerFile", 0)
        .text
    )


def read_wide_export(warehouse: Warehouse) -> DataFrame:
    """Read the export in long format: one row per sensor cell, with the tag taken from its file's header.

    Spark's CSV reader would apply the widest file's schema to every file. Instead, the files are read as text and each
    record is parsed against its own file's header, in which only the tags are quoted.
    """
    quoted_tags = regexp_extract_all("record", lit(QUOTED_FIELD_PATTERN))
    tags = when(
        col("number") == 1,
        transform(quoted_tags, lambda tag: replace(tag, lit('""'), lit('"'))),
    )
    # A location name may contain commas, so sensor cells are indexed from the end of the record.
    num_tags = array_size("tags")
    values = F.slice("fields", -num_tags - len(LABEL_COLUMNS), num_tags)
    return (
        _read_csv_records(warehouse)
        .withColumn(
            "tags", first(tags).over(Window.partitionBy("file").orderBy("number"))
        )
        .filter(col("number") > 1)
        .withColumn("fields", split("record", ","))
        .select(
            col("fields")[0].cast("timestamp_ntz").alias("window_start"),
            col("fields")[1].cast("long").alias("location_id"),
            "tags",
            values.alias("values"),
        )
        .select(
            "location_id",
            "window_start",
            posexplode(arrays_zip("tags", "values")).alias("index", "cell"),
        )
        .select(
            "location_id",
            col("cell.tags").alias("tag"),
            (col("index") + len(LEADING_COLUMNS) + 1).alias("column_number"),
            "window_start",
            nullif("cell.values", lit("")).cast("double").alias("value"),
        )
    )


def describe_export(warehouse: Warehouse) -> DataFrame:
    """Return the position, row count, min, max and mean of each sensor column, as read back from the export."""
    return (
        read_wide_export(warehouse)
        .groupBy("location_id", "tag", "column_number")
        .agg(
            count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )


def _read_csv_records(warehouse: Warehouse) -> DataFrame:
    """Read the CSV records of each exported `file`, with a 1-based `number`. Quoted fields may span multiple lines."""
    lines = warehouse.spark.read.text(
        warehouse.wide_export.folder(), lineSep="\n", recursiveFileLookup=True
    )
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    running_window = (
        Window.partitionBy("file")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return (
        lines.select(
            xxhash64("_metadata.file_path").alias("file"),
            position.alias("position"),
            "value",
        )
        .withColumn(
            "opens_record",
            (F.sum(quote_count).over(running_window) - quote_count) % 2 == 0,
        )
        .withColumn("number", count_if("opens_record").over(running_window))
        .groupBy("file", "number")
        .agg(
            array_join(
                sort_array(collect_list(struct("position", "value")))["value"], "\n"
            ).alias("record")
        )
    )


def _to_csv_line(*fields: str | Column) -> Column:
    return concat_ws(",", *fields).alias("line")
