"""Validate and load master data. Each site delivers its locations, products and sensors as three JSON files.

A delivery is the set of files with the same `site` and `delivered_at`. It is accepted or rejected as a whole.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode_outer,
    forall,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    min_by,
    posexplode,
    schema_of_variant,
    split,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from millwright.functions.rules import first_match, lookup_value
from millwright.sources.schemas import SCHEMAS
from millwright.sources.scratch import materialize
from millwright.sources.warehouse import Warehouse

DELIVERY_KEYS = ["site", "delivered_at"]
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


class MasterFile(NamedTuple):
    """A master data file's name, target table, record key and required columns."""

    name: str
    table: str
    key: str
    required: tuple[str, ...]

    @property
    def stem(self) -> str:
        return self.name.removesuffix(".json")


LOCATION_FILE = MasterFile(
    "location.json",
    "locations",
    "location_id",
    ("location_id", "equipment_code", "is_machine"),
)
SKU_FILE = MasterFile("sku.json", "skus", "id", ("id", "sku_code", "is_active"))
TAG_FILE = MasterFile(
    "tag.json", "sensor_tags", "tag_name", ("tag_name", "location_id", "is_critical")
)
MASTER_FILES = (LOCATION_FILE, SKU_FILE, TAG_FILE)


def read_json_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read JSON files as deliveries: each folder is a site, and `delivered_at` is its latest file modification time."""
    raw_files = spark.read.load(
        root, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    path_parts = split("path", "/")
    files = raw_files.select(
        xxhash64("path").alias("file_id"),
        element_at(path_parts, -2).alias("site"),
        col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        element_at(path_parts, -1).alias("file_name"),
        col("content").cast("string").alias("body"),
    )
    return files.withColumn(
        "delivered_at", F.max("delivered_at").over(Window.partitionBy("site"))
    )


def check_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per delivery with its `status` and either its first invalid file or its record counts."""
    missing_columns = lookup_value(
        col("file_name"), {file.name: _missing_columns(file) for file in MASTER_FILES}
    )
    file_results = _with_records(
        files, {column for file in MASTER_FILES for column in file.required}
    ).withColumn(
        "finding",
        struct(
            array_size("records").cast("long").alias("rows"),
            missing_columns.alias("missing"),
        ),
    )
    delivery_results = file_results.groupBy(*DELIVERY_KEYS).agg(
        *(
            F.max(when(col("file_name") == file.name, col("finding"))).alias(file.stem)
            for file in MASTER_FILES
        )
    )

    checks = {
        "missing_file": lambda result: result.isNull(),
        "bad_json": lambda result: result["rows"].isNull(),
        "missing_columns": lambda result: result["missing"] != "",
    }
    rules = [
        (check(col(file.stem)), status, file)
        for status, check in checks.items()
        for file in MASTER_FILES
    ]
    validated = delivery_results.withColumns(
        {
            "status": first_match(
                ((condition, status) for condition, status, _ in rules), "loaded"
            ),
            "bad_file": first_match(
                (condition, file.name) for condition, _, file in rules
            ),
        }
    )
    missing_in_bad_file = lookup_value(
        col("bad_file"), {file.name: col(file.stem)["missing"] for file in MASTER_FILES}
    )
    is_loaded = col("status") == "loaded"
    return validated.select(
        *(*DELIVERY_KEYS, "status", "bad_file"),
        when(col("status") == "missing_columns", missing_in_bad_file).alias(
            "missing_columns"
        ),
        *(
            when(is_loaded, col(file.stem)["rows"]).alias(f"{file.stem}_rows")
            for file in MASTER_FILES
        ),
    )


def check_keys(files: DataFrame) -> DataFrame:
    """Count null and duplicate record keys in each well-formed master file, even if its delivery is invalid."""
    keys = lookup_value(
        col("file_name"), {file.name: col("records")[file.key] for file in MASTER_FILES}
    )
    # Serializing a key back to JSON normalizes escaping and keeps the number 1 distinct from the string "1".
    normalized_keys = array_compact(
        transform(keys, lambda key: when(~is_variant_null(key), to_json(key)))
    )
    key_counts = (
        _with_records(files, [file.key for file in MASTER_FILES])
        .select(
            "file_id",
            "file_name",
            array_size("records").alias("records"),
            explode_outer(normalized_keys).alias("key"),
        )
        .groupBy("file_id", "file_name", "records", "key")
        .agg(count("key").alias("uses"))
    )
    return (
        key_counts.groupBy("file_id", "file_name")
        .agg(
            F.max("records").cast("long").alias("records"),
            (F.max("records") - F.sum("uses")).alias("null_keys"),
            count_if(col("uses") > 1).alias("repeated_keys"),
            (F.sum("uses") - count("key")).alias("surplus_records"),
        )
        .dropna(subset="records")
        .withColumn("is_clean", (col("null_keys") == 0) & (col("repeated_keys") == 0))
    )


def get_current_tags(files: DataFrame) -> DataFrame:
    """Return each site's current sensor records, joined to the first location record with the same `location_id`."""
    latest_files = _get_latest_valid_files(files, check_deliveries(files))
    first_location = min_by(struct("location_name", "is_machine"), "record_number")
    locations = (
        parse_typed_records(latest_files, LOCATION_FILE)
        .groupBy("site", "location_id")
        .agg(first_location.alias("place"))
    )
    return (
        parse_typed_records(latest_files, TAG_FILE)
        .join(locations, ["site", "location_id"], "left")
        .select(
            *DELIVERY_KEYS,
            "record_number",
            "tag_name",
            "location_id",
            "label",
            "unit",
            "is_critical",
            "place.*",
        )
    )


def parse_typed_records(files: DataFrame, file: MasterFile) -> DataFrame:
    """Parse one type of master file into its target table's schema, with a 1-based `record_number`."""
    schema = StructType.fromDDL(SCHEMAS[file.table])
    records = _with_records(files.filter(col("file_name") == file.name), schema.names)
    return records.select(
        *DELIVERY_KEYS, posexplode("records").alias("index", "record")
    ).select(
        *DELIVERY_KEYS,
        (col("index") + 1).alias("record_number"),
        *(
            _cast_json_value(col("record")[field.name], field.dataType).alias(
                field.name
            )
            for field in schema
        ),
    )


def load_metadata(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each site's rows in the three master tables with its latest valid delivery. Return the validation report.

    A site's rows are only replaced by a newer valid delivery, so a rerun writes nothing, and a run that was
    interrupted between tables resumes with the remaining ones.
    """
    deliveries = materialize(check_deliveries(files))
    latest_files = _get_latest_valid_files(files, deliveries)
    for file in MASTER_FILES:
        table = warehouse.tables()[file.table]
        pending_files = latest_files
        if table.exists():
            watermarks = (
                table.read()
                .groupBy("site")
                .agg(F.max("delivered_at").alias("stored_at"))
            )
            is_newer = col("stored_at").isNull() | (
                col("delivered_at") > col("stored_at")
            )
            pending_files = latest_files.join(watermarks, "site", "left").filter(
                is_newer
            )
        if not pending_files.isEmpty():
            table.upsert(parse_typed_records(pending_files, file))
    return deliveries


def _get_latest_valid_files(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the files of each site's latest valid delivery, materialized as they are few and parsed repeatedly."""
    valid = deliveries.filter(col("status") == "loaded")
    return materialize(
        files.join(
            valid.groupBy("site").agg(F.max("delivered_at").alias("delivered_at")),
            DELIVERY_KEYS,
        )
    )


def _with_records(files: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `records`, which is null unless the file is a master file containing exactly one JSON array of objects.

    Fields are parsed as variants, which preserve the JSON type and distinguish a missing key from a null. Spark ignores
    anything after a complete JSON value, so the body is parsed wrapped in an object and also counted wrapped in an
    array: no trailing content is valid in both.
    """
    fields_ddl = ", ".join(f"{column}: variant" for column in sorted(columns))
    wrapped_body = concat(lit('{"records":'), "body", lit("}"))
    parsed = from_json(
        wrapped_body,
        f"records array<struct<{fields_ddl}>>, fault string",
        STRICT_JSON_OPTIONS,
    )
    is_master = col("file_name").isin([file.name for file in MASTER_FILES])
    is_well_formed = (
        col("parsed.fault").isNull()
        & forall("parsed.records", lambda element: element.isNotNull())
        & (json_array_length(concat(lit("["), "body", lit("]"))) == 1)
    )
    return (
        files.withColumn("parsed", when(is_master, parsed))
        .withColumn("records", when(is_well_formed, col("parsed.records")))
        .drop("parsed", "body")
    )


def _missing_columns(file: MasterFile) -> Column:
    def name_if_missing(column: str) -> Column:
        return when(
            forall(col("records")[column], lambda value: value.isNull()), column
        )

    return concat_ws(",", *map(name_if_missing, sorted(file.required)))


def _cast_json_value(value: Column, target_type: DataType) -> Column:
    """Cast a JSON value to `target_type`, returning null on a JSON type mismatch. Numbers are accepted as booleans."""
    json_type = schema_of_variant(value)
    is_number = json_type.rlike("^(BIGINT|DOUBLE|DECIMAL)")
    if isinstance(target_type, StringType):
        is_compatible = json_type == "STRING"
    elif isinstance(target_type, IntegralType):
        is_compatible = json_type == "BIGINT"
    elif isinstance(target_type, BooleanType):
        is_compatible = is_number | (json_type == "BOOLEAN")
    else:
        is_compatible = is_number
    return when(is_compatible, try_variant_get(value, "$", target_type.simpleString()))
