"""Explicit schemas for the input tables. Skipping schema inference means opening a table triggers no Spark job."""

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.files import SharedPath

SCHEMAS = {
    # The sensor log: one row per sample. It has no primary key; rows can be late or duplicated.
    "readings": "time timestamp_ntz, tag string, value double, info string, loaded_at timestamp_ntz",
    # Uploaded samples staged for ingestion, as unparsed strings.
    "inbound_readings": "batch_id bigint, time_text string, tag string, value_text string, info string",
    # One row per registered sensor tag.
    "sensor_tags": """
        tag_name string, location_id bigint, description string, label string, unit string, is_critical boolean""",
    # The hierarchy of sites, areas, sections and machines.
    "locations": """
        location_id bigint, equipment_code string, location_name string, parent_id bigint, is_machine boolean,
        description string""",
    # The product catalogue. A relaunched product reuses its SKU code with a higher id.
    "skus": """
        id bigint, sku_code int, sku_name string, category string, package_size string, target_temperature int,
        target_viscosity int, ideal_speed int, raw_material_cost decimal(12,2), selling_price decimal(12,2),
        margin_estimate decimal(12,2), is_active boolean""",
    # Raw JSON exports of the three master tables, one row per file.
    "metadata_files": "file_id bigint, site string, delivered_at timestamp_ntz, file_name string, body string",
    # Questions that operators submitted to the plant assistant.
    "operator_questions": "question_id bigint, asked_at timestamp_ntz, question string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table at `<data_dir>/<table_name>.parquet`, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in `data_dir` as a temporary view of the same name."""
    for table_name in SCHEMAS:
        if SharedPath(spark, f"{data_dir}/{table_name}.parquet").exists():
            read_input(spark, data_dir, table_name).createOrReplaceTempView(table_name)
