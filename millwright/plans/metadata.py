"""Queries over master data delivered as JSON."""

from pyspark.sql import DataFrame, SparkSession

from millwright.jobs import metadata
from millwright.sources.schemas import read_input
from millwright.sources.warehouse import Warehouse


def metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each site's latest valid delivery and return the validation status of every delivery.

    One row per delivery, with record counts if loaded, or else the first error and the file containing it. An invalid
    delivery modifies no tables, so the site keeps using its last valid master data.
    """
    return metadata.load_metadata(
        read_input(spark, data_dir, "metadata_files"), Warehouse.temporary(spark)
    )


def metadata_current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's current sensor list, with typed columns and each sensor's location.

    One row per record in the site's latest valid delivery, including duplicate and unnamed records. Use it to
    preview the result of a load.
    """
    return metadata.get_current_tags(read_input(spark, data_dir, "metadata_files"))


def metadata_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered file for null and duplicate record keys.

    One row per well-formed file. Null join keys drop readings and duplicate keys cause join fan-out, so sites
    should fix both before a load.
    """
    return metadata.check_keys(read_input(spark, data_dir, "metadata_files"))
