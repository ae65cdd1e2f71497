"""The storage layout of all tables, artifacts and checkpoints written by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from millwright.sources.plant import Plant
from millwright.sources.schemas import SCHEMAS
from millwright.sources.scratch import scratch_folder
from millwright.sources.table import ChangeLog, Table
from millwright.sources.versions import Artifact

DATASET_SCHEMA = """
    window_start timestamp_ntz, location_id bigint, location_name string, tag string, value double, is_failure int,
    is_pre_failure int, machine_state string"""
FIRST_READINGS_SCHEMA = """
    tag string, minute_start timestamp_ntz, loaded_at timestamp_ntz, time timestamp_ntz, value double, info string"""
WINDOW_MEANS_SCHEMA = """
    tag string, window_start timestamp_ntz, location_id bigint, reading_count bigint, mean_value double,
    is_failure int, is_pre_failure int"""
STATUS_SCHEMA = "location_id bigint, label string, time timestamp_ntz, tag string, value double, unit string, info string"
ALERTS_SCHEMA = """
    time timestamp_ntz, tag string, alert string, value double, location_id bigint, location_name string,
    is_critical boolean, loaded_at timestamp_ntz"""
MOMENTS_SCHEMA = "location_id bigint, time timestamp_ntz, priority int"
STOPS_SCHEMA = """
    location_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, minutes double, is_breakdown boolean,
    is_withdrawn boolean"""
LIVE_SCORES_SCHEMA = """
    location_id bigint, window_start timestamp_ntz, is_pre_failure int, probability double, threshold double,
    predicted int"""
ANSWERS_SCHEMA = (
    "question_id bigint, source string, fact_count bigint, answer string, error string"
)

MACHINE_WINDOW_KEY = ("window_start", "location_id")


class Warehouse:
    """The tables stored under one root folder, each with its key and the column that partitions it by day.

    The uncompressed CSV copy is many times the size of the dataset, so set `csv_compression` for fleet-scale data.
    """

    def __init__(
        self, spark: SparkSession, root: str, csv_compression: str | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        per_site = {"key": ("site",)}
        per_window = {"key": MACHINE_WINDOW_KEY, "time_column": "window_start"}
        per_tag_window = {"key": ("window_start", "tag"), "time_column": "window_start"}
        csv_options = {"file_format": "csv", "compression": csv_compression}

        # Master data.
        self.locations = self._table("locations", **per_site)
        self.skus = self._table("skus", **per_site)
        self.sensor_tags = self._table("sensor_tags", **per_site)

        # The sensor log and its ingestion tables.
        self.readings = self._table("readings", SCHEMAS["readings"], time_column="time")
        self.compacted_readings = self._table(
            "compacted_readings", time_column="time", arrive_by_day=True
        )
        self.valid_samples = self._table("valid_samples")
        self.quarantine = self._table("quarantine")

        # Training data.
        self.dataset = self._table(
            "dataset", DATASET_SCHEMA, **per_window, arrive_by_day=True
        )
        self.dataset_csv = self._table(
            "dataset_csv",
            DATASET_SCHEMA,
            **per_window,
            arrive_by_day=True,
            **csv_options,
        )
        self.wide_dataset = self._table("wide_dataset", **per_window)
        self.wide_export = Artifact(spark, f"{self.root}/wide_export")
        self.features = self._table("features")
        self.sensor_scales = self._table("sensor_scales")
        self.feature_scales = self._table("feature_scales")
        self.feature_matrix = self._table("feature_matrix")

        # Models and their output.
        self.models = self._table("models", key=("location_id",))
        self.feature_models = self._table("feature_models")
        self.fleet_model = Artifact(spark, f"{self.root}/fleet_model")
        self.scores = self._table("scores")

        # Assistant responses.
        self.answers = self._table("answers", ANSWERS_SCHEMA, key=("question_id",))

        # Tables maintained by the streaming jobs.
        self.live_readings = self._table(
            "live_readings", FIRST_READINGS_SCHEMA, time_column="minute_start"
        )
        self.live_status = self._table(
            "live_status", STATUS_SCHEMA, key=("location_id", "label")
        )
        self.live_alerts = self._table("live_alerts", ALERTS_SCHEMA, time_column="time")
        self.live_moments = self._table(
            "live_moments",
            MOMENTS_SCHEMA,
            time_column="time",
            sort_column="location_id",
        )
        self.live_stops = self._table(
            "live_stops", STOPS_SCHEMA, ChangeLog, key=("location_id", "start_time")
        )
        self.live_windows = self._table(
            "live_windows", WINDOW_MEANS_SCHEMA, ChangeLog, **per_tag_window
        )
        self.live_scores = self._table(
            "live_scores", LIVE_SCORES_SCHEMA, ChangeLog, **per_window
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, csv_compression: str | None = "gzip"
    ) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, for trial runs that must not affect production."""
        return cls(spark, scratch_folder(spark), csv_compression)

    def tables(self) -> dict[str, Table]:
        """Return all tables by name, including those not yet written."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def register_views(self) -> None:
        """Register the current rows of each existing table as a temporary view of the same name."""
        for name, table in self.tables().items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def plant(self) -> Plant:
        """Build a `Plant` from the stored readings, with the master data deduplicated by key."""
        tags = _deduplicate_by_key(self.sensor_tags.read(), "tag_name")
        locations = _deduplicate_by_key(self.locations.read(), "location_id")
        return Plant(
            self.readings.read_by_day(), tags, locations, clock=self.readings.newest()
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept together with the stream's output tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _table(
        self,
        name: str,
        columns: str | None = None,
        kind: type[Table] = Table,
        **options,
    ) -> Table:
        return kind(self.spark, f"{self.root}/{name}", columns=columns, **options)


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first record of the latest delivery for each non-null key, since duplicates would fan out joins."""
    window = Window.partitionBy(key).orderBy(
        desc("delivered_at"), "site", "record_number"
    )
    return (
        df.dropna(subset=key)
        .withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )
