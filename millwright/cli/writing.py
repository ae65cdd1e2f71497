"""CLI commands that run jobs."""

from millwright.cli.options import STREAMS, Result, Run, command
from millwright.jobs import answers, dataset, export, features, ingest, metadata
from millwright.ml import evaluation, feature_models, fleet_model, machine_models
from millwright.sources.database import conform_to_schema
from millwright.sources.schemas import SCHEMAS
from millwright.streaming.source import catch_up, reading_stream


@command("--source --target [--output]")
def answer_questions(run: Run) -> Result:
    """Generate and store answers to the operator questions that the language model has not answered yet."""
    questions_df = run.read("operator_questions")
    return answers.answer_open_questions(
        questions_df, run.plant, run.warehouse, *run.language_model()
    )


@command("--source --target [--json] [--output]")
def load_metadata(run: Run) -> Result:
    """Validate incoming master data and load the latest valid delivery for each site."""
    from_json = run.options.json
    files_df = (
        metadata.read_json_folders(run.spark, run.options.source)
        if from_json
        else run.read("metadata_files")
    )
    return metadata.load_metadata(files_df, run.warehouse)


@command("--source --target")
def import_log(run: Run) -> Result:
    """Initialize the warehouse's sensor log from an existing log."""
    run.warehouse.readings.replace(run.read("readings"))


@command("--source --target [--output]")
def validate_uploads(run: Run) -> Result:
    """Split uploaded samples into valid and quarantined rows."""
    return ingest.ingest_uploads(
        run.read("inbound_readings"), run.read("sensor_tags"), run.warehouse
    )


@command("--source --target [--start] [--end] [--dry-run]")
def append_readings(run: Run) -> Result:
    """Append uploaded samples to the sensor log, skipping minutes that are already stored."""
    inbound_df = run.read("inbound_readings")
    tags_df = run.read("sensor_tags")
    options = run.options
    return ingest.append_readings(
        inbound_df,
        tags_df,
        run.warehouse,
        options.start,
        options.end,
        not options.dry_run,
    ).report


@command("--source --target [--output]")
def backfill_readings(run: Run) -> Result:
    """Backfill each sensor's gaps in the log from uploaded samples."""
    return ingest.backfill_readings(
        run.read("inbound_readings"), run.read("sensor_tags"), run.warehouse
    )


@command("[--source] --target")
def compact_readings(run: Run) -> Result:
    """Write a copy of the sensor log, deduplicated by sensor and timestamp."""
    ingest.compact_readings(run.plant.readings, run.warehouse)


@command("[--source] --target [--mode] [--days] [--window] [--end]")
def build_dataset(run: Run) -> Result:
    """Refresh the training dataset incrementally, or rebuild it in full."""
    job = (
        dataset.build_dataset if run.options.mode == "full" else dataset.refresh_dataset
    )
    return job(
        run.plant, run.warehouse, run.options.days, run.options.window, run.options.end
    )


@command("--wide [--source] --target [--window]")
def import_dataset(run: Run) -> Result:
    """Initialize the training dataset from a wide table with one column per sensor."""
    wide_df = run.spark.read.parquet(run.options.wide)
    return dataset.import_dataset(
        wide_df, run.plant.tags, run.warehouse, run.options.window
    )


@command("[--source] --target [--output]")
def repair_dataset(run: Run) -> Result:
    """Recompute the dataset windows affected by late-arriving readings."""
    return dataset.repair_dataset(
        run.plant, run.warehouse, has_stored_log=not run.options.source
    )


@command("--source --target")
def refresh(run: Run) -> Result:
    """Append uploaded samples to the sensor log, then refresh the dataset."""
    return dataset.ingest_and_refresh(
        *map(run.read, ("inbound_readings", "sensor_tags", "locations")), run.warehouse
    )


@command("--target")
def export_wide(run: Run) -> Result:
    """Export the dataset as one wide CSV table per location, and print the output path."""
    export.export_wide(run.warehouse)
    return run.warehouse.wide_export.folder()


@command("--target [--matrix]")
def build_features(run: Run) -> Result:
    """Run all feature engineering steps on the dataset."""
    features.build_features(run.warehouse)
    return features.build_matrix(run.warehouse) if run.options.matrix else None


@command(
    "--target [--machine-id] [--machine-name] [--predict] [--test-share] [--no-validation] [--tune-on] [--output]"
)
def train(run: Run) -> Result:
    """Train and save classifiers for one or all machines."""
    machine_args = run.options.machine_id, run.options.machine_name
    return machine_models.train_models(
        run.warehouse, *machine_args, **run.training()
    ).withColumns(evaluation.grades())


@command("--target [--predict] [--test-share] [--no-validation] [--tune-on] [--output]")
def train_on_features(run: Run) -> Result:
    """Train and save classifiers using engineered features instead of raw sensor values."""
    return feature_models.train_on_features(
        run.warehouse, **run.training()
    ).withColumns(evaluation.grades())


@command("--target [--predict] [--test-share] [--output]")
def compare_models(run: Run) -> Result:
    """Train and save raw-sensor and engineered-feature classifiers, and compare them on the same test set."""
    return feature_models.compare_with_sensor_models(run.warehouse, goal=run.goal())


@command("--target [--output]")
def train_fleet(run: Run) -> Result:
    """Train and save a single fleet-wide classifier, and score the held-out weeks."""
    return fleet_model.train_fleet_model(run.warehouse)


@command("--target [--model] [--output]")
def score(run: Run) -> Result:
    """Score the dataset with the saved classifiers."""
    if run.options.model == "features":
        return feature_models.score_features(
            run.warehouse.features.read(), run.warehouse.feature_models.read()
        )
    if run.options.model == "fleet":
        return fleet_model.score_with_fleet_model(
            run.warehouse.dataset.read(), run.warehouse
        )
    return machine_models.score_dataset(run.warehouse)


@command("job --inbox [--source] --target [--every] [--max-files]")
def stream(run: Run) -> Result:
    """Run a streaming job that updates a live table from incoming readings."""
    streaming_plant = run.plant.with_readings(
        reading_stream(run.spark, run.options.inbox, run.options.max_files)
    )
    writer = STREAMS[run.options.job](streaming_plant, run.warehouse)
    if run.options.every:
        writer.trigger(processingTime=run.options.every).start().awaitTermination()
    else:
        catch_up(writer)


@command("table --target --database [--since] [--replace]")
def publish(run: Run) -> Result:
    """Copy a warehouse table to a database. Internal columns are dropped from the sensor log and master data."""
    table_name = run.options.table
    df = run.table().read(run.options.since)
    if table_name in SCHEMAS:
        df = conform_to_schema(df, table_name).drop("loaded_at")
    run.database(run.options.database).write(df, table_name, run.options.replace)


@command("table --target [--since]")
def compact(run: Run) -> Result:
    """Compact a warehouse table's batches into one, and print the folders still in use."""
    table = run.table()
    table.compact(run.options.since)
    return "\n".join(table.folders())
