"""CLI argument definitions and the run context that resolves them."""

import argparse
import os
from collections.abc import Callable
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from millwright.analytics import condition, production, quality, reliability, reports
from millwright.analytics.dataset import HISTORY_DAYS
from millwright.analytics.readings import labelled_readings
from millwright.assistant.language_model import (
    CallLimits,
    LanguageModel,
    get_configured_limits,
    get_configured_model,
)
from millwright.functions.clock import DEFAULT_WINDOW
from millwright.ml.examples import TARGETS, Goal
from millwright.plans.catalog import named_queries
from millwright.session import build_session
from millwright.sources.database import Database
from millwright.sources.plant import Plant
from millwright.sources.schemas import read_input
from millwright.sources.table import Table
from millwright.sources.warehouse import Warehouse
from millwright.streaming import downtime, readings, windows

# Maps each JDBC connection property to the environment variable it is read from.
CREDENTIAL_ENV_VARS = {
    "user": "MILLWRIGHT_DB_USER",
    "password": "MILLWRIGHT_DB_PASSWORD",
}

REPORTS = {
    "readings": labelled_readings,
    "failures": reports.failure_summary,
    "temperatures": reports.top_temperatures,
    "vibrations": reports.top_vibrations,
    "newest-failures": reports.week_failures,
    "areas": reports.area_rollup,
    "criticality": reliability.criticality_ranking,
    "worklist": reliability.maintenance_worklist,
    "episodes": reliability.state_episodes,
    "availability": reliability.daily_availability,
    "reliability": reliability.reliability_summary,
    "campaigns": production.sku_campaigns,
    "shifts": production.shift_report,
    "drift": condition.sensor_drift,
    "gaps": quality.minute_gaps,
}

STREAMS = {
    "dedup": readings.first_per_minute,
    "alerts": readings.raise_alerts,
    "status": readings.latest_status,
    "means": windows.window_means,
    "scores": windows.failure_scores,
    "stops": downtime.track_stops,
}

ARGUMENTS = {
    "name": {
        "help": "a named query; see `list-queries`",
        "choices": list(named_queries()),
        "metavar": "name",
    },
    "statement": {"help": "Spark SQL, with :name for parameters"},
    "question": {"help": "a question in Portuguese"},
    "question_id": {"type": int, "help": "the id of a row of operator_questions"},
    "report": {"choices": list(REPORTS)},
    "job": {"choices": list(STREAMS)},
    "table": {"help": "a table of the warehouse"},
    "--source": {"help": "the data folder or JDBC URL to read"},
    "--wide": {
        "help": "a Parquet table with a column per sensor, and with times no finer than microseconds"
    },
    "--database": {"help": "the JDBC URL to write to"},
    "--replace": {
        "action": "store_true",
        "help": "drop the database's table and create it anew instead of appending",
    },
    "--last-days": {"type": int, "help": "how many days to look back"},
    "--target": {"help": "the root folder of the warehouse"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
    "--param": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--json": {
        "action": "store_true",
        "help": "the source holds a folder of JSON files per site",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "first time to take, inclusive",
    },
    "--end": {"type": datetime.fromisoformat, "help": "last time to take, inclusive"},
    "--dry-run": {"action": "store_true", "help": "report without writing"},
    "--mode": {"choices": ["incremental", "full"], "default": "incremental"},
    "--days": {
        "type": int,
        "default": HISTORY_DAYS,
        "help": "days of history in a full build",
    },
    "--window": {
        "default": DEFAULT_WINDOW,
        "help": "window length in a full build, such as '1 hour'",
    },
    "--matrix": {"action": "store_true", "help": "also store the scaled matrices"},
    "--machine-id": {"type": int},
    "--machine-name": {},
    "--predict": {
        "choices": TARGETS,
        "default": Goal().target,
        "help": "the label to learn",
    },
    "--test-share": {
        "type": float,
        "default": Goal().test_share,
        "help": "the share of each class to hold out",
    },
    "--no-validation": {"action": "store_true", "help": "skip cross-validation"},
    "--tune-on": {
        "choices": ["test", "folds"],
        "default": "test",
        "help": "the rows that choose the threshold",
    },
    "--model": {
        "choices": ["sensors", "features", "fleet"],
        "default": "sensors",
        "help": "which models to use",
    },
    "--inbox": {"help": "the folder that Parquet files of readings are dropped into"},
    "--every": {
        "help": "keep running with this pause, such as '5 minutes', instead of catching up once"
    },
    "--max-files": {"type": int, "help": "the most files in one increment"},
    "--since": {
        "type": date.fromisoformat,
        "help": "take only the days from this one on",
    },
}


class Run:
    """Parsed options, Spark session and table access for a single CLI invocation."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = (
            build_session(options.master)
            if "source" in options or "target" in options
            else None
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.target)

    @cached_property
    def plant(self) -> Plant:
        source = self.options.source
        if not source and not self.options.target:
            raise SystemExit("give --source or --target")
        if not source:
            return self.warehouse.plant()
        return (
            self.database(source).plant()
            if source.startswith("jdbc:")
            else Plant.from_folder(self.spark, source)
        )

    def read(self, table_name: str) -> DataFrame:
        source = self.options.source
        if source.startswith("jdbc:"):
            return self.database(source).read(table_name)
        return read_input(self.spark, source, table_name)

    def database(self, url: str) -> Database:
        properties = {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(self.spark, url, properties)

    def language_model(self) -> tuple[LanguageModel | None, CallLimits]:
        return get_configured_model(self.spark), get_configured_limits(self.spark)

    def goal(self) -> Goal:
        return Goal(self.options.predict, self.options.test_share)

    def training(self) -> dict:
        return {
            "validate": not self.options.no_validation,
            "tune_on": self.options.tune_on,
            "goal": self.goal(),
        }

    def table(self) -> Table:
        tables = self.warehouse.tables()
        if self.options.table not in tables:
            raise SystemExit(
                f"the warehouse has no table {self.options.table}; choose from {', '.join(tables)}"
            )
        return tables[self.options.table]


Result = DataFrame | Row | str | None


class Command(NamedTuple):
    """A subcommand's handler and the `ARGUMENTS` it accepts. The handler provides the command name and help text."""

    function: Callable[[Run], Result]
    usage: list[str]


def command(usage: str = "") -> Callable[[Callable[[Run], Result]], Command]:
    """Declare the decorated function as a CLI subcommand. Bracketed arguments in `usage` are optional."""
    return lambda handler: Command(handler, usage.split())
