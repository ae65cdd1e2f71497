"""Read-only CLI commands."""

import inspect
from datetime import datetime

from pyspark.sql.functions import col

from millwright.analytics import reports
from millwright.assistant.facts import gather_evidence
from millwright.assistant.priorities import (
    get_machines_for_question,
    build_priority_answers,
    build_priority_lists,
)
from millwright.assistant.prompts import build_prompt_parts
from millwright.cli.options import REPORTS, Result, Run, command
from millwright.jobs import answers
from millwright.ml import machine_models
from millwright.plans.catalog import named_queries
from millwright.sources.plant import machine_filter
from millwright.sources.schemas import SCHEMAS, register_views


@command()
def list_queries(run: Run) -> Result:
    """List the named queries."""
    return "\n".join(
        f"{name:30}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in named_queries().items()
    )


@command("name")
def describe(run: Run) -> Result:
    """Describe a named query's output and purpose."""
    return inspect.getdoc(named_queries()[run.options.name])


@command("name --source [--output]")
def query(run: Run) -> Result:
    """Run a named query over a data folder."""
    return named_queries()[run.options.name](run.spark, run.options.source)


@command(
    "report [--source] [--target] [--machine-id] [--machine-name] [--last-days] [--start] [--end] [--output]"
)
def report(run: Run) -> Result:
    """Run a report over any time range, for one or all machines. --end is used as the as-of time."""
    options = run.options
    report_fn = REPORTS[run.options.report]
    plant = run.plant.machine(options.machine_id, options.machine_name).between(
        options.start
    )
    plant = plant.as_of(options.end) if options.end else plant
    if options.last_days is None:
        return report_fn(plant)
    if "days" in inspect.signature(report_fn).parameters:
        return report_fn(plant, days=options.last_days)
    return report_fn(plant.last_days(options.last_days))


@command("[--source] [--target] [--machine-id] [--machine-name] [--output]")
def status(run: Run) -> Result:
    """Show the latest readings for one or all machines."""
    return reports.get_machine_status(
        run.plant, run.options.machine_id, run.options.machine_name
    )


@command("statement [--source] [--target] [--param] [--output]")
def sql(run: Run) -> Result:
    """Run a SQL statement over warehouse and data folder tables. The data folder takes precedence on name conflicts."""
    if run.options.target:
        run.warehouse.register_views()
    if run.options.source:
        register_views(run.spark, run.options.source)
    return run.spark.sql(run.options.statement, args=dict(run.options.param))


@command("question [--source] [--target]")
def ask(run: Run) -> Result:
    """Answer one operator question."""
    question_df = run.spark.createDataFrame(
        [(1, datetime.now(), run.options.question)], SCHEMAS["operator_questions"]
    )
    priority_answers_df = build_priority_answers(
        question_df, build_priority_lists(question_df, run.plant)
    )
    answer_rows = (
        priority_answers_df.collect()
        + answers.answer(question_df, run.plant, *run.language_model()).collect()
    )
    return "\n\n".join(row.answer for row in answer_rows)


@command("question_id --source")
def prompt(run: Run) -> Result:
    """Print the full prompt for a stored question, including all facts, without calling the language model."""
    question_df = run.read("operator_questions").filter(
        col("question_id") == run.options.question_id
    )
    parts_df = build_prompt_parts(
        question_df, gather_evidence(question_df, run.plant)
    ).orderBy("part")
    return "\n\n".join(part.prompt for part in parts_df.toLocalIterator())


@command("question_id --source [--output]")
def priorities(run: Run) -> Result:
    """List the machines relevant to a stored criticality or maintenance question, most urgent first."""
    question_df = run.read("operator_questions").filter(
        col("question_id") == run.options.question_id
    )
    return get_machines_for_question(
        question_df,
        build_priority_lists(question_df, run.plant),
        run.options.question_id,
    )


@command("--target [--machine-id] [--machine-name] [--output]")
def importances(run: Run) -> Result:
    """Show the sensors with the highest feature importance in the saved classifiers."""
    predicate = machine_filter(run.options.machine_id, run.options.machine_name)
    return machine_models.top_features(run.warehouse.models.read().filter(predicate))


@command("table --target [--since] [--output]")
def show(run: Run) -> Result:
    """Read the current rows of a warehouse table."""
    return run.table().read(run.options.since)


@command("table --target")
def folders(run: Run) -> Result:
    """List a warehouse table's current data folders, for use by external Parquet or CSV readers."""
    return "\n".join(run.table().folders())
