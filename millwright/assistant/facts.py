"""Plant facts used to ground answers.

Facts depend only on the intent, so each report is computed once regardless of how many questions need it, and
question text never becomes part of a query. Fact lines are in Portuguese to match the questions.
"""

from dataclasses import replace
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    day,
    explode,
    format_string,
    hour,
    lit,
    lower,
    minute,
    month,
    row_number,
    sort_array,
    struct,
    when,
)

from millwright.analytics import reports
from millwright.assistant.intents import (
    MACHINE_KEYWORDS,
    find_mentioned_machines,
    explode_question_intents,
)
from millwright.functions.rules import lookup_value
from millwright.operators.joins import lookup_join
from millwright.sources.plant import Plant
from millwright.sources.scratch import materialize

# Maximum number of rows from each failure report to use in an answer.
WEEK_FAILURES_LIMIT = 10
FAILURE_RANKING_LIMIT = 5


class Evidence(NamedTuple):
    """Context for answers: `build_fact_context` output, mentioned machines (`named`) and weekly critical counts."""

    facts: DataFrame
    named: DataFrame
    shown_critical: int = 0
    total_critical: int = 0


def gather_evidence(questions: DataFrame, plant: Plant) -> Evidence:
    """Compute and materialize the facts for the questions so they can be reused across answers."""
    intent_counts = _count_questions_by_intent(questions)
    week_failures = (
        materialize(reports.week_failures(plant))
        if "week_failures" in intent_counts
        else None
    )
    critical_counts = (
        None
        if week_failures is None
        else week_failures.select("shown_critical", "total_critical").first()
    )
    materialized_dfs = materialize(
        _build_intent_facts(intent_counts, plant, week_failures)
    ), materialize(_build_named_machine_snapshots(questions, plant))
    return Evidence(*materialized_dfs, *(critical_counts or ()))


def build_fact_context(questions: DataFrame, plant: Plant) -> DataFrame:
    """Build one row per fact for each detected intent, with the intent's question count in the `questions` column."""
    return _build_intent_facts(
        _count_questions_by_intent(questions), plant, reports.week_failures(plant)
    )


def get_facts_for_question(
    questions: DataFrame, facts: DataFrame, question_id: int
) -> DataFrame:
    """Return the `build_fact_context` rows used to answer the given question."""
    return explode_question_intents(
        questions.filter(col("question_id") == question_id)
    ).join(facts, "intent")


def build_named_machine_facts(questions: DataFrame, plant: Plant) -> DataFrame:
    """Build a one-line snapshot per question and machine mentioned by full name, omitting machines without readings.

    A machine keyword only resolves to the first machine of that type. These facts cover questions about the others.
    """
    return _build_named_machine_snapshots(questions, plant).filter(col("sensors") > 0)


def _count_questions_by_intent(questions: DataFrame) -> dict[str, int]:
    return dict(explode_question_intents(questions).groupBy("intent").count().collect())


def _build_intent_facts(
    intent_counts: dict[str, int], plant: Plant, week_failures: DataFrame | None
) -> DataFrame:
    get_recent_aggregates = cache(
        lambda: reports.aggregate_recent_readings(plant, "temperature")
    )
    fact_builders = {
        "temperature": lambda: _build_temperature_facts(
            plant, get_recent_aggregates().week_of_label
        ),
        "week_failures": lambda: _build_week_failure_facts(week_failures),
        "machine_list": lambda: _build_machine_list_facts(plant),
        "failure_summary": lambda: _build_failure_ranking_facts(
            plant, get_recent_aggregates().month
        ),
    }
    fact_dfs = [
        build().withColumn("intent", lit(intent))
        for intent, build in fact_builders.items()
        if intent in intent_counts
    ]
    if keywords := [
        keyword for keyword in MACHINE_KEYWORDS if keyword in intent_counts
    ]:
        fact_dfs.append(_build_machine_snapshot_facts(plant, keywords))
    return (
        reduce(
            DataFrame.unionByName,
            fact_dfs,
            _build_general_facts(plant).withColumn("intent", lit("general")),
        )
        .withColumn(
            "questions",
            lookup_value(col("intent"), {"general": 0} | intent_counts).cast("long"),
        )
        .filter(col("questions") > 0)
        .select(
            "intent", "place", "questions", "location_id", "detail", "value", "line"
        )
    )


def _build_named_machine_snapshots(questions: DataFrame, plant: Plant) -> DataFrame:
    mentions = materialize(find_mentioned_machines(questions, plant.locations))
    filtered_plant = replace(
        plant,
        locations=plant.locations.join(
            mentions.select("location_id").distinct(), "location_id"
        ),
    )
    readings = array_join(sort_array(collect_list(_format_reading())), "; ").alias(
        "readings"
    )
    status = reports.get_machine_status(filtered_plant).filter("in_newest_30")
    current_readings = status.groupBy("location_id", "last_update").agg(
        count("*").alias("sensors"), readings
    )
    line = format_string(
        "%s (local %d), %s", _format_location_name(), "location_id", "readings"
    ).alias("line")
    snapshots = (
        filtered_plant.locations.join(current_readings, "location_id", "left")
        .fillna({"sensors": 0, "readings": "sem leituras"})
        .select("location_id", "location_name", "last_update", "sensors", line)
    )
    facts = lookup_join(
        mentions, materialize(snapshots), "location_id", spread_by="question_id"
    )
    return facts.select("question_id", *snapshots.columns)


def _build_temperature_facts(plant: Plant, partial_aggs: DataFrame) -> DataFrame:
    line = format_string(
        "%s: pico de %.1f °C e média de %.1f °C (%s)",
        _format_location_name(),
        "max_value",
        "mean_value",
        "alert",
    )
    peaks = reports.with_temperature_alert(reports.rank_peaks(plant, partial_aggs))
    return _to_facts(peaks, "alert", "max_value", line)


def _build_week_failure_facts(week_failures: DataFrame) -> DataFrame:
    formatted_time = format_string(
        "%02d/%02d %02d:%02d",
        *(extract("time") for extract in (day, month, hour, minute)),
    )
    line = format_string(
        "%s, %s: %s em %s", formatted_time, _format_location_name(), "info", "tag"
    )
    return _to_facts(
        week_failures.filter(col("place") <= WEEK_FAILURES_LIMIT), "info", "value", line
    )


def _build_machine_list_facts(plant: Plant) -> DataFrame:
    line = format_string("%s, com %d sensores", _format_location_name(), "tag_count")
    return _to_facts(
        reports.list_machines(plant.locations, plant.tags), "location_name", None, line
    )


def _build_failure_ranking_facts(plant: Plant, partial_aggs: DataFrame) -> DataFrame:
    failure_ranking = reports.rank_failures(
        plant, partial_aggs, shown=FAILURE_RANKING_LIMIT
    )
    line = format_string(
        "%s: %d leituras em falha crítica", _format_location_name(), "critical_failures"
    )
    return _to_facts(failure_ranking, "location_name", "critical_failures", line)


def _build_machine_snapshot_facts(plant: Plant, keywords: list[str]) -> DataFrame:
    """Build snapshot facts for the first machine, in name order, matching each keyword. All keywords share one pass."""

    def get_first_machine_id(keyword: str) -> Column:
        is_match = col("is_machine") & lower("location_name").contains(keyword)
        return F.min(when(is_match, struct("location_name", "location_id")))[
            "location_id"
        ].alias(keyword)

    machine_id_by_keyword = (
        plant.locations.agg(*map(get_first_machine_id, keywords)).first().asDict()
    )
    filtered_plant = replace(
        plant,
        locations=plant.locations.filter(
            col("location_id").isin(*machine_id_by_keyword.values())
        ),
    )
    intents = array(
        *(
            when(col("location_id") == machine_id, keyword)
            for keyword, machine_id in machine_id_by_keyword.items()
        )
    )
    snapshots = (
        reports.get_machine_status(filtered_plant)
        .filter("in_newest_30")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("location_id").orderBy("label")),
        )
    )
    line = format_string("%s, %s", _format_location_name(), _format_reading())
    return _to_facts(snapshots, "label", "value", line).withColumn(
        "intent", explode(array_compact(intents))
    )


def _build_general_facts(plant: Plant) -> DataFrame:
    single_row_df = (
        plant.readings.sparkSession.range(1, 2, numPartitions=1)
        .toDF("place")
        .withColumn("location_id", lit(None))
    )
    line = lit(
        "Posso informar temperaturas, falhas, a lista de máquinas e o estado de cada uma."
    )
    return _to_facts(single_row_df, None, None, line)


def _format_reading() -> Column:
    value = coalesce(col("value").cast("string"), lit("sem valor"))
    return concat_ws(" ", concat("label", lit(":")), value, "unit")


def _format_location_name() -> Column:
    return coalesce("location_name", format_string("local %d", "location_id"))


def _to_facts(
    report: DataFrame, detail_col: str | None, value_col: str | None, line: Column
) -> DataFrame:
    return report.select(
        col("place").cast("long"),
        col("location_id").cast("long"),
        (col(detail_col) if detail_col else lit(None)).cast("string").alias("detail"),
        (col(value_col) if value_col else lit(None)).cast("double").alias("value"),
        line.alias("line"),
    )
