"""Answers to "which machine is the most critical today?" and "which equipment needs maintenance?"."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    when,
)

from millwright.analytics.reliability import criticality_ranking, maintenance_worklist
from millwright.functions.rules import lookup_value
from millwright.functions.text import contains_any
from millwright.operators.ranking import with_row_number
from millwright.sources.plant import Plant


class Topic(NamedTuple):
    """Portuguese keywords that trigger a priority list, and answer templates for non-empty and empty lists."""

    keywords: tuple[str, ...]
    answer: str
    without_machines: str


TOPICS = {
    "criticality": Topic(
        ("crític", "critic", "urgente"),
        "Hoje reportaram {machines} máquinas, {failed} com falha. A mais crítica é {name}: inspecione-a primeiro.",
        "Nenhuma máquina reportou hoje: verifique a coleta de dados.",
    ),
    "maintenance": Topic(
        ("manuten", "vistoria"),
        "{machines} máquinas precisam de manutenção, {failed} já em falha. Envie a equipe primeiro a {name}.",
        "Nenhuma máquina precisa de manutenção agora.",
    ),
}


def detect_question_topics(questions: DataFrame) -> DataFrame:
    """Return one row per question and matching `topic`."""
    matches = (
        when(contains_any(lower("question"), topic.keywords), name)
        for name, topic in TOPICS.items()
    )
    return questions.select(
        "question_id", explode(array_compact(array(*matches))).alias("topic")
    )


def build_priority_list(plant: Plant, topic: str) -> DataFrame:
    """Return all machines in a topic's priority list, with their rank (`place`) and a `has_failed` flag."""
    if topic == "criticality":
        has_failed = col("failure_windows") > 0
        ranked_machines = criticality_ranking(plant)
    else:
        has_failed = col("machine_state") == "failure"
        ranked_machines = with_row_number(
            maintenance_worklist(plant),
            has_failed.desc(),
            asc("state_since"),
            asc("location_id"),
        )
    machine_cols = (
        "place",
        "location_id",
        "location_name",
        has_failed.alias("has_failed"),
    )
    return ranked_machines.select(lit(topic).alias("topic"), *machine_cols)


def build_priority_lists(questions: DataFrame, plant: Plant) -> DataFrame:
    """Union the priority lists for the topics detected in the questions. Other lists are not computed."""
    schema = "topic string, place bigint, location_id bigint, location_name string, has_failed boolean"
    priority_lists = questions.sparkSession.createDataFrame([], schema).limit(0)
    for (topic,) in (
        detect_question_topics(questions).select("topic").distinct().collect()
    ):
        priority_lists = priority_lists.union(build_priority_list(plant, topic))
    return priority_lists


def get_machines_for_question(
    questions: DataFrame, priority_lists: DataFrame, question_id: int
) -> DataFrame:
    """Return the machines in the given question's priority lists, ordered by topic and rank."""
    topics = detect_question_topics(questions.filter(col("question_id") == question_id))
    return topics.join(priority_lists, "topic").orderBy("topic", "place")


def build_priority_answers(
    questions: DataFrame, priority_lists: DataFrame
) -> DataFrame:
    """Build one answer per question and topic, with total and failed machine counts and the top-priority machine."""
    summaries = priority_lists.groupBy("topic").agg(
        count("*").alias("machines"),
        count_if("has_failed").alias("failed_machines"),
        *(
            min_by(name, "place").alias(name)
            for name in ("location_id", "location_name")
        ),
    )
    summary_by_topic = {row.topic: row for row in summaries.collect()}

    def get_summary_field(
        name: str, data_type: str, default: int | None = None
    ) -> Column:
        values = {
            topic: (
                summary_by_topic[topic][name] if topic in summary_by_topic else default
            )
            for topic in TOPICS
        }
        return lookup_value(col("topic"), values).cast(data_type).alias(name)

    def format_answer(topic: str) -> str:
        if topic not in summary_by_topic:
            return TOPICS[topic].without_machines
        _, machine_count, failed_count, location_id, name = summary_by_topic[topic]
        name = (name or "").strip() or f"local {location_id}"
        return TOPICS[topic].answer.format(
            machines=machine_count, failed=failed_count, name=name
        )

    return detect_question_topics(questions).select(
        *(
            "question_id",
            "topic",
            get_summary_field("machines", "long", 0),
            get_summary_field("failed_machines", "long", 0),
        ),
        *(
            get_summary_field("location_id", "long"),
            get_summary_field("location_name", "string"),
        ),
        lookup_value(
            col("topic"), {topic: format_answer(topic) for topic in TOPICS}
        ).alias("answer"),
    )
