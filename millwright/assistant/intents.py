"""Intent classification and machine name matching for operator questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    explode_outer,
    lit,
    lower,
    when,
)

from millwright.analytics.reliability import state_moments
from millwright.functions.rules import first_match
from millwright.functions.states import priority_to_state
from millwright.functions.text import contains_any, is_blank
from millwright.operators.phrases import find_phrases
from millwright.operators.timeline import as_of
from millwright.sources.plant import Plant

# Chat control commands, matched against the entire message.
COMMANDS = ("sair", "exit", "quit", "ajuda", "help")

# Portuguese keywords that trigger each report.
INTENT_KEYWORDS = {
    "temperature": ("temp", "quente", "calor"),
    "week_failures": ("falha essa semana", "falha esta semana", "teve alguma falha"),
    "machine_list": ("máquina", "equipamento"),
}

# Keywords that identify a machine type. Each one is a separate intent.
MACHINE_KEYWORDS = ("desodorizador", "caldeira", "branqueamento", "compressor")


def with_intents(questions: DataFrame) -> DataFrame:
    """Add lowercased `text` and an `intents` array: `command`, all matching intents, or `general` if none match."""
    text = col("text")
    conditions = {
        **{
            intent: contains_any(text, keywords)
            for intent, keywords in INTENT_KEYWORDS.items()
        },
        "failure_summary": text.contains("falha") & ~text.contains("semana"),
        **{keyword: text.contains(keyword) for keyword in MACHINE_KEYWORDS},
    }
    is_command = text.rlike(rf"(?U)\A\s*+({'|'.join(COMMANDS)})\s*+\z")
    matched = col("intents")
    intents = first_match(
        [(is_command, lit(["command"])), (array_size(matched) > 0, matched)],
        lit(["general"]),
    )
    return (
        questions.withColumn("text", lower(coalesce("question", lit(""))))
        .withColumn(
            "intents",
            array_compact(
                array(
                    *(
                        when(condition, intent)
                        for intent, condition in conditions.items()
                    )
                )
            ),
        )
        .withColumn("intents", intents)
    )


def explode_question_intents(questions: DataFrame) -> DataFrame:
    """Return one row per question and intent."""
    return with_intents(questions).select(
        "question_id", explode_outer("intents").alias("intent")
    )


def find_mentioned_machines(questions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per question and machine mentioned by full name, matched case-insensitively.

    Matches immediately followed by a digit are ignored, so "unit 1" does not match "unit 10".
    """
    machines = locations.filter(col("is_machine") & ~is_blank("location_name"))
    machine_names = machines.select(
        "location_id", lower("location_name").alias("phrase")
    )
    question_texts = questions.select(
        "question_id", "asked_at", lower("question").alias("text")
    )
    return (
        find_phrases(question_texts, machine_names)
        .filter(~col("next_character").between("0", "9"))
        .select("question_id", "asked_at", "location_id")
        .distinct()
    )


def get_mentioned_machine_states(questions: DataFrame, plant: Plant) -> DataFrame:
    """Return each mentioned machine's last reported state as of the time the question was asked."""
    mentions = find_mentioned_machines(questions, plant.locations).withColumnRenamed(
        "asked_at", "time"
    )
    state_history = state_moments(plant.machines()).withColumn(
        "state_time", col("time")
    )
    return as_of(mentions, state_history, "location_id").select(
        "question_id",
        "location_id",
        "state_time",
        priority_to_state(col("priority")).alias("machine_state"),
    )
