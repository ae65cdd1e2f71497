"""Queries that classify and answer operator questions."""

from pyspark.sql import DataFrame, SparkSession

from millwright.assistant import answers, facts, intents, priorities, prompts
from millwright.assistant.language_model import (
    get_configured_limits,
    get_configured_model,
)
from millwright.jobs.answers import answer_open_questions
from millwright.sources.plant import Plant
from millwright.sources.schemas import read_input
from millwright.sources.warehouse import Warehouse


def question_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the reports that each question asks for.

    One row per question and intent, detected by keyword matching. Intents determine which facts an answer uses.
    """
    return intents.explode_question_intents(_read_questions(spark, data_dir))


def question_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines mentioned in each question, with their state at the time it was asked.

    One row per question and machine. Shows what the operator was looking at, and whether questions precede
    failures.
    """
    return intents.get_mentioned_machine_states(
        _read_questions(spark, data_dir), Plant.from_folder(spark, data_dir)
    )


def question_machine_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current readings of each machine mentioned in a question.

    One row per question and machine with readings. These lines are sent to the language model with the question.
    """
    return facts.build_named_machine_facts(
        _read_questions(spark, data_dir), Plant.from_folder(spark, data_dir)
    )


def assistant_fact_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plant facts for every intent that operators asked about.

    One row per fact, with human-readable text. Each report is computed once, however many questions request it.
    """
    return facts.build_fact_context(
        _read_questions(spark, data_dir), Plant.from_folder(spark, data_dir)
    )


def assistant_fallback_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rule-based answer for each question.

    One row per question, excluding commands. No language model is required, so operators always get an answer.
    """
    return answers.build_fallback_answers(
        *_load_questions_with_evidence(spark, data_dir)
    )


def assistant_priority_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer questions about which machine is most critical today and which machines need maintenance.

    One row per question and topic, with the size of its priority list, the top machine and the recommended action.
    """
    questions = _read_questions(spark, data_dir)
    plant = Plant.from_folder(spark, data_dir)
    return priorities.build_priority_answers(
        questions, priorities.build_priority_lists(questions, plant)
    )


def assistant_prompt_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt outline for each question.

    One row per question and section, with its heading and fact count. Shows what the language model would receive,
    including empty reports, without calling it. Use the `prompt` command to print a full prompt.
    """
    return prompts.build_prompt_sections(
        *_load_questions_with_evidence(spark, data_dir)
    )


def assistant_generated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with the session's language model, falling back to rules if it is not set or fails.

    One row per question, excluding commands. The model receives only that question's facts, and `source` records
    how the answer was produced.
    """
    plant = Plant.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    model_and_limits = get_configured_model(spark), get_configured_limits(spark)
    return answer_open_questions(
        _read_questions(spark, data_dir), plant, warehouse, *model_and_limits
    )


def _load_questions_with_evidence(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, facts.Evidence]:
    questions = _read_questions(spark, data_dir)
    return questions, facts.gather_evidence(
        questions, Plant.from_folder(spark, data_dir)
    )


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "operator_questions")
