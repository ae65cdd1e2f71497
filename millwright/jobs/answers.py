"""Answer open operator questions and store the results."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from millwright.assistant.answers import generate_answers
from millwright.assistant.facts import gather_evidence
from millwright.assistant.language_model import CallLimits, LanguageModel
from millwright.sources.plant import Plant
from millwright.sources.scratch import scratch_scope
from millwright.sources.warehouse import Warehouse


def answer(
    questions: DataFrame,
    plant: Plant,
    model: LanguageModel | None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Gather evidence for the questions and generate their answers."""
    return generate_answers(questions, gather_evidence(questions, plant), model, limits)


def answer_open_questions(
    questions: DataFrame,
    plant: Plant,
    warehouse: Warehouse,
    model: LanguageModel | None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Upsert answers for all questions the model has not answered yet, and return this run's answers.

    Model answers are saved in batches, so a rerun does not pay again for responses that are already saved.
    Rule-based fallback answers are replaced with model answers once the model is available again.
    """
    answered_df = warehouse.answers.read().filter(col("source") == "model")
    pending_df = questions.join(answered_df, "question_id", "left_anti")
    evidence = gather_evidence(pending_df, plant)
    num_batches = (
        ceil(
            pending_df.select("question").distinct().count() / limits.questions_per_save
        )
        if model
        else 1
    )
    for batch_index in range(num_batches):
        with scratch_scope():
            batch_df = pending_df.filter(
                pmod(F.hash("question"), lit(num_batches)) == batch_index
            )
            warehouse.answers.upsert(
                generate_answers(batch_df, evidence, model, limits)
            )
    return warehouse.answers.read().join(pending_df, "question_id", "left_semi")
