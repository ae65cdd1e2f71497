"""Tests for the assistant. All questions, stub language models, endpoint URLs and API keys are synthetic."""

import io
import json
from unittest import mock

import pytest

from millwright import Plant
from millwright.assistant import answers, facts, language_model, priorities, prompts
from millwright.assistant.language_model import CallLimits, ask
from millwright.jobs.answers import answer, answer_open_questions
from millwright.plans.assistant import assistant_generated_answers
from millwright.session import session_settings
from tests.building import (
    at,
    collect_column,
    make_df,
    make_single_machine_plant,
    collect_tuples,
)

TEXTS = [
    "qual a temperatura?",
    "quais máquinas?",
    "quais máquinas?",
    "teve alguma falha na semana?",
    "sair",
    None,
]


@pytest.fixture(scope="module")
def questions(spark):
    return make_questions(spark, *TEXTS)


@pytest.fixture(scope="module")
def context(spark, questions):
    return facts.gather_evidence(
        questions,
        make_single_machine_plant(spark, [(at(), "temperature", 260, "normal")]),
    )


@pytest.fixture(scope="module")
def boilers(spark) -> Plant:
    """Build 250 machines, each with a temperature equal to its ID. Machine 9 has failed and machine 4 has an anomaly."""
    machine_ids = range(1, 251)
    info_by_machine = {9: "critical_failure", 4: "anomaly_detected"}
    return Plant(
        make_df(
            spark,
            [
                (at(), f"temp {n}", n, info_by_machine.get(n, "normal"))
                for n in machine_ids
            ],
            "readings",
        ),
        make_df(
            spark,
            [(f"temp {n}", n, None, "temperature") for n in machine_ids],
            "sensor_tags",
        ),
        make_df(
            spark,
            [(n, None, f"Caldeira {n}", None, True) for n in machine_ids],
            "locations",
        ),
    )


def make_questions(spark, *texts: str):
    return make_df(
        spark,
        [(question_id, at(), text) for question_id, text in enumerate(texts)],
        "operator_questions",
    )


def test_facts_cover_only_requested_intents_and_can_be_looked_up_by_question(
    questions, context
):
    assert collect_tuples(context.facts, "intent", "questions") == [
        ("general", 1),
        ("machine_list", 2),
        ("temperature", 1),
    ]
    assert collect_tuples(
        facts.get_facts_for_question(questions, context.facts, 0), "detail", "value"
    ) == [("critical", 260)]


def test_builds_rule_based_answers(spark, questions, context):
    answers_df = answers.build_fallback_answers(questions, context)
    kinds, texts = (
        collect_column(answers_df, column, "question_id")
        for column in ("answer_kind", "answer")
    )
    assert kinds == ["hottest_machine", "facts", "facts", "no_failures", "facts"]
    assert all(texts) and "260.0" in texts[0] and "Prensa 1" in texts[1] == texts[2]

    without_temperatures = facts.gather_evidence(
        questions,
        make_single_machine_plant(spark, [(at(), "flow", 1, "critical_failure")]),
    )
    kinds = collect_column(
        answers.build_fallback_answers(questions, without_temperatures),
        "answer_kind",
        "question_id",
    )
    assert kinds == ["no_temperature_data", "facts", "facts", "facts", "facts"]


def test_model_is_called_once_per_distinct_question_with_only_relevant_facts(
    questions, context, tmp_path
):
    call_log = tmp_path / "calls"

    def echo(prompt: str) -> str:
        with call_log.open("a") as file:
            file.write(".")
        return prompt

    answers_df = answers.generate_answers(questions, context, echo)
    sent_prompts = collect_column(answers_df, "answer", "question_id")
    assert (
        collect_column(answers_df, "source") == ["model"] * 5
        and call_log.read_text() == "...."
    )
    assert (
        TEXTS[0] in sent_prompts[0]
        and "260.0" in sent_prompts[0]
        and "260.0" not in sent_prompts[1]
    )


def test_errors_and_empty_replies_fall_back_to_rules(questions, context):
    def unreliable_model(prompt: str) -> str:
        if "qual a temperatura" in prompt:
            raise TimeoutError("no reply")
        return " " if "quais máquinas" in prompt else "fine"

    answers_df = answers.generate_answers(questions, context, unreliable_model)
    assert collect_column(answers_df, "source", "question_id") == [
        "rules",
        "rules",
        "rules",
        "model",
        "model",
    ]
    assert collect_column(answers_df, "error", "question_id")[:2] == [
        "TimeoutError('no reply')",
        "empty reply",
    ]
    fallback_answers = collect_column(
        answers.build_fallback_answers(questions, context), "answer", "question_id"
    )
    assert (
        collect_column(answers_df, "answer", "question_id")[:3] == fallback_answers[:3]
    )


def test_model_is_selected_by_session_config(spark, awkward_dir):
    assert set(
        collect_column(assistant_generated_answers(spark, awkward_dir), "source")
    ) == {"rules"}
    with session_settings(spark, {language_model.MODEL_SETTING: "string:capwords"}):
        assert set(
            collect_column(assistant_generated_answers(spark, awkward_dir), "source")
        ) == {"model"}


def test_model_url_is_called_as_chat_endpoint(spark, monkeypatch):
    settings = {
        language_model.MODEL_SETTING: "https://model.example/chat",
        language_model.MODEL_NAME_SETTING: "small",
    }
    with session_settings(spark, settings):
        model = language_model.get_configured_model(spark)
    monkeypatch.setenv(language_model.API_KEY_ENV_VAR, "made-up")
    response = io.StringIO(
        json.dumps({"choices": [{"message": {"content": "tudo bem"}}]})
    )
    with mock.patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert model("e então?") == "tudo bem"
    (request,) = mock_urlopen.call_args.args
    assert (request.full_url, request.get_header("Authorization")) == (
        "https://model.example/chat",
        "Bearer made-up",
    )
    payload = json.loads(request.data)
    assert (payload["model"], payload["messages"]) == (
        "small",
        [{"role": "user", "content": "e então?"}],
    )


def test_retries_after_connection_error(spark):
    calls = []

    def fail_twice(prompt: str) -> str:
        calls.append(prompt)
        if calls.count(prompt) < 3:
            raise ConnectionResetError
        return prompt.upper()

    prompts_df = make_df(spark, [(1, "a"), (2, "b")], "id int, prompt string")
    assert collect_tuples(
        ask(prompts_df, fail_twice, CallLimits(first_pause_seconds=0))
    ) == [(1, "A", None), (2, "B", None)]


def test_model_answers_remaining_prompts_after_outage(spark):
    calls = []

    def recovering_model(prompt: str) -> str:
        calls.append(prompt)
        if len(calls) <= 25:
            raise ConnectionRefusedError
        return "fine"

    prompts_df = spark.range(100).selectExpr("string(id) AS prompt")
    replies_df = ask(
        prompts_df,
        recovering_model,
        CallLimits(connections=1, attempts=2, first_pause_seconds=0),
    )
    assert collect_column(replies_df, "reply") == [None] * 15 + ["fine"] * 85


def test_model_receives_all_facts_and_fallback_describes_named_machine(
    spark, boilers, monkeypatch
):
    monkeypatch.setattr(answers, "REPLIES_PER_MERGE", 2)
    questions_df = make_questions(
        spark,
        "quais máquinas?",
        "Como está a Caldeira 7?",
        "teve alguma falha na semana?",
        "está quente?",
    )
    evidence = facts.gather_evidence(questions_df, boilers)
    assert collect_column(
        prompts.build_prompt_parts(questions_df, evidence).filter("part = 1"),
        "parts",
        "question_id",
    ) == [3, 1, 1, 3]

    def echo_or_raise(prompt: str) -> str:
        if "Caldeira 7?" in prompt or "pico de 3.0" in prompt:
            raise ValueError("refused")
        return prompt

    answer_rows = (
        answers.generate_answers(questions_df, evidence, echo_or_raise)
        .orderBy("question_id")
        .collect()
    )
    assert [row.source for row in answer_rows] == ["model", "rules", "model", "rules"]
    fleet_answer, machine_answer, failure_answer, temperature_answer = (
        row.answer for row in answer_rows
    )
    assert all(
        fleet_answer.count(f"Caldeira {n}, com 1 sensores") == 1 for n in range(1, 251)
    )
    assert machine_answer == "Caldeira 7 (local 7), temperature: 7.0"
    assert "1 leituras em falha crítica no total" in failure_answer
    assert (
        "250 máquinas medidas, 20 em alerta" in temperature_answer
        and "Caldeira 250: pico" in temperature_answer
    )


def test_prompt_distinguishes_zero_failures_from_missing_data(questions, context):
    (prompt,) = collect_column(
        prompts.build_prompt_parts(questions.filter("question_id = 3"), context),
        "prompt",
    )
    assert (
        "não houve nenhuma, com 0 leituras" in prompt
        and "não há dados" not in prompt
        and TEXTS[3] in prompt
    )


def test_priority_questions_return_top_machine_and_full_ranking(spark, boilers):
    questions_df = make_questions(
        spark, "Qual a mais CRÍTICA?", "precisa de manutenção?", "bom dia"
    )
    priority_lists = priorities.build_priority_lists(questions_df, boilers)
    criticality, maintenance = (
        priorities.build_priority_answers(questions_df, priority_lists)
        .orderBy("question_id")
        .collect()
    )
    assert (criticality[1:5], maintenance[1:5]) == (
        ("criticality", 250, 1, 9),
        ("maintenance", 2, 1, 9),
    )
    assert (
        "250" in criticality.answer
        and "Caldeira 9" in criticality.answer
        and "Caldeira 9" in maintenance.answer
    )
    assert collect_column(
        priorities.get_machines_for_question(questions_df, priority_lists, 1),
        "location_id",
        "place",
    ) == [9, 4]


def test_prompt_includes_readings_for_named_machine(spark, awkward):
    questions_df = make_df(
        spark,
        [(1, at(), "e a Caldeira 10?"), (2, at(), "e a caldeira?")],
        "operator_questions",
    )
    specific_prompt, generic_prompt = collect_column(
        answer(questions_df, awkward, model=str), "answer", "question_id"
    )
    assert (
        "Caldeira 10 (local 4), alarm: " in specific_prompt
        and "Caldeira 10" not in generic_prompt
    )


def test_rerun_retries_only_questions_without_model_answers(
    spark, questions, warehouse
):
    plant = make_single_machine_plant(spark, [(at(), "temperature", 260, "normal")])
    limits = CallLimits(connections=1, questions_per_save=3)
    answer_open_questions(
        questions,
        plant,
        warehouse,
        lambda prompt: "" if "quais" in prompt else "first",
        limits,
    )
    rerun_df = answer_open_questions(
        questions, plant, warehouse, lambda prompt: "second"
    )
    assert collect_column(rerun_df, "question_id") == [1, 2]
    assert collect_column(warehouse.answers.read(), "answer", "question_id") == [
        "first",
        "second",
        "second",
        "first",
        "first",
    ]
