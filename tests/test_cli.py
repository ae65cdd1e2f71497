"""End-to-end CLI tests. The questions and the SQL injection payload are synthetic."""

import shutil
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from millwright.cli import main
from millwright.cli.options import REPORTS
from millwright.plans.assistant import question_intents
from millwright.plans.catalog import named_queries
from tests.building import collect_column
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    def run(*arguments: str) -> str:
        main(arguments)
        return capsys.readouterr().out

    return run


def test_queries_can_be_listed_and_run(spark, run, small_dir, tmp_path):
    assert len(run("list-queries").splitlines()) == len(named_queries())
    assert "One row per gap" in run("describe", "minute_gaps")
    assert "critical_failures" in run("query", "failure_summary", "--source", small_dir)
    run(
        "query",
        "sku_margin_check",
        "--source",
        small_dir,
        "--output",
        str(tmp_path / "result"),
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 40


def test_sql_parameters_prevent_injection(run, awkward_dir):
    statement = (
        "SELECT concat('found ', count(*)) FROM locations WHERE location_name = :name"
    )
    assert "found 2" in run(
        "sql", statement, "--source", awkward_dir, "--param", "name", "Caldeira 1"
    )
    assert "found 0" in run(
        "sql", statement, "--source", awkward_dir, "--param", "name", "x' OR '1'='1"
    )


def test_ask_and_status_commands(run, awkward_dir):
    assert "Caldeira 1, flow:" in run(
        "ask", "como está a caldeira?", "--source", awkward_dir
    )
    assert "A mais crítica é" in run(
        "ask", "o que é mais urgente?", "--source", awkward_dir
    )
    assert "only_counter" in run("status", "--source", awkward_dir, "--machine-id", "7")


def test_prompt_and_priorities_commands_accept_stored_question_id(
    spark, run, awkward_dir
):
    question_id = (
        question_intents(spark, awkward_dir)
        .filter("intent = 'temperature'")
        .first()
        .question_id
    )
    assert "pico de" in run("prompt", str(question_id), "--source", awkward_dir)
    assert "has_failed" in run("priorities", str(question_id), "--source", awkward_dir)


@pytest.mark.parametrize("report", ["failures", "availability"])
def test_report_filters_by_machine_and_time_range(
    spark, run, awkward, awkward_dir, tmp_path, report
):
    filter_args = "--machine-id", "4", "--end", "2026-03-08 12:00", "--last-days", "1"
    run(
        "report",
        report,
        "--source",
        awkward_dir,
        *filter_args,
        "--output",
        str(tmp_path / "result"),
    )
    filtered_plant = awkward.machine(4).between(
        datetime(2026, 3, 7, 12), datetime(2026, 3, 8, 12)
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), REPORTS[report](filtered_plant)
    )


def test_missing_source_or_unknown_table_exits_with_helpful_error(run, warehouse):
    with pytest.raises(SystemExit, match="--source or --target"):
        run("status")
    with pytest.raises(SystemExit, match="choose from .*dataset"):
        run("show", "datset", "--target", warehouse.root)


def test_pipeline_runs_from_ingestion_to_scoring(run, small_dir, warehouse, tmp_path):
    source = ("--source", small_dir)
    target = ("--target", warehouse.root)
    assert "loaded" in run("load-metadata", *source, *target)
    run("import-log", *source, *target)
    assert "row_count" in run(
        "append-readings", *source, *target, "--start", "2026-04-09", "--dry-run"
    )
    assert warehouse.readings.manifest().version == 1
    assert "examples" in run(
        "build-dataset",
        *target,
        "--mode",
        "full",
        "--days",
        "80",
        "--end",
        "2026-04-01",
    )
    run("refresh", *source, *target)
    run("repair-dataset", *target)
    assert "critical_failures" in run("report", "failures", *target)
    assert "pre_failure" in run(
        "sql", "SELECT DISTINCT machine_state FROM dataset", *target
    )
    assert run("export-wide", *target).strip() == warehouse.wide_export.folder()
    assert "kept_features" in run("build-features", *target, "--matrix")

    machine_id = (
        warehouse.dataset.read()
        .groupBy("location_id")
        .count()
        .orderBy("count")
        .tail(1)[0]
        .location_id
    )
    assert "recall_grade" in run(
        "train", *target, "--machine-id", str(machine_id), "--no-validation"
    )
    command = [
        sys.executable,
        "-m",
        "millwright",
        "importances",
        *target,
        "--machine-id",
        str(machine_id),
    ]
    assert "importance" in subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True, timeout=300
    )
    run("score", *target)
    assert set(collect_column(warehouse.scores.read(), "location_id")) == {machine_id}

    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_dir}/readings.parquet", tmp_path / "inbox")
    run("stream", "alerts", "--inbox", str(tmp_path / "inbox"), *target)
    assert (
        "alert" in run("show", "live_alerts", *target)
        and not warehouse.live_alerts.read().isEmpty()
    )
    assert run("compact", "dataset", *target).split() == warehouse.dataset.folders()
