from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from millwright.sources.files import SharedPath
from millwright.sources.scratch import materialize, scratch_folder, scratch_scope
from millwright.sources.table import ChangeLog, Table, distinct_days
from millwright.sources.versions import Artifact
from tests.building import at, make_df, crash_before_commit, collect_tuples

TABLE_SCHEMA = "time timestamp_ntz, machine int, text string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), ("time", "machine"), "time", TABLE_SCHEMA
    )


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, [(at(days=day), *rest) for day, *rest in records], TABLE_SCHEMA
    )


def concat_texts(df):
    return "".join(text for (text,) in collect_tuples(df, "text"))


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, table):
    assert not table.exists() and table.read().isEmpty() and table.newest() is None
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


@pytest.mark.parametrize("kind, in_files", [(Table, "cdegh"), (ChangeLog, "abcdefgh")])
def test_upsert_replaces_all_rows_for_key_with_latest_write(
    spark, tmp_path, rows, kind, in_files
):
    table = kind(spark, str(tmp_path), ("time", "machine"), "time", TABLE_SCHEMA)
    table.replace(rows((0, 1, "a"), (0, 1, "b"), (0, 2, "c"), (1, 1, "d")))
    table.upsert(rows((0, 1, "e"), (2, 1, "f")))
    assert concat_texts(table.read()) == "cdef"
    table.upsert(rows((2, 1, "g"), (2, 1, "h")))
    table.upsert(rows())
    assert concat_texts(table.read()) == "cdegh"
    assert concat_texts(table.read(since=at(days=1).date())) == "dgh"
    assert concat_texts(spark.read.parquet(*table.folders())) == in_files
    assert table.newest() == at(days=2)


def test_partition_overwrite_and_compaction_preserve_other_partitions(table, rows):
    table.replace(rows((0, 1, "a"), (1, 1, "b"), (5, 1, "c")))
    table.upsert(rows((0, 1, "d"), (3, 1, "e")))
    table.replace_days(rows((3, 2, "f"), (5, 2, "g")))
    assert concat_texts(table.read()) == "bdfg"
    assert table.newest() == at(days=5)
    table.compact(since=at(days=1).date())
    assert concat_texts(table.read()) == "bdfg"
    table.compact()
    assert (
        concat_texts(table.read()) == "bdfg"
        and len({Path(folder).parent for folder in table.folders()}) == 1
    )
    table.replace(rows((2, 1, "h")))
    assert table.newest() == at(days=2)


@pytest.mark.parametrize("time_column", ["time", None])
def test_repeated_upserts_keep_folder_count_bounded(spark, tmp_path, rows, time_column):
    table = Table(spark, str(tmp_path), ("time", "machine"), time_column)
    table.replace(rows((0, 1, "a")), since_start=True)
    for step, text in enumerate("bcdefgh"):
        table.upsert(rows((1, step % 2, text)))
        assert concat_texts(table.last_written()) == text and len(table.folders()) <= 3
    assert (concat_texts(table.read()), table.notes()) == ("agh", {"since_start": True})


def test_reads_list_only_requested_partitions(table, rows):
    table.replace(rows((0, 1, "a"), (1, 1, "b"), (2, 1, "c")))
    table.upsert(rows((1, 1, "d"), (3, 1, "e")))
    assert concat_texts(table.last_written()) == "de"
    assert len(table.read(since=at(days=2).date()).inputFiles()) == 2
    single_day_df = table.read_days(distinct_days(rows((1, 7), (9, 7)), "time"))
    assert concat_texts(single_day_df) == "d" and len(single_day_df.inputFiles()) == 1


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    table, rows, write
):
    table.replace(rows((0, 1, "a")), step=1)
    with crash_before_commit(table):
        write(table, rows((1, 1, "b")), step=2)
    assert (concat_texts(table.read()), table.notes()) == ("a", {"step": 1})
    write(table, rows((1, 1, "b")), step=2)
    assert (concat_texts(table.read()), table.notes()) == (
        "b" if write is Table.replace else "ab",
        {"step": 2},
    )


def test_replace_preserves_old_files_and_reader_snapshots(table, rows):
    table.replace(rows((0, 1, "a")))
    snapshot_df = table.read()
    original_files = set(Path(table.path).rglob("*"))
    table.replace(rows((0, 1, "b")))
    assert concat_texts(snapshot_df) == "a" and original_files <= set(
        Path(table.path).rglob("*")
    )


def test_append_rejects_null_timestamp_and_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((0, 1, "a")))
    with pytest.raises(ValueError, match="without a time"):
        table.append(make_df(spark, [(at(), 2, "b"), (None, 3, "c")], TABLE_SCHEMA))
    assert concat_texts(table.read()) == "a"


def test_only_replace_can_change_schema(table, rows):
    table.replace(rows((0, 1, "a")))
    renamed_df = rows((1, 1, "b")).withColumnRenamed("text", "other")
    with pytest.raises(ValueError, match="other"):
        table.append(renamed_df)
    with pytest.raises(ValueError, match="machine"):
        table.upsert(
            rows((1, 1, "b")).selectExpr("time", "string(machine) AS machine", "text")
        )
    table.replace(renamed_df)
    assert collect_tuples(table.read(), "other") == [("b",)]


def test_manifest_resolves_to_latest_version(spark, tmp_path):
    artifact = Artifact(spark, str(tmp_path))
    for version in range(1, 19):
        artifact.publish(lambda folder: None)
        assert artifact.manifest().version == version


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, rows):
    edge_cases_df = rows(
        *(
            (0, n, text)
            for n, text in enumerate([None, "", " padded ", 'a,"b"\nc\\', "ç🔧", "#1"])
        )
    )
    table = Table(spark, str(tmp_path), time_column="time", file_format="csv")
    table.replace(edge_cases_df)
    assert collect_tuples(table.read(since=date(2026, 1, 1))) == collect_tuples(
        edge_cases_df
    )


def test_concurrent_publish_rejects_slower_writer(spark, tmp_path):
    artifact = Artifact(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        artifact.publish(
            lambda folder: artifact.publish(lambda other_folder: None, writer="faster"),
            writer="slower",
        )
    assert artifact.notes() == {"writer": "faster"}


def test_materialize_writes_under_checkpoint_dir(spark, tmp_path):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", str(tmp_path))
        .removeprefix("file:")
        .strip("/")
    )
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    before = scratch_folder(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        inside = scratch_folder(spark)
        raise InterruptedError
    after = scratch_folder(spark)
    assert [
        SharedPath(spark, folder).exists() for folder in (before, inside, after)
    ] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
