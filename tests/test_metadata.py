"""Tests for loading master data. All deliveries, including malformed ones, are synthetic."""

import json
from decimal import Decimal

from millwright.jobs.metadata import load_metadata, read_json_folders
from tests.building import at, make_df, crash_before_commit, collect_tuples


def make_file_bodies(tag_name: str) -> dict[str, str]:
    tag = {"tag_name": tag_name, "location_id": 1, "is_critical": None}
    return {
        "location.json": json.dumps(
            [{"location_id": 1, "equipment_code": "007", "is_machine": 1}]
        ),
        "sku.json": json.dumps(
            [{"id": 1, "sku_code": 2, "is_active": 0, "selling_price": 4.2}]
        ),
        "tag.json": json.dumps([tag, tag | {"label": "repeated"}]),
    }


def make_deliveries(spark, *deliveries: tuple[str, int, dict]):
    files = [
        (site, at(days=day), *file)
        for site, day, file_bodies in deliveries
        for file in file_bodies.items()
    ]
    return make_df(
        spark,
        [(file_id, *file) for file_id, file in enumerate(files)],
        "metadata_files",
    )


def stored_tags(warehouse):
    return collect_tuples(
        warehouse.sensor_tags.read().select("site", "tag_name").distinct()
    )


def test_loads_latest_valid_delivery_per_site_with_correct_types(spark, warehouse):
    invalid_files = make_file_bodies("newest") | {"sku.json": "[]"}
    load_metadata(
        make_deliveries(
            spark,
            ("a", 0, make_file_bodies("old")),
            ("a", 1, make_file_bodies("new")),
            ("a", 2, invalid_files),
        ),
        warehouse,
    )
    assert stored_tags(warehouse) == [("a", "new")]
    assert collect_tuples(
        warehouse.locations.read(), "equipment_code", "is_machine"
    ) == [("007", True)]
    assert collect_tuples(warehouse.skus.read(), "is_active", "selling_price") == [
        (False, Decimal("4.20"))
    ]


def test_ignores_invalid_stale_and_duplicate_deliveries(spark, warehouse):
    initial_df = make_deliveries(
        spark, ("a", 1, make_file_bodies("a1")), ("b", 1, make_file_bodies("b1"))
    )
    load_metadata(initial_df, warehouse)
    load_metadata(initial_df, warehouse)
    load_metadata(
        make_deliveries(
            spark,
            ("a", 2, make_file_bodies("a2") | {"sku.json": "["}),
            ("b", 0, make_file_bodies("b0")),
        ),
        warehouse,
    )
    assert (
        warehouse.sensor_tags.manifest().version
        == warehouse.locations.manifest().version
        == 1
    )
    load_metadata(make_deliveries(spark, ("b", 2, make_file_bodies("b2"))), warehouse)
    assert stored_tags(warehouse) == [("a", "a1"), ("b", "b2")]


def test_rerun_completes_partially_committed_load(spark, warehouse):
    files = make_deliveries(spark, ("a", 0, make_file_bodies("flow")))
    with crash_before_commit(warehouse.sensor_tags):
        load_metadata(files, warehouse)
    load_metadata(files, warehouse)
    assert (
        stored_tags(warehouse) == [("a", "flow")]
        and warehouse.locations.read().count() == 1
    )


def test_duplicate_tags_loaded_from_disk_do_not_fan_out_readings(
    spark, warehouse, tmp_path
):
    (tmp_path / "json" / "north").mkdir(parents=True)
    for name, body in make_file_bodies("vazão").items():
        (tmp_path / "json" / "north" / name).write_text(body)
    load_status_df = load_metadata(
        read_json_folders(spark, str(tmp_path / "json")), warehouse
    )
    assert collect_tuples(load_status_df, "site", "status", "tag_rows") == [
        ("north", "loaded", 2)
    ]
    warehouse.readings.append(
        make_df(spark, [(at(), "vazão", 1.0, "normal", at())], "readings")
    )
    assert collect_tuples(warehouse.plant().last_days(1).located, "tag", "label") == [
        ("vazão", None)
    ]
