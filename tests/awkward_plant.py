"""A small plant dataset of edge cases. All names, questions and malformed files are synthetic.

Most readings fall around 8 March 2026, when daylight saving time skips 02:00 to 03:00 in much of North America.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import arrow_table

NAN, INF = float("nan"), float("inf")
END = datetime(2026, 3, 9, 7, 3, 20, 5)

LOCATIONS = [
    (1, "000", "Unidade", None, False),
    (2, "010", "Setor", 1, False),
    (3, "011", "Caldeira 1", 2, True),
    (4, "012", "Caldeira 10", 2, True),
    (5, "013", 'Compressor "Sul", ala\nB', 4, True),
    (6, None, None, 99, True),
    (7, "015", "Caldeira 1", None, True),
    (8, "016", "Desodorizador Ímã (2)", 1, True),
    (9, "017", "Filtro de Branqueamento", 2, None),
    (10, "018", "", 10, True),
    (11, "020", "Anel A", 12, False),
    (12, "021", "Anel B", 13, False),
    (13, "022", "Anel C", 11, False),
    (-14, "023", "Z", 13, True),
]
LABELS = (
    *(
        "temperature",
        "pressure",
        "vacuum",
        "flow",
        "vibration",
        "current",
        "level",
        "production",
        "rejects",
    ),
    *(
        "runtime",
        "trip_counter",
        "status",
        "alarm",
        "maintenance",
        "setup_change",
        "current_sku",
    ),
)
TAGS = [
    *(
        (f"M{location_id}.{label}", location_id, None, label, "u", label == "flow")
        for location_id in (3, 4, 9)
        for label in LABELS
    ),
    *(
        (f"M{location_id}.{label}", location_id, None, label, None, None)
        for location_id in (6, -14)
        for label in LABELS[3:8]
    ),
    ("m3.temperature", 3, None, "temperature", "°C", True),
    ("M3 second production", 3, None, "production", None, False),
    ("M3 line code", 3, None, "running_sku", None, False),
    ('Pressure, "main"\nline `1`', 5, None, "pressure", "bar", True),
    (" nível ", 5, None, "level ", None, None),
    ("timestamp", 5, None, "Temp_Alarm", None, None),
    ("𝄞 TEMP", 5, None, "", None, None),
    ("ｚ wide", 5, None, None, None, None),
    ("", 5, None, "vibration", None, None),
    ("area vibration", 2, None, "vibration", None, None),
    ("only_counter", 7, None, "failure_counter", None, None),
    ("homeless_temp", None, None, "temperature", None, None),
    ("lost production", 77, None, "production", None, None),
    ("silent_temp", 4, None, "temperature", None, True),
    ("dead_current", 4, None, "current", None, True),
    ("stuck_pressure", 4, None, "pressure", None, True),
]
KNOWN_INFO = (
    "normal",
    "warning_detected",
    "anomaly_detected",
    "critical_failure",
    "scheduled_maintenance",
)
ODD_INFO = (None, "", "NORMAL", "normal ", "calibração")
SKUS = [
    (
        1,
        1,
        "Old",
        None,
        None,
        60,
        30,
        50,
        Decimal("1.00"),
        Decimal("2.50"),
        Decimal("1.50"),
        True,
    ),
    (
        2,
        1,
        "Relaunch",
        None,
        None,
        62,
        30,
        40,
        Decimal("1.10"),
        Decimal("2.50"),
        Decimal("1.50"),
        False,
    ),
    (
        3,
        2,
        None,
        None,
        None,
        None,
        None,
        0,
        None,
        Decimal("3.00"),
        Decimal("1.00"),
        None,
    ),
    (
        4,
        None,
        "No code",
        None,
        None,
        55,
        20,
        10,
        Decimal("5.00"),
        Decimal("4.00"),
        Decimal("-1.00"),
        True,
    ),
]
QUESTIONS = [
    *(
        None,
        "",
        "  SAIR\t",
        " help\n",
        "help me",
        "bom dia",
        "qual a TEMPERATURA?",
        "tempo e calor",
    ),
    *(
        "teve alguma falha?",
        "teve alguma falha na semana?",
        "falha essa semana",
        "falha  esta semana",
        "FALHAS",
    ),
    *(
        "quais MÁQUINAS?",
        "máquina",
        "equipamento quente com falha",
        "caldeira 10",
        "Caldeira 1? caldeira 1",
    ),
    *(
        "caldeira 100 ou caldeira 1",
        "caldeira  1",
        "DESODORIZADOR ÍMÃ (2)!",
        'o compressor "sul", ala\nb',
        "z9",
        "z",
    ),
    *("branqueamento'; DROP TABLE readings; --", "100% %s {0}"),
    *(
        "🔧" * padding + "Caldeira 10" + "." * 300
        for padding in (244, 245, 246, 250, 255, 256, 3000)
    ),
]


def write(output_dir: Path, empty: bool = False, seed: int = 7) -> None:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    timestamps = [reading[0] for reading in readings] + [datetime(2020, 1, 1)]
    tables = {
        "readings": readings,
        "inbound_readings": _generate_inbound_readings(rng, readings),
        "sensor_tags": TAGS,
        "locations": LOCATIONS,
        "skus": SKUS,
        "metadata_files": _generate_metadata_files(),
        "operator_questions": [
            (question_id, rng.choice(timestamps), text)
            for question_id, text in enumerate(QUESTIONS * 2)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table([] if empty else rows, name), output_dir / f"{name}.parquet"
        )


def _generate_readings(rng: random.Random) -> list[tuple]:
    boundaries = [
        END - timedelta(days, microseconds=offset)
        for days in (0, 7, 14, 30, 90, 97)
        for offset in (0, 1)
    ]
    boundaries += [
        datetime(2026, 3, 8),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 3, 30),
    ]
    rows = []
    for location_id in dict.fromkeys(tag[1] for tag in TAGS):
        bursts = [END - timedelta(minutes=rng.randrange(15, 3000)) for _ in range(30)]
        poll_times = {
            burst + timedelta(seconds=rng.choice([0, 0.5, 60, 120, 600]))
            for burst in bursts
            for _ in range(3)
        }
        sensors = [
            (tag[0], tag[3])
            for tag in TAGS
            if tag[1] == location_id and tag[0] != "silent_temp"
        ]
        info, values = "normal", {}
        for timestamp in sorted(poll_times | set(boundaries)):
            info = rng.choice(KNOWN_INFO) if rng.random() < 0.3 else info
            for tag, label in [*sensors, ("unregistered_temp", None)]:
                values[tag] = _next_value(rng, tag, label, values.get(tag) or 0.0)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                    value = (
                        rng.choice([None, NAN, INF, -INF])
                        if rng.random() < 0.08
                        else values[tag]
                    )
                    reported_info = (
                        rng.choice(KNOWN_INFO + ODD_INFO * 3)
                        if rng.random() < 0.1
                        else info
                    )
                    delay = (
                        timedelta(days=rng.choice([1, 40, 80]))
                        if rng.random() < 0.1
                        else timedelta(minutes=5)
                    )
                    rows.append(
                        (timestamp, tag, value, reported_info, timestamp + delay)
                    )
    rng.shuffle(rows)
    return rows


def _next_value(
    rng: random.Random, tag: str, label: str | None, previous: float
) -> float | None:
    if tag in ("dead_current", "stuck_pressure"):
        return None if tag == "dead_current" else 0.1
    if label in ("production", "rejects", "runtime", "trip_counter", "failure_counter"):
        return rng.randrange(40) + (previous if rng.random() < 0.9 else 0.0)
    if label in ("status", "alarm", "maintenance", "setup_change", "Temp_Alarm"):
        return previous if rng.random() < 0.7 else 1.0 - previous
    if label in ("current_sku", "running_sku"):
        return (
            previous
            if rng.random() < 0.8
            else rng.choice([1.0, 1.0, 2.0, 3.0, 2.5, -1.0, 3e9])
        )
    return rng.choice(
        [
            0.0,
            4.1,
            65.0,
            65.5,
            230.0,
            250.0,
            *(round(rng.uniform(-1, upper), 2) for upper in (9, 99, 270)),
        ]
    )


def _generate_inbound_readings(
    rng: random.Random, readings: list[tuple]
) -> list[tuple]:
    edge_case_times = [
        None,
        "",
        "2026-02-30 10:00:00",
        "2026-03-09 24:00:00",
        "2026-03-09T08:00:00",
        "0000-01-01 00:00:00",
    ]
    edge_case_times += [
        "2026-03-09 08:00:00\n",
        "2026-03-09 08:00:00.1234567",
        "2026-03-08 02:31:07.5",
        "2026-3-9 08:00:00",
    ]
    edge_case_times += ["0026-03-09 08:00:00", "1969-12-31 23:59:59.5"]
    edge_case_values = [
        None,
        "",
        " 1",
        "1,5",
        "1e3",
        "NaN",
        "SKU_",
        "sku_1",
        "-SKU_1",
        "+1",
        ".5",
        "5.",
        "1\n",
        "٣",
    ]
    rows = []
    for _ in range(600):
        timestamp, tag = rng.choice(readings)[:2]
        timestamp = rng.choice(
            [
                timestamp,
                timestamp + timedelta(minutes=3),
                END + timedelta(seconds=rng.randrange(1500)),
            ]
        )
        row = (
            rng.randrange(3),
            rng.choice(edge_case_times) if rng.random() < 0.1 else str(timestamp),
            rng.choice([None, "m3.FLOW"]) if rng.random() < 0.05 else tag,
            (
                rng.choice(edge_case_values)
                if rng.random() < 0.15
                else rng.choice(["SKU_007", "-3.25", "12", "007.50"])
            ),
            rng.choice(KNOWN_INFO + ODD_INFO),
        )
        rows += [row] * rng.choice([1, 1, 2]) + [
            (*row[:4], rng.choice(ODD_INFO))
        ] * rng.choice([0, 0, 1])
    return rows


def _generate_metadata_files() -> list[tuple]:
    base_files = {
        "location.json": [
            {
                "location_id": 1,
                "equipment_code": "01",
                "location_name": " Prensa ç",
                "is_machine": 1,
            },
            {
                "location_id": 1,
                "location_name": "Second",
                "is_machine": False,
                "extra": {"location_id": [2]},
            },
            {"location_id": "2", "location_name": "Text id", "is_machine": True},
            {"location_id": 3, "location_name": 5, "is_machine": "true"},
            {"location_id": None, "location_name": "No id"},
        ],
        "sku.json": [
            {"id": 1, "sku_code": 7, "is_active": None, "selling_price": 2.5},
            {"id": "1"},
            {},
        ],
        "tag.json": [
            {
                "tag_name": "ç",
                "location_id": 1,
                "is_critical": 0.5,
                "label": "flow",
                "unit": "m³/h",
            },
            {"tag_name": "ç", "location_id": 2, "is_critical": 0, "label": 3},
            {"tag_name": "ç", "location_id": 3, "is_critical": -2},
            {"tag_name": "Ç", "location_id": 1.5, "is_critical": "yes", "unit": ["x"]},
            {"tag_name": None, "location_id": None, "is_critical": False},
            {"tag_name": 12, "location_id": True},
        ],
    }
    sku_json = json.dumps(base_files["sku.json"])
    malformed = [
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        sku_json[:-9],
        sku_json + "]",
        sku_json + sku_json,
        sku_json + ',"x":1',
    ]
    malformed += [
        sku_json + "}",
        sku_json.replace('"', "'"),
        sku_json.replace("2.5", "NaN"),
        sku_json[:-1] + ",]",
    ]
    overrides = [
        {},
        {"notes.txt": "not json"},
        *({"sku.json": body} for body in malformed),
    ]
    overrides += [
        {"tag.json": "[]"},
        {"location.json": '[{"Location_ID": 1, "is_machine": null}]', "tag.json": "[]"},
    ]
    overrides += [
        {"location.json": "[]", "tag.json": "["},
        {"tag.json": ...},
        {"sku.json": ..., "location.json": ""},
    ]
    overrides += [{**dict.fromkeys(base_files, ...), "Tag.json": "[]"}]

    rows = []
    for site, start in (("north", 0), ("south", 1), ("never valid", 2)):
        for i, override in enumerate(overrides[start:]):
            bodies = {
                name: json.dumps(body, ensure_ascii=i % 2, indent=i or None)
                for name, body in base_files.items()
            }
            for name, body in (bodies | override).items():
                if body is not ...:
                    rows.append(
                        (len(rows), site, datetime(2026, 3, 8, 2, i), name, body)
                    )
    return rows
