"""Compare alignment with a pure-Python reference for machines whose sensors span multiple blocks."""

import random
from collections import Counter
from statistics import fmean

import pytest

from millwright.analytics.alignment import SENSORS_PER_BLOCK
from millwright.analytics.dataset import build_dataset_rows
from millwright.session import session_settings
from millwright.sources.warehouse import DATASET_SCHEMA
from tests.building import arrow_table, at, make_single_machine_plant
from tests.comparing import assert_same_rows

TAGS = [f"sensor {index:03d}" for index in range(4 * SENSORS_PER_BLOCK + 1)]
STATES = {
    "normal": "normal",
    "critical_failure": "failure",
    "warning_detected": "degrading",
    None: "unknown",
}


@pytest.fixture(params=["10MB", "-1"], autouse=True)
def with_and_without_broadcasts(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


@pytest.fixture
def windows() -> dict:
    """Return readings by window, sparse enough to leave leading, middle and trailing sensor blocks empty."""
    rng = random.Random(8)
    return {
        at(minutes=10 * step): [
            (
                at(minutes=10 * step + rng.randrange(10)),
                tag,
                rng.choice([None, 1.0, 2.5]),
                rng.choice(list(STATES)),
            )
            for tag in 2 * (rng.sample(TAGS, rng.randint(1, 4)) if step else TAGS)
        ]
        for step in range(60)
    }


@pytest.fixture
def plant(spark, windows):
    return make_single_machine_plant(
        spark, [reading for readings in windows.values() for reading in readings]
    )


def test_every_sensor_has_a_row_with_machine_level_labels(plant, windows):
    expected = []
    for start, readings in windows.items():
        state_counts = Counter(STATES[info] for *_, info in readings)
        labels = (
            int("failure" in state_counts),
            int("degrading" in state_counts),
            max(sorted(state_counts), key=state_counts.get),
        )
        valid_readings = [
            (tag, value) for _, tag, value, _ in readings if value is not None
        ]
        for tag in TAGS if valid_readings else []:
            mean = fmean(
                [value for reading_tag, value in valid_readings if reading_tag == tag]
                or [0]
            )
            expected.append((start, 1, "Prensa 1", tag, mean, *labels))
    assert_same_rows(build_dataset_rows(plant), arrow_table(expected, DATASET_SCHEMA))
