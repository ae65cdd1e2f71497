"""Test the time-bucketed series operators against plain Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millwright.operators.timeline import as_of, forward_fill, find_runs, with_previous
from tests.building import arrow_table, at, make_df
from tests.comparing import assert_same_rows

SAMPLES_SCHEMA = "key int, time timestamp_ntz, value int"

pytestmark = pytest.mark.parametrize(
    "slice_length", ["1 minute", "17 minutes", "30 days"]
)


def random_series(seed: int, values: list) -> dict[int, list[tuple]]:
    """Generate dense, sparse and single-sample series whose values are redrawn always, sometimes or never."""
    rng, series = random.Random(seed), {}
    for key, (size, redraw_prob) in enumerate(
        [(300, 1.0), (300, 0.1), (200, 0.0), (12, 0.5), (2, 1.0), (1, 0.0)]
    ):
        value, series[key] = rng.choice(values), []
        for tick in sorted(rng.sample(range(900), size)):
            value = rng.choice(values) if rng.random() < redraw_prob else value
            series[key].append((at(seconds=10 * tick), value))
    return series


def flatten_series(series: dict[int, list[tuple]]) -> list[tuple]:
    return [(key, *sample) for key, samples in series.items() for sample in samples]


def test_with_previous(spark, slice_length):
    series = random_series(1, [1, 2, None])
    expected = [
        (key, *sample, *prev_sample)
        for key, samples in series.items()
        for sample, prev_sample in zip(samples, [(None, None), *samples])
    ]
    result_df = with_previous(
        make_df(spark, flatten_series(series), SAMPLES_SCHEMA),
        "key",
        ["time", "value"],
        slice_length,
    )
    assert_same_rows(
        result_df.select(
            "key",
            "time",
            "value",
            col("previous.time").alias("t"),
            col("previous.value").alias("v"),
        ),
        arrow_table(expected, f"{SAMPLES_SCHEMA}, t timestamp_ntz, v int"),
    )


def test_find_runs(spark, slice_length):
    series, expected = random_series(2, [1, 2, 3]), []
    for key, samples in series.items():
        runs = [
            (value, [time for time, _ in group])
            for value, group in groupby(samples, lambda sample: sample[1])
        ]
        padded = [(None, [None]), *runs, (None, [None])]
        for (prev_value, _), (value, times), (_, next_times) in zip(
            padded, runs, padded[2:]
        ):
            expected.append(
                (
                    key,
                    times[0],
                    times[-1],
                    next_times[0],
                    value,
                    prev_value,
                    len(times),
                    value * len(times),
                )
            )
    expected_table = arrow_table(
        expected,
        "key int, start_time timestamp_ntz, last_time timestamp_ntz, next_start timestamp_ntz, value int, "
        "previous_value int, samples bigint, total bigint",
    )
    samples = make_df(spark, flatten_series(series), SAMPLES_SCHEMA).withColumn(
        "total", col("value")
    )
    assert_same_rows(
        find_runs(samples, "key", "value", {"total": F.sum}, slice_length).select(
            expected_table.column_names
        ),
        expected_table,
    )


def test_forward_fill(spark, slice_length):
    series = random_series(3, [None, None, None, 1, 2])
    expected = []
    for key, samples in series.items():
        last_non_null = None
        for time, value in samples:
            last_non_null = last_non_null if value is None else value
            expected.append((key, time, last_non_null))
    result_df = forward_fill(
        make_df(spark, flatten_series(series), SAMPLES_SCHEMA),
        "key",
        ["value"],
        slice_length=slice_length,
    )
    assert_same_rows(result_df, arrow_table(expected, SAMPLES_SCHEMA))


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of(spark, slice_length, inclusive):
    history = random_series(4, list(range(50)))
    events = [
        (key, at(seconds=10 * tick))
        for key in range(7)
        for tick in [*range(-5, 1000, 7), 2, 2]
    ]
    expected = []
    for key, time in events:
        prior_values = [
            value
            for ts, value in history.get(key, [])
            if ts < time or (inclusive and ts == time)
        ]
        expected.append((key, time, prior_values[-1] if prior_values else None))
    events_df = make_df(spark, events, "key int, time timestamp_ntz")
    result_df = as_of(
        events_df,
        make_df(spark, flatten_series(history), SAMPLES_SCHEMA),
        "key",
        inclusive,
        slice_length,
    )
    assert_same_rows(result_df, arrow_table(expected, SAMPLES_SCHEMA))
