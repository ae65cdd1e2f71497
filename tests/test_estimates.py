"""Compare approximate query results with exact values."""

import numpy as np
import pytest

from millwright.functions.sensors import ANALOG_LABELS
from millwright.functions.states import INFO_TO_STATE
from millwright.plans.catalog import sql_statement
from millwright.plans.condition import approx_state_quantiles
from millwright.plans.quality import approx_daily_coverage
from tests.comparing import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_daily_coverage_is_within_five_percent(spark, data_dir):
    exact = {
        row["day"]: row
        for row in run_sql(sql_statement("exact_daily_coverage"), data_dir).to_pylist()
    }
    estimated = approx_daily_coverage(spark, data_dir).collect()
    assert sorted(row.day for row in estimated) == sorted(exact)
    for row in estimated:
        assert row.reading_count == exact[row.day]["reading_count"]
        for column in ("tag_count", "location_count", "tag_minutes", "week_tag_count"):
            assert row[column] == pytest.approx(exact[row.day][column], rel=0.05, abs=2)


def test_state_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    rows = run_sql(
        "FROM readings JOIN sensor_tags ON tag = tag_name WHERE isfinite(value)",
        data_dir,
    ).to_pandas()
    rows["state"] = rows["info"].map(INFO_TO_STATE).fillna("unknown")
    groups = dict(
        iter(
            rows[rows["label"].isin(ANALOG_LABELS)].groupby(["label", "state"])["value"]
        )
    )
    estimated = approx_state_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated) == sorted(groups)
    for row in estimated:
        values = groups[row[:2]].to_numpy()
        assert (row.reading_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.005
            assert np.mean(values <= estimate) >= quantile - 0.005
