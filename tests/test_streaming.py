import math
import random

import pyarrow.parquet as pq
import pytest
from millwright.plans.catalog import sql_statement
from millwright.sources.table import Table
from millwright.streaming import downtime
from millwright.streaming.sink import write_micro_batch
from tests.building import at, make_df
from tests.comparing import count_scanned_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_late_stop_event_rescans_only_affected_machine(spark, warehouse):
    events_df = spark.range(160_000).selectExpr(
        "id % 40 AS location_id",
        f"TIMESTAMP_NTZ '{at()}' + id * INTERVAL 2 SECONDS AS time",
        "0 AS priority",
    )
    warehouse.live_moments.append(events_df)
    restarts_df = make_df(
        spark,
        [(3, at()), (30, at(days=3))],
        "location_id bigint, restart timestamp_ntz",
    )
    expected_count = (
        events_df.join(restarts_df, "location_id").filter("time >= restart").count()
    )
    result_df = downtime.read_moments_since_restart(restarts_df, warehouse)
    assert (
        result_df.count() == expected_count
        and count_scanned_rows(result_df) < 3 * expected_count
    )


def test_lost_checkpoint_raises_instead_of_skipping_data(spark, warehouse):
    batch_df = make_df(spark, [(1, at(), 0)], warehouse.live_moments.columns)
    write_step = warehouse.live_moments, lambda df: df
    write_micro_batch(batch_df, 5, write_step)
    with pytest.raises(RuntimeError, match="checkpoint"):
        write_micro_batch(batch_df, 0, write_step)
