import os
import threading
import time
from datetime import timedelta

import pytest

from driftboard.operators import messages
from driftboard.sources import schemas
from driftboard.streaming import rehearsals
from driftboard.streaming.progress import read_progress
from tests.comparison import collect_records, collect_rows
from tests.feed import (
    DAY_S,
    HOUR_S,
    at,
    make_board_row,
    deliver,
    frame,
    make_log_records,
    make_raw_rows,
    write_dataset,
)


def send_messages(tmp_path, values, first_offset=0):
    deliver(
        tmp_path / "log", make_log_records(values, first_offset), schemas.LOG_RECORD
    )


@pytest.mark.parametrize("minutes", [5, 20])
def test_latency_is_sum_of_components_and_increases_with_trigger_interval(
    spark, tmp_path, minutes
):
    values = [*(make_board_row(HOUR_S * (i % 2)) for i in range(6)), None]
    records_df = frame(spark, make_log_records(values), schemas.LOG_RECORD)
    trigger_interval = timedelta(minutes=minutes)
    report_df = rehearsals.measure_event_to_warehouse_latency(
        records_df, str(tmp_path), land_every=trigger_interval
    )
    assert {row.n_rows for row in collect_records(report_df)} == {6}
    # Percentiles are not additive, but with two equal-sized batches the median equals the mean.
    p50, p95 = (
        dict(collect_rows(report_df.select("part", column)))
        for column in ("p50_s", "p95_s")
    )
    assert p50.pop("total") == pytest.approx(sum(p50.values()))
    load_batches = collect_records(read_progress(spark, f"{tmp_path}/checkpoints/raw"))
    assert p95["total"] == pytest.approx(
        60 * minutes + 60 + max(batch.batch_s for batch in load_batches)
    )
    assert p95["receipt_lag"] == 5 and p95["processing"] > 0
    # A message arrives just after a landing trigger, and its file lands just after a load trigger.
    assert 60 * minutes - 5 < p95["trigger_wait"] < 60 * minutes + 55


def test_latency_replay_lanes_run_concurrently_with_independent_batch_durations(
    spark, tmp_path, monkeypatch
):
    original_deliver = rehearsals._ReplayLane.deliver
    barrier = threading.Barrier(2, timeout=120)

    def deliver_after_barrier(*args):
        barrier.wait()
        original_deliver(*args)

    monkeypatch.setattr(rehearsals._ReplayLane, "deliver", deliver_after_barrier)
    monkeypatch.setattr(rehearsals, "_DELIVERIES_WORTH_A_LANE", 1)
    monkeypatch.setattr(rehearsals, "_lanes_at_once", lambda _: 2)
    records_df = frame(
        spark,
        make_log_records([make_board_row(0), *[make_board_row(600)] * 2]),
        schemas.LOG_RECORD,
    )
    original_conf = spark.conf.getAll
    report = collect_records(
        rehearsals.measure_event_to_warehouse_latency(records_df, str(tmp_path))
    )
    assert spark.conf.getAll == original_conf and spark.streams.active == []

    def sum_batch_seconds(lane_dir):
        checkpoint_dirs = (
            f"{lane_dir}/checkpoints/{name}" for name in ("arrivals/good", "raw")
        )
        return sum(
            batch.batch_s
            for batch in collect_records(read_progress(spark, *checkpoint_dirs))
        )

    lane_durations = [
        sum_batch_seconds(tmp_path),
        sum_batch_seconds(tmp_path / "lanes/1"),
    ]
    (actual,) = [
        (row.min_s, row.p50_s, row.max_s) for row in report if row.part == "processing"
    ]
    assert actual == pytest.approx(
        (min(lane_durations), lane_durations[1], max(lane_durations))
    )
    assert {row.n_rows for row in report} == {3}
