from datetime import timedelta

import pytest
from driftboard.sources import schemas
from driftboard.sources.message_log import FolderLog
from driftboard.streaming.alerts import AlertStream
from driftboard.streaming.dashboards import (
    CurrentStatusStream,
    FeedQualityStream,
    LineScoreStream,
)
from driftboard.streaming.dedupe import StatusDedupeStream
from driftboard.streaming.runner import Pace
from tests.comparison import collect_records, collect_rows
from tests.feed import (
    DAY_S,
    HOUR_S,
    at,
    make_board_row,
    deliver,
    make_log_records,
    status,
    make_trip,
)


class StreamHarness:
    """Manage a stream's test directories and simulate new input and restarts."""

    def __init__(self, root):
        self.root, self.n_sent = root, 0
        self.bronze = deliver(root / "bronze", [])
        self.log = FolderLog(deliver(root / "log", [], schemas.LOG_RECORD))
        self.outputs = f"{root}/table", f"{root}/checkpoint"

    def resume(self, stream, messages=(), rows=()):
        if messages:
            deliver(
                self.root / "log",
                make_log_records(messages, self.n_sent),
                schemas.LOG_RECORD,
            )
            self.n_sent += len(messages)
        if rows:
            deliver(self.root / "bronze", rows)
        return stream.run(Pace(max_records=1))

    def replay_last_batch(self, stream):
        """Restart as if the stream had crashed after writing a batch but before committing it."""
        commits_dir = self.root / "checkpoint/commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").partition(".")[0] == str(last_batch_id):
                path.unlink()
        assert self.resume(stream).query.recentProgress[0].batchId == last_batch_id


@pytest.fixture
def site(tmp_path):
    return StreamHarness(tmp_path)


def test_older_status_never_overwrites_newer_status(spark, site):
    stream = CurrentStatusStream(spark, site.log, *site.outputs)
    site.resume(stream, [status(60, 6, reason="Signal fault"), status(60, 10)])
    older = status(0, 1)
    null_severity = status(99, None)
    other_line = status(0, 9, line_id="teal")
    site.resume(stream, [status(60, 6), older, null_severity, other_line])
    site.replay_last_batch(stream)
    current_df = stream.read().select(
        "line_id", "status_severity", "reason", "msg_offset"
    )
    assert collect_rows(current_df) == [("amber", 6, None, 2), ("teal", 9, None, 5)]


def test_feed_quality_counts_each_record_once_including_late_data(spark, site):
    stream = FeedQualityStream(spark, site.log, *site.outputs)
    site.resume(stream, [make_board_row(0), None, make_board_row(DAY_S)])
    stale, at_threshold = (
        make_board_row(-lag, ingested_at=at(0)) for lag in (120.000001, 120)
    )
    site.resume(stream, [stale, at_threshold, make_board_row(0, vehicle_id="000")])
    site.replay_last_batch(stream)
    assert collect_rows(stream.read()) == [
        (at(0), 5, 1, 1, 3, 1),
        (at(DAY_S), 1, 0, 0, 1, 0),
    ]


def test_each_line_is_scored_over_its_latest_hour(spark, site):
    stream = LineScoreStream(spark, site.bronze, *site.outputs)
    trips = [
        *make_trip(0),
        *make_trip(1500, delay_s=60),
        *make_trip(HOUR_S, delay_s=200),
    ]
    site.resume(stream, rows=[*trips, *make_trip(0, line_id="teal")])
    site.resume(stream, rows=[make_board_row(2 * HOUR_S)])
    site.replay_last_batch(stream)
    assert collect_rows(stream.read()) == [
        ("amber", at(3600), 2, 2, 1, 0.5, 130.0),
        ("teal", at(0), 1, 1, 1, 1.0, 0.0),
    ]


def test_status_content_is_deduplicated_per_day_across_restarts(spark, site):
    stream = StatusDedupeStream(spark, site.log, *site.outputs)
    site.resume(stream, [status(0, 10), status(60, 10), status(120, 10, reason="")])
    run = site.resume(stream, [status(180, 10), status(3 * DAY_S, 10)])
    site.replay_last_batch(stream)
    assert collect_rows(stream.read().select("day", "reason")) == [
        (at(0).date(), ""),
        (at(0).date(), None),
        (at(3 * DAY_S).date(), None),
    ]
    assert run.last_batch.state_rows == 0


def test_status_deduplication_handles_out_of_order_days(spark, site):
    for day in (9, 6, 3, 0, 9):
        deliver(
            site.root / "log",
            make_log_records([status(day * DAY_S, 10)]),
            schemas.LOG_RECORD,
        )
    stream = StatusDedupeStream(spark, site.log, *site.outputs)
    assert site.resume(stream).last_batch.batch_id >= 4
    assert collect_rows(stream.read().select("event_ts")) == [
        (at(n * DAY_S),) for n in (0, 3, 6, 9)
    ]


LATE_TRAINS = [
    *make_trip(-1, 301, vehicle_id="before"),
    *make_trip(0, 301, vehicle_id="at the declaration"),
    *make_trip(1800, 301, vehicle_id="half an hour after"),
    *make_trip(1801, 301, vehicle_id="too long after"),
    *make_trip(1801, 300, vehicle_id="not late enough"),
    *make_trip(0, 301, vehicle_id="other line", line_id="teal"),
    *make_trip(0, 301, vehicle_id="no line", line_id=None),
    *make_trip(3 * HOUR_S, 301, vehicle_id="after the last status"),
    make_board_row(4 * HOUR_S),
]
WATERMARK_DELAY = timedelta(minutes=30)
STATUSES = [status(-DAY_S, 6), status(0, 6), status(2 * HOUR_S, 10)]


@pytest.mark.parametrize("statuses_first", [True, False])
def test_alerts_do_not_depend_on_input_stream_order(spark, site, statuses_first):
    stream = AlertStream(
        spark, site.bronze, site.log, *site.outputs, patience=WATERMARK_DELAY
    )
    batches = [{"messages": STATUSES}, {"rows": LATE_TRAINS}]
    for batch in batches if statuses_first else reversed(batches):
        site.resume(stream, **batch)
    site.replay_last_batch(stream)

    def get_alerted_vehicle_ids():
        return sorted(alert.vehicle_id for alert in collect_records(stream.read()))

    assert get_alerted_vehicle_ids() == ["before", "too long after"]
    stream.close()
    stream.close()
    site.resume(stream, [status(5 * HOUR_S, 10)])
    assert get_alerted_vehicle_ids() == [
        "after the last status",
        "before",
        "other line",
        "too long after",
    ]


def test_status_from_another_line_does_not_trigger_premature_alert(spark, site):
    stream = AlertStream(
        spark, site.bronze, site.log, *site.outputs, patience=WATERMARK_DELAY
    )
    other_line_status = status(2 * HOUR_S, 10, line_id="teal")
    site.resume(
        stream, [other_line_status], [*make_trip(60, 301), make_board_row(2 * HOUR_S)]
    )
    deliver(site.root / "log", make_log_records([status(0, 6)], 1), schemas.LOG_RECORD)
    stream.close()
    assert collect_rows(stream.read()) == []


def test_line_without_status_alerts_and_expired_disruption_state_is_evicted(
    spark, site
):
    stream = AlertStream(
        spark, site.bronze, site.log, *site.outputs, patience=timedelta(0)
    )
    hourly_statuses = [status(hour * HOUR_S, 6) for hour in range(200)]
    site.resume(
        stream,
        hourly_statuses,
        [make_board_row(198 * HOUR_S), *make_trip(199 * HOUR_S, 301, line_id="teal")],
    )
    assert stream.carried.latest().filter("slot IS NOT NULL").count() == 4
    site.resume(stream, rows=[make_board_row(200 * HOUR_S)])
    assert collect_rows(stream.read().select("line_id")) == [("teal",)]
