import time
from random import Random

import pytest

from driftboard.jobs.silver import SilverChain, log_to_windows
from driftboard.session import applied
from driftboard.sources import parquet, schemas, storage
from driftboard.sources.message_log import FolderLog
from driftboard.streaming import rehearsals, settings
from driftboard.streaming.dedupe import PredictionDedupeStream
from driftboard.streaming.progress import read_progress, summarise_progress
from driftboard.streaming.runner import Pace
from tests import odd_feed
from tests.comparison import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_named_query,
)
from tests.feed import (
    DAY_S,
    HOUR_S,
    at,
    make_board_row,
    deliver,
    frame,
    make_log_records,
    make_trip,
    write_dataset,
)


@pytest.fixture
def folders(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("bronze", "table", "checkpoint")]


@pytest.fixture
def resume(tmp_path):
    """Return a function that appends rows and runs a stream from its checkpoint until caught up."""

    def append_and_run(stream, rows):
        deliver(tmp_path / "bronze", rows)
        return stream.run(Pace())

    return append_and_run


def read_output_rows(stream):
    return collect_rows(stream.read().select("vehicle_id", "n_predictions"))


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    """Create a dataset with board rows randomly distributed across twelve files."""
    dataset_dir = tmp_path_factory.mktemp("shuffled")
    rows = odd_feed.board_rows(Random(4), 150)
    Random(5).shuffle(rows)
    for file_index in range(12):
        deliver(dataset_dir / "board_rows.parquet", rows[file_index::12])
    return str(dataset_dir)


@pytest.mark.parametrize(
    ("stream_type", "statement"),
    [
        (PredictionDedupeStream, "kept_rows"),
    ],
)
def test_rate_limited_stream_of_shuffled_files_matches_batch_with_bounded_state(
    spark, shuffled_dir, folders, stream_type, statement
):
    stream = stream_type(spark, f"{shuffled_dir}/board_rows.parquet", *folders[1:])
    stream.run(Pace(max_files=3))
    key_columns = ["line_id", "vehicle_id", "naptan_id", "event_ts"]
    predictions = (
        run_named_query(shuffled_dir, "kept_rows").group_by(key_columns).aggregate([])
    )
    if stream_type is PredictionDedupeStream:
        assert_same_rows(stream.read().select(key_columns), predictions)
    else:
        assert_same_rows(stream.read(), run_named_query(shuffled_dir, statement))

    progress_df = read_progress(spark, stream.checkpoint)
    (totals,) = collect_records(summarise_progress(progress_df))
    assert totals.n_dropped == 0
    assert 0 < totals.peak_state_rows < len(predictions) / 2
    assert (
        max(batch.n_input for batch in collect_records(progress_df))
        < totals.n_input / 3
    )


def test_deduplicates_across_restart_and_evicts_expired_state(spark, folders, resume):
    stream = PredictionDedupeStream(spark, *folders)
    first_row = make_board_row(0, line_id=None)
    resume(stream, [first_row, first_row, make_board_row(0.000001, line_id=None)])
    second_run = resume(
        stream, [{**first_row, "platform_name": "Platform 2"}, make_board_row(HOUR_S)]
    )
    assert collect_rows(stream.read().select("event_ts")) == [
        (at(0),),
        (at(0.000001),),
        (at(HOUR_S),),
    ]
    assert second_run.last_batch.state_rows == 1


def test_silver_chain_is_idempotent_without_new_messages(spark, tmp_path):
    messages = [
        *make_trip(0, delay_s=90),
        *make_trip(0, delay_s=90),
        None,
        make_board_row(HOUR_S),
    ]
    log = FolderLog(
        deliver(tmp_path / "log", make_log_records(messages), schemas.LOG_RECORD)
    )
    for _ in range(2):
        (window,) = collect_records(log_to_windows(spark, log, str(tmp_path)))
        assert (window.window_start, window.n_total, window.avg_delay_s) == (
            at(0),
            1,
            90,
        )
        assert spark.read.parquet(f"{tmp_path}/bronze/arrivals").count() == 5


def test_silver_chain_overwrites_only_recent_partitions_and_records_each_batch_once(
    spark, tmp_path
):
    chain = SilverChain(spark, FolderLog(f"{tmp_path}/log"), str(tmp_path))

    def append_and_run(messages):
        deliver(tmp_path / "log", make_log_records(messages), schemas.LOG_RECORD)
        chain.catch_up()
        return collect_rows(chain.publish_windows().select("window_start"))

    append_and_run(
        [make_board_row(0), make_board_row(DAY_S), make_board_row(DAY_S + HOUR_S), None]
    )
    first_day_files = list(tmp_path.glob("windows/day=2025-03-03/*.parquet"))
    windows = append_and_run(
        [make_board_row(2 * DAY_S), make_board_row(0, vehicle_id="000")]
    )
    assert windows == [(at(0),), (at(DAY_S),), (at(DAY_S + HOUR_S),)]
    assert first_day_files and all(path.exists() for path in first_day_files)
    assert [row[:5] for row in collect_rows(chain.progress())] == [
        ("bronze_good", 6, 5, 0, None),
        ("bronze_quarantine", 6, 1, 0, None),
        ("silver_arrivals", 4, 3, 0, at(2 * DAY_S - 120)),
    ]


def test_replay_reports_expected_late_row_drops(spark, tmp_path):
    # The first five-minute batch contains the event at 290 s, so the next has a watermark of 170 s.
    # It drops the events at 170 s (sent twice) and 100 s, but keeps the one at 171 s.
    # The event at 0 s is also late, but is kept because it is in the same batch as the 290 s event.
    event_times_by_ingest_time = {
        295: [290],
        299: [0],
        300: [100, 170, 170, 171],
        9000: [9000],
    }
    rows = [
        make_board_row(event_time, ingested_at=at(ingest_time))
        for ingest_time, event_times in event_times_by_ingest_time.items()
        for event_time in event_times
    ]
    report_df = rehearsals.measure_late_row_drops(
        frame(spark, rows, schemas.ARRIVAL.fields), str(tmp_path)
    )
    assert collect_rows(report_df) == [
        (at(0), None, 2, 0),
        (at(300), at(170), 4, 2),
        (at(9000), at(170), 1, 0),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/arrivals").select("n_predictions")
    ) == [(3,)]


def test_replay_clears_inbox_only_while_stopped_and_preserves_watermark(
    spark, tmp_path, monkeypatch
):
    original_move = storage.move_into_place
    active_stream_counts = []

    def spy_move(session, source, target):
        if "/inbox/" in source:
            active_stream_counts.append(len(session.streams.active))
        original_move(session, source, target)

    monkeypatch.setattr(storage, "move_into_place", spy_move)
    monkeypatch.setattr(rehearsals, "_DELIVERIES_PER_STRETCH", 1)
    rows = [make_board_row(290), make_board_row(100, ingested_at=at(400))]
    report_df = rehearsals.measure_late_row_drops(
        frame(spark, rows, schemas.ARRIVAL.fields), str(tmp_path)
    )
    assert collect_rows(report_df) == [(at(0), None, 1, 0), (at(300), at(170), 1, 1)]
    assert active_stream_counts == [0, 0]


def test_replay_splits_only_at_inactivity_gaps_and_matches_single_stream(
    spark, tmp_path, monkeypatch
):
    # The gap ending at 600 s exactly equals the threshold, so it causes no split. Nor does the gap
    # before 2000 s, because the event at 100 s has yet to arrive. The gap before 9000 s does.
    event_times_by_ingest_time = {
        5: [0],
        605: [600],
        2005: [2000, 100],
        9005: [9000],
        9305: [8800],
    }
    rows = [
        make_board_row(event_time, ingested_at=at(ingest_time))
        for ingest_time, event_times in event_times_by_ingest_time.items()
        for event_time in event_times
    ]
    monkeypatch.setattr(rehearsals, "_DELIVERIES_WORTH_A_LANE", 1)
    report_df = rehearsals.measure_late_row_drops(
        frame(spark, rows, schemas.ARRIVAL.fields), str(tmp_path)
    )
    assert collect_rows(report_df) == [
        (at(0), None, 1, 0),
        (at(600), at(-120), 1, 0),
        (at(1800), at(480), 2, 1),
        (at(9000), at(1880), 1, 0),
        (at(9300), at(8880), 1, 1),
    ]
    arrivals_df = spark.read.parquet(f"{tmp_path}/arrivals").select(
        "last_event_seen", "n_predictions"
    )
    assert collect_rows(arrivals_df) == [(at(600), 2), (at(2000), 1)]
    assert [segment_dir.name for segment_dir in (tmp_path / "lanes").iterdir()] == ["1"]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 1
