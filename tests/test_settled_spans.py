import pytest
from driftboard.session import applied
from driftboard.streaming.dashboards import LineScoreStream
from driftboard.streaming.progress import read_progress, summarise_progress
from driftboard.streaming.runner import Pace
from tests.comparison import collect_records, collect_rows
from tests.feed import HOUR_S, at, make_board_row, deliver, frame


@pytest.fixture
def folders(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("bronze", "table", "checkpoint")]


@pytest.fixture
def resume(tmp_path):
    def append_and_run(stream, rows):
        deliver(tmp_path / "bronze", rows)
        return stream.run(Pace())

    return append_and_run


def read_output_rows(stream):
    return collect_rows(
        stream.read().select("last_event_seen", "n_predictions", "lowest_tts")
    )


def test_backlog_stores_state_per_trip_not_per_prediction(spark, folders, resume):
    trip_rows = [make_board_row(second, 330 - second) for second in range(300)]
    stream = LineScoreStream(spark, *folders)
    resume(stream, [*trip_rows, *trip_rows, make_board_row(HOUR_S)])
    assert collect_rows(stream.read()) == [("amber", at(299), 1, 1, 1, 1.0, 0.0)]
    (totals,) = collect_records(
        summarise_progress(read_progress(spark, stream.checkpoint))
    )
    assert (totals.n_input, totals.n_dropped, totals.peak_state_rows) == (601, 0, 2)
