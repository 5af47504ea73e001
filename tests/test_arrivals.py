import logging
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from random import Random

import pytest

from driftboard.jobs import silver
from driftboard.jobs.conservation import CountMismatchError
from driftboard.operators import reliability
from driftboard.operators.arrivals import arrivals_from_rows
from driftboard.sources import schemas
from tests import odd_feed
from tests.comparison import collect_records, collect_rows
from tests.feed import at, make_board_row, frame, make_trip


def build_arrivals_df(spark, rows):
    return arrivals_from_rows(frame(spark, rows, schemas.ARRIVAL.fields))


def test_excludes_non_arrival_events_and_unidentified_trains(spark):
    rows = [
        make_board_row(0, vehicle_id="000"),
        make_board_row(0, vehicle_id=None),
        make_board_row(0, vehicle_id="7", event_type="smoke_test"),
        make_board_row(0, vehicle_id=""),
        make_board_row(0, vehicle_id="00"),
    ]
    assert [a.vehicle_id for a in collect_records(build_arrivals_df(spark, rows))] == [
        "",
        "00",
    ]


def test_deduplication_keeps_earliest_ingested_prediction(spark):
    rows = [
        make_board_row(0, 10, ingested_at=None),
        make_board_row(0, 20, ingested_at=at(35)),
        make_board_row(0, None),
        make_board_row(0, 91, platform_name="Platform 2"),
        make_board_row(0, 90),
    ]
    (arrival,) = collect_records(build_arrivals_df(spark, rows))
    assert (arrival.n_predictions, arrival.lowest_tts, arrival.first_expected) == (
        1,
        90,
        at(90),
    )


def test_splits_trip_only_when_gap_exceeds_ten_minutes(spark):
    rows = [make_board_row(0), make_board_row(600), make_board_row(1200.000001)]
    assert [
        a.n_predictions for a in collect_records(build_arrivals_df(spark, rows))
    ] == [2, 1]


def test_delay_is_last_forecast_minus_first_and_may_be_negative(spark):
    rows = [make_board_row(0, 400), make_board_row(100, 900), make_board_row(200, 45)]
    assert [a.delay_s for a in collect_records(build_arrivals_df(spark, rows))] == [
        -155
    ]


def test_delay_is_null_when_last_forecast_is_unparseable(spark):
    rows = [
        make_board_row(0),
        make_board_row(30),
        make_board_row(60, expected_arrival="unknown"),
    ]
    assert [a.delay_s for a in collect_records(build_arrivals_df(spark, rows))] == [
        None
    ]


def test_completion_threshold_is_sixty_seconds_inclusive(spark):
    rows = [
        make_board_row(0, time_to_station, vehicle_id=str(time_to_station))
        for time_to_station in (60, 61, None)
    ]
    assert [a.completed for a in collect_records(build_arrivals_df(spark, rows))] == [
        True,
        False,
        None,
    ]


def test_window_without_completed_arrivals_has_null_delay_metrics(spark):
    incomplete_df = build_arrivals_df(
        spark, [make_board_row(0, 500), make_board_row(300, 400)]
    )
    (window,) = collect_records(reliability.by_window(incomplete_df))
    assert (window.window_start, window.n_total, window.n_incomplete) == (at(300), 1, 1)
    assert {window.avg_delay_s, window.min_delay_s, window.p99_delay_s} == {None}


def forecast_of(row):
    try:
        forecast = datetime.fromisoformat(row["expected_arrival"] or "")
    except ValueError:
        return None
    return forecast.astimezone(timezone.utc).replace(tzinfo=None)


def brute_force_trips(rows):
    def sort_key(row):
        values = (
            row["event_ts"],
            row["ingested_at"],
            row["time_to_station"],
            forecast_of(row),
        )
        return [(value is None, value) for value in values]

    trips_by_key = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        if row["event_type"] == "arrival" and row["vehicle_id"] not in (None, "000"):
            key_trips = trips_by_key[
                row["line_id"], row["vehicle_id"], row["naptan_id"]
            ]
            gap = (
                row["event_ts"] - key_trips[-1][-1]["event_ts"]
                if key_trips
                else timedelta.max
            )
            if gap > timedelta(minutes=10):
                key_trips.append([row])
            elif gap:
                key_trips[-1].append(row)
    return [
        (key, predictions)
        for key, trips in trips_by_key.items()
        for predictions in trips
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_trips_match_brute_force_on_unordered_dirty_rows(spark, seed):
    rows = odd_feed.board_rows(Random(seed))
    expected = set()
    for key, predictions in brute_force_trips(rows):
        first_and_last = predictions[0], predictions[-1]
        lowest_tts = min(
            {row["time_to_station"] for row in predictions} - {None}, default=None
        )
        event_times = [row["event_ts"] for row in first_and_last]
        expected.add(
            (
                *key,
                *event_times,
                *map(forecast_of, first_and_last),
                lowest_tts,
                len(predictions),
            )
        )
    actual = collect_rows(build_arrivals_df(spark, rows).drop("completed", "delay_s"))
    assert len(actual) == len(expected) and set(actual) == expected


def test_rebuild_overwrites_table_and_logs_unidentified_row_count(
    spark, tmp_path, caplog
):
    input_df = frame(
        spark,
        [*make_trip(0), make_board_row(0, vehicle_id="000")],
        schemas.ARRIVAL.fields,
    )
    with caplog.at_level(logging.INFO, "driftboard"):
        silver.rebuild_arrivals(input_df, f"{tmp_path}/arrivals")
        assert silver.rebuild_arrivals(input_df, f"{tmp_path}/arrivals").count() == 1
    assert "1 rows of unidentified trains" in caplog.text


def test_windows_are_not_published_on_arrival_count_mismatch(
    spark, tmp_path, monkeypatch
):
    source_path = f"{tmp_path}/arrivals"
    target_path = f"{tmp_path}/windows"
    build_arrivals_df(spark, [*make_trip(0), *make_trip(3000)]).write.parquet(
        source_path
    )
    published_rows = collect_rows(
        silver.publish_windows(spark.read.parquet(source_path), target_path)
    )

    original_by_window = reliability.by_window
    monkeypatch.setattr(
        reliability, "by_window", lambda df, length: original_by_window(df.limit(1))
    )
    with pytest.raises(CountMismatchError):
        silver.publish_windows(spark.read.parquet(source_path), target_path)
    assert collect_rows(spark.read.parquet(target_path)) == published_rows
