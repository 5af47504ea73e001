from datetime import UTC, timedelta

import pytest
from pyspark.sql import functions as F

from driftboard import cli
from driftboard.cli.streams import get_trigger_settings
from driftboard.operators.warehouse import as_raw_rows
from driftboard.sources import parquet, schemas
from driftboard.streaming.runner import Pace
from tests import feed
from tests.comparison import collect_rows
from tests.feed import (
    DAY_S,
    HOUR_S,
    at,
    make_board_row,
    deliver,
    iso_timestamp,
    make_log_records,
    make_raw_rows,
    make_trip,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding ``@name`` to a path under ``tmp_path``."""
    (tmp_path / "lines.csv").write_text("line_id,line_name,mode\namber,Amber,metro\n")
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table, *columns: collect_rows(
        spark.read.parquet(f"{tmp_path}/{table}").select(*columns)
    )


def parse_trigger(command):
    return get_trigger_settings(
        cli.build_parser().parse_args(f"{command} --table t --checkpoint c".split())
    )


def test_stream_commands_have_their_own_trigger_defaults():
    assert parse_trigger("land --log l --quarantine q") == Pace(
        timedelta(minutes=5), max_records=200_000
    )
    assert parse_trigger("stream-arrivals --bronze b") == Pace(
        timedelta(seconds=10), max_files=200
    )
    assert parse_trigger("stream-arrivals --bronze b --once --max-files 3") == Pace(
        max_files=3
    )
    assert parse_trigger("stream-arrivals --bronze b --every 2m").interval == timedelta(
        minutes=2
    )
    assert parse_trigger("stream-arrivals --bronze b --backlog") == Pace(max_files=200)


def test_refresh_rejects_incomplete_run_date():
    with pytest.raises(SystemExit, match="2"):
        cli.main("refresh --raw r --root t --run-date 9999-01-01".split())


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.name, "--help"])
    assert command.summary.split()[0] in capsys.readouterr().out


def test_pipeline_builds_windows_marts_and_warehouse_arrivals_from_polls(
    run, stored, tmp_path
):
    def make_element(seconds, time_to_station):
        timestamps = {
            "timestamp": iso_timestamp(seconds),
            "expectedArrival": iso_timestamp(seconds + time_to_station),
        }
        return feed.make_prediction_element(timeToStation=time_to_station, **timestamps)

    deliver(
        tmp_path / "polls",
        feed.polls([make_element(0, 80)], [make_element(60, 50)]),
        schemas.LINE_POLL,
    )
    for command in (
        "publish --polls @polls --log @log --rejects @rejects",
        "land --log @log --table @bronze --quarantine @bad --checkpoint @c1 --once",
        "stream-arrivals --bronze @bronze --table @arrivals --checkpoint @c2 --backlog",
        "drain-arrivals --bronze @bronze --table @arrivals --checkpoint @c2",
        "publish-windows --arrivals @arrivals --table @windows --length 15m",
        "publish-marts --arrivals @arrivals --lines @lines.csv --root @marts",
        "compact --bronze @bronze --table @compacted",
        "load-raw --bronze @bronze --table @raw --checkpoint @c3 --once",
        "build-warehouse --raw @raw --lines @lines.csv --root @warehouse",
        "build-warehouse-arrivals --root @warehouse",
        "check-freshness --raw @raw",
        "reconcile --log @log --raw @raw",
        "reconcile-messages --log @log --raw @raw",
        "stream-progress @c1/good @c2 --output @progress",
        "load-files --bronze @bronze --root @by-file",
    ):
        assert run(command) == 0, command
    assert stored("windows", "window_end", "avg_delay_s") == [(at(900), 30)]
    assert stored("marts/mart_daily", "line_name", "avg_delay_s") == [("Amber", 30)]
    assert stored("warehouse/arrivals", "delay_s") == [(30,)]
    assert stored("progress", "n_input", "n_written") == [(2, 2), (3, 1)]
    assert stored("by-file/history", "status", "row_count") == [("loaded", 2)]


@pytest.mark.parametrize(
    "line",
    [
        "stream-windows --bronze {}/board_rows.parquet --length 1h --gap 5m --delay 30s",
        "stream-predictions --bronze {}/board_rows.parquet",
        "stream-line-scores --bronze {}/board_rows.parquet",
        "stream-status-contents --log {}/status_topic.parquet",
        "stream-current-status --log {}/status_topic.parquet",
        "stream-feed-quality --log {}/arrival_topic.parquet",
        "stream-alerts --bronze {0}/board_rows.parquet --status-log {0}/status_topic.parquet",
        "land --topic disruptions --log {}/disruption_topic.parquet --quarantine @bad",
    ],
    ids=lambda line: line.split()[0],
)
def test_stream_command_populates_output_table(run, stored, odd_dir, line):
    assert (
        run(f"{line.format(odd_dir)} --table @table --checkpoint @checkpoint --backlog")
        == 0
    )
    assert stored("table", "*")


def test_maintenance_commands_run_on_pipeline_tables(run, stored, tmp_path):
    deliver(
        tmp_path / "log",
        make_log_records([*make_trip(0), make_board_row(HOUR_S)]),
        schemas.LOG_RECORD,
    )
    deliver(
        tmp_path / "statuses",
        make_log_records([feed.status(600, 6)]),
        schemas.LOG_RECORD,
    )
    deliver(
        tmp_path / "raw", make_raw_rows(make_trip(0), -8 * HOUR_S), schemas.RAW_TEXT_ROW
    )
    for command in (
        "log-to-windows --log @log --root @chain",
        "audit-orphans --bronze @chain/bronze/arrivals --table @bronze --orphans @orphans",
        "replay --log @log --table @bronze --set-aside @aside --since 2025-03-03T12:00",
        "rebuild-arrivals --bronze @bronze --table @arrivals --gap 5m",
        "publish-lead-times --arrivals @arrivals --status-log @statuses --root @marts",
        "explain-cutoff --bronze @bronze --output @cutoff",
        "measure-lag --log @log --event-types @types --output @lag",
        "repair-clock --raw @raw --table @repaired",
        "repair-gaps --log @log --raw @raw --output @appended",
    ):
        assert run(command) == 0, command
    assert stored("arrivals", "n_predictions") == [(1,)] * 3
    assert stored("marts/disruption_lead_time", "declared_at", "n_windows") == [
        (at(600), 2)
    ]
    assert stored("cutoff", "n_final", "n_held") == [(1, 1)]
    assert (stored("lag", "p99_s"), stored("types", "*")) == ([(5,)], [("arrival", 3)])
    assert stored("repaired", "loaded_at") == [(at(0),)] * 2
    assert stored("appended", "event_ts") == [(at(HOUR_S),)]


def test_reconcile_exit_code_reflects_requested_day(run, stored, tmp_path):
    sent = [make_board_row(0), make_board_row(DAY_S), make_board_row(DAY_S)]
    deliver(tmp_path / "log", make_log_records(sent), schemas.LOG_RECORD)
    deliver(
        tmp_path / "raw",
        make_raw_rows([make_board_row(HOUR_S), sent[1]], DAY_S),
        schemas.RAW_TEXT_ROW,
    )
    exit_codes = [
        run(f"reconcile --log @log --raw @raw --day 2025-03-0{day}")
        for day in (3, 4, 5)
    ]
    assert exit_codes == [0, 1, 0]
    run("reconcile-hours --log @log --raw @raw --day 2025-03-03 --output @hours")
    assert stored("hours", "hour_start", "diff") == [(at(0), 1), (at(HOUR_S), -1)]


def test_daily_jobs_prune_partitions_and_include_late_loads(
    spark, run, stored, tmp_path
):
    def append_raw_row(row, loaded_s):
        df = feed.frame(spark, [row], schemas.ARRIVAL.fields)
        raw_df = as_raw_rows(df, F.lit(at(loaded_s).replace(tzinfo=UTC)))
        parquet.append(raw_df, f"{tmp_path}/raw", schemas.RAW_PARTITION.names)

    on_time_row = make_board_row(0)
    late_row = make_board_row(60)
    deliver(
        tmp_path / "log", make_log_records([on_time_row, late_row]), schemas.LOG_RECORD
    )
    for days_ago in (40, 30):
        append_raw_row(make_board_row(-days_ago * DAY_S), -days_ago * DAY_S)
    append_raw_row(on_time_row, 60)
    assert run("refresh --raw @raw --root @tables") == 0
    append_raw_row(late_row, 2 * DAY_S)
    # Corrupt a file in an old partition so that any job that reads it fails.
    (old_file,) = tmp_path.glob(f"raw/load_date={at(-30 * DAY_S).date()}/*/*.parquet")
    old_file.write_bytes(b"spoilt")

    for check in ("reconcile", "reconcile-messages"):
        assert (
            run(f"{check} --log @log --raw @raw --day 2025-03-03 --output @report") == 0
        )
        assert stored("report", "n_topic", "n_warehouse") == [(2, 2)]
    assert run("refresh --raw @raw --root @tables") == 0
    assert stored("tables/arrivals", "n_predictions") == [(1,), (1,), (2,)]


def test_warehouse_build_fails_on_errors_but_not_on_warnings(run, tmp_path, capsys):
    build_command = "build-warehouse --raw @raw --lines @lines.csv --root @warehouse"
    deliver(
        tmp_path / "raw",
        make_raw_rows([make_board_row(0)] * 2, 60),
        schemas.RAW_TEXT_ROW,
    )
    assert run(build_command) == 0
    assert capsys.readouterr().out.count("|warn") == 1

    deliver(
        tmp_path / "raw",
        make_raw_rows([make_board_row(0, line_id="mauve")], 60),
        schemas.RAW_TEXT_ROW,
    )
    assert run(build_command) == 1
    output = capsys.readouterr().out
    assert [output.count(status) for status in ("|pass", "|warn", "|error")] == [
        12,
        1,
        1,
    ]


def test_latency_report_and_refresh_filter_by_load_time(run, stored, tmp_path):
    raw_rows = [
        *make_raw_rows(make_trip(0), 65),
        *make_raw_rows([make_board_row(DAY_S)], DAY_S + 95),
    ]
    deliver(tmp_path / "raw", raw_rows, schemas.RAW_TEXT_ROW)
    run("load-latency --raw @raw --loaded-since 2025-03-04 --output @latency")
    assert stored("latency", "n_rows", "p95_s") == [(1, 90)]
    assert run("check-freshness --raw @raw --at 2025-03-03T15:00") == 1
    run("refresh --raw @raw --root @tables --run-date 2025-03-03")
    assert stored("tables/mart_daily", "day", "n_total") == [(at(0).date(), 1)]


def test_named_query_prints_preview_and_writes_full_result(
    run, stored, odd_dir, capsys
):
    assert run(f"query gap_sensitivity {odd_dir} --show 1 --output @result") == 0
    assert "only showing top 1 row" in capsys.readouterr().out
    assert stored("result", "gap_minutes") == [(5,), (10,), (15,)]
