import hashlib
from collections import Counter
from datetime import datetime, timezone

from driftboard.jobs import warehouse as builds
from driftboard.operators import (
    data_tests,
    loads,
    reconciliation,
    reliability,
    warehouse,
)
from driftboard.operators.arrivals import arrivals_from_rows
from driftboard.plans.warehouse import raw_sample_rows
from driftboard.sources import schemas
from tests.comparison import collect_records, collect_rows, run_named_query
from tests.feed import (
    DAY_S,
    HOUR_S,
    NOON,
    at,
    make_board_row,
    frame,
    make_log_records,
    make_raw_rows,
    make_trip,
)


def build_raw_df(spark, rows):
    return frame(spark, rows, schemas.RAW_TEXT_ROW)


def test_prediction_key_has_microsecond_precision_and_requires_all_fields(spark):
    rows = [
        make_board_row(0.000001),
        make_board_row(0.000002),
        make_board_row(1, naptan_id=None),
    ]
    predictions_df = warehouse.predictions(
        warehouse.stage_raw_rows(build_raw_df(spark, make_raw_rows(rows * 2, 60)))
    )
    hash_inputs = [
        f"amber|042|S1|2025-03-03 12:00:00.00000{micros}000" for micros in (1, 2)
    ]
    keys = [
        key
        for _, key in collect_rows(predictions_df.select("event_ts", "prediction_key"))
    ]
    assert keys == [
        *(hashlib.md5(text.encode()).hexdigest() for text in hash_inputs),
        None,
    ]


def test_raw_sample_returns_five_staged_rows(spark, data_dir):
    columns = ["line_id", "event_ts", "time_to_station", "loaded_at"]
    staged_counts = Counter(
        collect_rows(run_named_query(data_dir, "staging_arrivals").select(columns))
    )
    sample_counts = Counter(collect_rows(raw_sample_rows(spark, data_dir)))
    assert sample_counts.total() == 5 and sample_counts <= staged_counts


def test_load_lines_preserves_values_and_is_idempotent(spark, tmp_path):
    csv_path = tmp_path / "lines.csv"
    csv_path.write_text(
        'line_id,line_name,mode\namber," Amber, ""Öst"" & West ", metro\n', "utf-8"
    )
    for _ in range(2):
        builds.load_lines(builds.read_lines_csv(spark, str(csv_path)), str(tmp_path))
    assert collect_rows(spark.table(builds.LINES_VIEW)) == [
        ("amber", ' Amber, "Öst" & West ', " metro")
    ]


def test_data_test_warns_up_to_threshold_and_errors_above_it(spark):
    rows = [{"value": value} for value in ["a", "a", "b", "b", "c", None, None]]
    df = frame(spark, rows, schemas.build_struct(value=schemas.STRING))
    tests = [data_tests.unique("value").warn_up_to(threshold) for threshold in (1, 2)]
    tests.append(data_tests.accepted_values("value", "a", "b", "c"))
    report_df = data_tests.run_tests("model", df, tests).select("failures", "status")
    assert collect_rows(report_df) == [(0, "pass"), (2, "error"), (2, "warn")]


def test_freshness_warns_after_30_minutes_and_errors_after_2_hours(spark):
    raw_df = build_raw_df(spark, make_raw_rows([make_board_row(0)], 0))

    def get_status_at(seconds):
        return (
            loads.check_freshness_at(raw_df, at(seconds).replace(tzinfo=timezone.utc))
            .first()
            .status
        )

    expected_statuses = {
        -1: "error",
        1800: "pass",
        1801: "warn",
        7200: "warn",
        7201: "error",
    }
    assert {
        seconds: get_status_at(seconds) for seconds in expected_statuses
    } == expected_statuses


def test_load_timestamp_repair_is_idempotent_and_handles_dst_transitions(
    spark, tmp_path
):
    expected_repairs = {
        datetime(2025, 3, 3, 4): datetime(2025, 3, 3, 12),
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 10, 30),
        datetime(2025, 11, 2, 1, 30): datetime(2025, 11, 2, 8, 30),
        datetime(2026, 1, 1): datetime(2026, 1, 1),
    }
    last_ingested_rows = [make_board_row(0, ingested_at=datetime(2026, 1, 1, 1))]
    rows = [
        row
        for loaded_at in expected_repairs
        for row in make_raw_rows(last_ingested_rows, (loaded_at - NOON).total_seconds())
    ]
    report_df = builds.repair_load_timestamps(
        build_raw_df(spark, rows), f"{tmp_path}/once"
    )
    assert (
        dict(collect_rows(report_df.select("stored_loaded_at", "repaired_loaded_at")))
        == expected_repairs
    )

    first_run_rows = collect_rows(repaired_df := spark.read.parquet(f"{tmp_path}/once"))
    assert [row.loaded_at for row in collect_records(repaired_df)] == list(
        expected_repairs.values()
    )
    rerun_report_df = builds.repair_load_timestamps(repaired_df, f"{tmp_path}/once")
    assert collect_rows(rerun_report_df.select("shifted")) == [(False,)] * 4
    assert collect_rows(spark.read.parquet(f"{tmp_path}/once")) == first_run_rows


def test_reconciliation_counts_missing_and_duplicate_messages_separately(spark):
    missing_row = make_board_row(0)
    duplicated_row = make_board_row(0, line_id=None)
    records_df = frame(
        spark, make_log_records([missing_row, duplicated_row, None]), schemas.LOG_RECORD
    )
    windows_df = reconciliation.reconcile_by_message(
        records_df, build_raw_df(spark, make_raw_rows([duplicated_row] * 2, 60))
    )
    assert collect_rows(windows_df) == [(at(0), 2, 2, 1, 1)]


def test_offset_gaps_inflate_offset_based_counts(spark):
    records = make_log_records([make_board_row(0)] * 2) + make_log_records(
        [make_board_row(HOUR_S)], first_offset=5
    )
    counts_df = reconciliation.audit_offset_counts(
        frame(spark, records, schemas.LOG_RECORD)
    )
    assert collect_rows(counts_df) == [(at(0), 2, 5, 3), (at(HOUR_S), 1, 1, 0)]


def test_summary_reconciliation_flags_missing_day(spark):
    arrivals_df = arrivals_from_rows(
        frame(spark, [*make_trip(0), *make_trip(DAY_S)], schemas.ARRIVAL.fields)
    )
    daily_df = reliability.aggregate_by_day(arrivals_df)
    first_day_df = daily_df.filter(daily_df.day == NOON.date())
    totals_df = reconciliation.reconcile_summary_totals(
        arrivals_df, {"daily": first_day_df}
    )
    assert [
        (row.n_arrivals, row.n_total, row.conserved)
        for row in collect_records(totals_df)
    ] == [
        (1, 1, True),
        (1, 0, False),
    ]
