import re

from driftboard.operators import audits, messages
from driftboard.sources import schemas
from tests.comparison import collect_records, collect_rows
from tests.feed import as_json, at, make_board_row, frame, make_log_records, status


def build_log_df(spark, values):
    return frame(spark, make_log_records(values), schemas.LOG_RECORD)


def test_invalid_records_are_quarantined_with_first_error_and_raw_text(spark):
    # These records are intentionally malformed.
    valid_json = as_json(make_board_row(0))
    cases = [
        (None, "empty"),
        ("", "empty"),
        (" ", "not_object"),
        ("null", "not_object"),
        ("hello", "not_object"),
        (valid_json[:-1], "not_object"),
        (f"[{valid_json}]", "not_object"),
        (f"{valid_json} trailing", "not_object"),
        (f"{valid_json},{valid_json}", "not_object"),
        (f"{valid_json}]", "not_object"),
        (valid_json.replace('"', "'"), "not_object"),
        ("{}", "no_event_type"),
        ('{"event_type": "arrival", "event_ts": null}', "no_event_ts"),
        ('{"event_type": "arrival", "event_ts": "unknown"}', "bad_event_ts"),
        ('{"event_type": "arrival", "event_ts": 1741003200}', "bad_event_ts"),
    ]
    log_df = build_log_df(spark, [*(text for text, _ in cases), f" {valid_json}\n"])
    quarantined_df = messages.get_quarantined_records(log_df, schemas.ARRIVAL)
    assert [
        (row.value_str, row.reason) for row in collect_records(quarantined_df)
    ] == cases
    assert messages.to_bronze_rows(log_df, schemas.ARRIVAL).count() == 1


def test_record_with_truncated_utf8_is_quarantined_as_readable_text(spark):
    # Intentionally truncate the payload inside a multibyte character.
    truncated_record = {
        **make_log_records([None])[0],
        "msg_value": '{"towards": "Ö'.encode()[:-1],
    }
    log_df = frame(spark, [truncated_record], schemas.LOG_RECORD)
    (row,) = collect_records(messages.get_quarantined_records(log_df, schemas.ARRIVAL))
    assert (row.value_str, row.reason) == ('{"towards": "\ufffd', "not_object")


def test_mistyped_field_becomes_null_without_affecting_other_fields(spark):
    invalid_values = ["due", "30", 1.5, 2**40, True, [30], {"s": 30}]
    log_df = build_log_df(
        spark,
        [make_board_row(0, time_to_station=value, id=17) for value in invalid_values],
    )
    bronze_df = messages.to_bronze_rows(log_df, schemas.ARRIVAL)
    assert (
        collect_rows(bronze_df.select("time_to_station", "id", "vehicle_id"))
        == [(None, "17", "042")] * 7
    )


def test_rows_are_partitioned_by_utc_ingestion_hour(spark):
    log_df = build_log_df(
        spark, [make_board_row(-1), make_board_row(0, ingested_at=None)]
    )
    bronze_df = messages.to_bronze_rows(log_df, schemas.ARRIVAL)
    assert collect_rows(bronze_df.select("date", "hour")) == [
        (at(0).date(), 12),
        (None, None),
    ]


def test_fingerprint_ignores_timestamps_and_undeclared_keys_but_not_empty_strings(
    spark,
):
    values = [
        status(0, 10),
        status(60, 10, reason=None, extra=1),
        status(120, 10, reason=""),
    ]
    flagged_df = messages.flag_duplicates(
        messages.fingerprint_records(build_log_df(spark, values), schemas.STATUS)
    )
    assert collect_rows(flagged_df.select("msg_offset", "first_offset", "is_new")) == [
        (0, 0, True),
        (1, 0, False),
        (2, 2, True),
    ]


def test_field_audit_distinguishes_missing_null_and_mistyped_values(spark):
    row_without_id = {
        name: value for name, value in make_board_row(0).items() if name != "id"
    }
    values = [
        row_without_id,
        make_board_row(0, id=None),
        make_board_row(0, id=17, Id="undeclared"),
    ]
    report = {
        row[1]: row[2:]
        for row in collect_rows(
            audits.audit_message_contract(build_log_df(spark, values))
        )
    }
    assert len(report) == 21
    assert report["id"] == ("required", 3, 1, 1, 1)
    assert report["Id"] == ("undeclared", 3, 2, 0, 0)
    assert report["towards"] == ("optional", 3, 0, 0, 0)
