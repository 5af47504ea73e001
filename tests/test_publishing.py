import json

import pytest

from driftboard.jobs.publishing import publish
from driftboard.operators import messages, polls, status
from driftboard.plans import ingestion
from driftboard.sources import schemas
from driftboard.sources.dataset import Dataset
from driftboard.sources.message_log import FolderLog
from tests import feed
from tests.comparison import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_named_query,
)
from tests.feed import at, iso_timestamp, make_prediction_element


def build_responses_df(spark, *bodies):
    return feed.frame(spark, feed.polls(*bodies), schemas.LINE_POLL)


def line(*severities):
    return {
        "id": "amber",
        "lineStatuses": [{"statusSeverity": severity} for severity in severities],
    }


@pytest.fixture
def log(tmp_path):
    return FolderLog(f"{tmp_path}/log")


def test_missing_required_key_rejects_only_that_element(spark, log, tmp_path):
    body = [
        make_prediction_element("naptanId"),
        make_prediction_element(naptanId=None),
        7,
    ]
    # The second response is intentionally truncated.
    result = publish(
        build_responses_df(spark, body, '[{"id"', []),
        "arrivals",
        log,
        f"{tmp_path}/rejects",
    )
    assert collect_rows(result.messages.select("poll_id", "item_no", "naptan_id")) == [
        (0, 1, None)
    ]
    assert (result.n_sent, log.read(spark).count()) == (1, 1)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rejects")) == [
        ("arrivals", 0, 0, "naptanId", 2),
        ("arrivals", 0, 2, "timestamp", 0),
        ("arrivals", 1, -1, None, None),
    ]


def test_message_preserves_raw_source_values(spark, log, tmp_path):
    elements = [
        make_prediction_element(timeToStation="due", id=17),
        make_prediction_element(timeToStation=30, id='Ünï "17"\n'),
        make_prediction_element(timeToStation="30", id=None),
        make_prediction_element(timeToStation=2**40, id=[1]),
    ]
    result = publish(
        build_responses_df(spark, elements), "arrivals", log, f"{tmp_path}/rejects"
    )
    rows = collect_records(result.messages)
    payloads = [json.loads(row.msg_value) for row in rows]
    assert [(p["time_to_station"], p["id"], p["towards"]) for p in payloads] == [
        (element["timeToStation"], element["id"], None) for element in elements
    ]
    assert [row.time_to_station for row in rows] == [None, 30, None, None]


def test_published_predictions_contain_all_arrival_schema_fields(spark, data_dir):
    published_df = ingestion.publish_arrival_messages(spark, data_dir)
    assert_same_rows(
        published_df.drop("msg_value"),
        run_named_query(data_dir, "published_arrival_fields"),
    )
    for row in collect_records(published_df):
        message = json.loads(row.msg_value)
        assert set(message) == set(schemas.ARRIVAL.fields.names)
        assert (
            message.pop("ingested_at")
            == f"{row.ingested_at:%Y-%m-%dT%H:%M:%S.%f}+00:00"
        )
        assert row.time_to_station in (message.pop("time_to_station"), None)
        assert message.items() <= vars(row).items()


def test_status_content_is_published_once_and_round_trips(spark, log, tmp_path):
    responses_df = build_responses_df(
        spark, [line(10)], [line(6, 9)], [line(10)], [line()]
    )
    result = publish(responses_df, "status", log, f"{tmp_path}/rejects")
    assert (result.n_sent, result.n_skipped) == (3, 1)
    fields = schemas.STATUS.fields.names
    parsed_df = messages.parse_valid_messages(log.read(spark), schemas.STATUS)
    assert_same_rows(parsed_df.select(fields), result.messages.select(fields))
    assert collect_rows(log.read(spark).select("msg_key")) == [(b"amber",)] * 3


def test_later_run_skips_already_published_content(spark, log, tmp_path):
    def publish_and_count(*bodies):
        result = publish(
            build_responses_df(spark, *bodies), "status", log, f"{tmp_path}/rejects"
        )
        return result.n_sent, result.n_skipped

    assert publish_and_count([line(10, None)]) == (2, 0)
    assert publish_and_count([line(10, None)], [line(6, 10)]) == (1, 3)
    assert log.read(spark).count() == 3


def test_publishing_disruptions_is_idempotent(spark, log, tmp_path, data_dir):
    responses_df = Dataset(spark, data_dir).read("disruption_polls")
    first_run, second_run = (
        publish(responses_df, "disruptions", log, f"{tmp_path}/rejects")
        for _ in range(2)
    )
    assert first_run.n_sent > 0
    assert (second_run.n_sent, second_run.n_skipped) == (
        0,
        first_run.n_sent + first_run.n_skipped,
    )


def test_disruption_uses_polled_line_id_and_preserves_arrays(spark, log, tmp_path):
    stops = [{"naptanId": "S1", "commonName": "Mill Lane", "$type": "Stop"}]
    body = [
        {"category": "Live", "lastUpdate": iso_timestamp(-90), "affectedStops": stops},
        {"category": "Live", "lastUpdate": "", "affectedStops": []},
        {"category": "Live", "lastUpdate": "unknown"},
    ]
    result = publish(
        build_responses_df(spark, body), "disruptions", log, f"{tmp_path}/rejects"
    )
    rows = collect_records(result.messages)
    assert [row.event_ts for row in rows] == [at(-90), at(0), None]
    assert [json.loads(row.msg_value)["affected_stops"] for row in rows] == [
        stops,
        [],
        None,
    ]
    assert {row.line_id for row in rows} == {"amber"}


def test_reverting_to_earlier_content_counts_as_change(spark):
    responses_df = build_responses_df(
        spark, [line(10)], [line(10, 10)], [line(6, 9)], [line(9, 6)], [line(10)]
    )
    changes_df = status.detect_content_changes(
        polls.parse_polled_statuses(responses_df)
    )
    assert collect_rows(
        changes_df.select("poll_id", "n_statuses", "worst_severity", "seen_before")
    ) == [
        (0, 1, 10, False),
        (2, 2, 6, False),
        (4, 1, 10, True),
    ]


def test_rerun_does_not_duplicate_rejects(spark, log, tmp_path):
    for _ in range(2):
        publish(
            build_responses_df(spark, None, [7]), "status", log, f"{tmp_path}/rejects"
        )
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 2


def test_duplicate_json_key_keeps_element_and_uses_last_value(spark):
    session = spark.newSession()
    body = json.dumps([make_prediction_element(id=element_id) for element_id in "abc"])
    duplicate_key_body = body.replace(
        '"id": "b"', '"$type": 1, "$type": 2, "id": "first", "id": "b"'
    )
    accepted_df = polls.filter_accepted(
        polls.build_candidate_arrival_messages(
            build_responses_df(session, duplicate_key_body)
        )
    )
    assert collect_rows(accepted_df.select("id")) == [("a",), ("b",), ("c",)]

    nested_body = '[{"id": "amber", "lineStatuses": [{"statusSeverity": 1, "statusSeverity": 6}]}]'
    statuses_df = polls.parse_polled_statuses(build_responses_df(session, nested_body))
    assert collect_rows(statuses_df.select("status_severity")) == [(6,)]
