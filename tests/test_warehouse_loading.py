import json

import pyarrow.parquet as pq
import pytest

from driftboard.jobs import end_to_end
from driftboard.jobs.file_load import FileLoader
from driftboard.jobs.gap_repair import repair_gaps
from driftboard.operators import warehouse
from driftboard.sources import parquet, schemas
from driftboard.sources.message_log import FolderLog
from tests import feed
from tests.comparison import assert_same_rows, collect_records, collect_rows
from tests.feed import make_board_row, deliver, frame, make_log_records, make_raw_rows


def die(*_):
    raise ConnectionError


def test_corrupt_files_do_not_block_others_and_load_once_restored(spark, tmp_path):
    rows_by_file = {
        name: [make_board_row(n)] * 2
        for n, name in enumerate(["a b", "cut", "empty", "holed"])
    }
    file_paths = {}
    for name in rows_by_file:
        deliver(tmp_path / "landing" / name, rows_by_file[name])
        (file_paths[name],) = (tmp_path / "landing" / name).iterdir()
    valid_bytes = {name: path.read_bytes() for name, path in file_paths.items()}
    # Deliberately corrupt three of the files.
    corrupt_bytes = {
        "cut": valid_bytes["cut"][:99],
        "empty": b"",
        "holed": bytes(99) + valid_bytes["holed"][99:],
    }
    loader = FileLoader(spark, f"{tmp_path}/landing", str(tmp_path), files_per_batch=3)

    def write_and_load(contents_by_file):
        for name, content in contents_by_file.items():
            file_paths[name].write_bytes(content)
        attempts = collect_records(loader.run())
        assert all(
            bool(row.first_error_message) == (row.status == "failed")
            for row in attempts
        )
        return [(row.load_no, row.status, row.row_count) for row in attempts]

    assert write_and_load(corrupt_bytes) == [(1, "loaded", 2)] + [(1, "failed", 0)] * 3
    assert write_and_load(valid_bytes) == [(2, "loaded", 2)] * 3
    assert write_and_load({}) == []
    expected_df = frame(spark, sum(rows_by_file.values(), []), schemas.ARRIVAL.fields)
    assert_same_rows(
        warehouse.unpack_raw_rows(loader.raw()).drop("loaded_at"), expected_df
    )
    loaded_files_df = (
        loader.history().filter("status = 'loaded'").select("file_name", "row_count")
    )
    assert collect_rows(loader.raw().groupBy("file_name").count()) == collect_rows(
        loaded_files_df
    )


def test_schema_mismatch_is_recorded_as_file_error(spark, tmp_path):
    landing_dir = deliver(
        tmp_path / "landing",
        [{"line_id": 7}],
        schemas.build_struct(line_id=schemas.INT),
    )
    (attempt,) = collect_records(FileLoader(spark, landing_dir, str(tmp_path)).run())
    assert attempt.first_error_message == "TypeError: line_id is stored as INT32"


def test_history_and_raw_table_stay_consistent_after_failed_load(
    spark, tmp_path, monkeypatch
):
    loader = FileLoader(
        spark, deliver(tmp_path / "landing", [make_board_row(0)]), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(parquet, "replace_table", die)
        loader.run()
    assert (loader.history().count(), loader.raw().count()) == (0, 0)
    loader.run()
    assert (loader.history().count(), loader.raw().count()) == (1, 1)


@pytest.mark.parametrize("form", ["text", "variant"])
def test_gap_repair_appends_only_missing_copies_and_is_idempotent(
    spark, tmp_path, form
):
    repeated_row = make_board_row(0.000001, station_name='Ünï "1"')
    surplus_row = make_board_row(0)
    undated_row = make_board_row(9, None, ingested_at=None, event_type="smoke_test")
    table_path = f"{tmp_path}/raw"
    existing_rows = [repeated_row, surplus_row, surplus_row]
    if form == "text":
        deliver(
            tmp_path / "raw", make_raw_rows(existing_rows, 60), schemas.RAW_TEXT_ROW
        )
    else:
        raw_df = warehouse.as_raw_rows(
            frame(spark, existing_rows, schemas.ARRIVAL.fields)
        )
        parquet.append(raw_df, table_path, schemas.RAW_PARTITION.names)
    records_df = frame(
        spark,
        make_log_records([*[repeated_row] * 3, surplus_row, undated_row, None]),
        schemas.LOG_RECORD,
    )

    result = repair_gaps(records_df, table_path)
    missing_df = frame(
        spark, [repeated_row, repeated_row, undated_row], schemas.ARRIVAL.fields
    )
    assert_same_rows(result.appended.drop("loaded_at"), missing_df)
    assert result.n_surplus == 1
    assert repair_gaps(records_df, table_path).appended.count() == 0
    assert spark.read.parquet(table_path).count() == 6


def test_repaired_rows_match_loader_json_format(spark, tmp_path):
    table_path = deliver(tmp_path / "raw", [], schemas.RAW_TEXT_ROW)
    repair_gaps(
        frame(
            spark, make_log_records([make_board_row(0.25, None)]), schemas.LOG_RECORD
        ),
        table_path,
    )
    fields = json.loads(spark.read.parquet(table_path).first().raw_json)
    assert list(fields) == sorted(fields) and "time_to_station" not in fields
    assert fields["event_ts"] == "2025-03-03 12:00:00.250000"


def test_publish_materialises_messages_without_typed_payload_columns(
    spark, tmp_path, monkeypatch
):
    original_materialise = end_to_end.materialise
    materialised_columns = set()

    def spy_materialise(df, label):
        materialised_columns.update(df.columns)
        return original_materialise(df, label)

    monkeypatch.setattr(end_to_end, "materialise", spy_materialise)
    responses_df = frame(
        spark, feed.polls([feed.make_prediction_element(), 7]), schemas.LINE_POLL
    )
    log = FolderLog(f"{tmp_path}/log")
    end_to_end._publish_new_responses(responses_df, log, str(tmp_path))
    assert (
        log.read(spark).count(),
        spark.read.parquet(f"{tmp_path}/rejects").count(),
    ) == (1, 1)
    assert "msg_value" in materialised_columns and materialised_columns.isdisjoint(
        schemas.ARRIVAL.payload.names
    )


def test_loader_writes_compact_zstd_files_and_preserves_session_config(spark, tmp_path):
    landing_dir = deliver(
        tmp_path / "landing",
        [make_board_row(0), make_board_row(feed.DAY_S), make_board_row(1)],
    )
    original_conf = spark.conf.getAll
    FileLoader(spark, landing_dir, str(tmp_path)).run()
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in tmp_path.glob("raw/**/*.parquet")
    ]
    actual = sorted(
        (group.num_rows, group.column(0).compression) for group in row_groups
    )
    assert actual == [(1, "ZSTD"), (2, "ZSTD")]
    assert spark.conf.getAll == original_conf
