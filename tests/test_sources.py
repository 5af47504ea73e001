import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from driftboard.sources import parquet, schemas, scratch, storage
from driftboard.sources.message_log import FolderLog, KafkaLog, from_kafka, open_log
from driftboard.sources.schemas import (
    BIGINT,
    BINARY,
    TIMESTAMP,
    INT,
    STRING,
    build_struct,
)
from tests.comparison import collect_rows
from tests.feed import DAY_S, NOON, at, frame


def test_open_log_resolves_kafka_uri_or_folder_path():
    assert open_log("kafka://a:9092,b:9092/arrivals") == KafkaLog(
        "a:9092,b:9092", "arrivals"
    )
    assert open_log("/data/log") == FolderLog("/data/log")
    with pytest.raises(ValueError):
        open_log("kafka://a:9092")


def test_kafka_log_reads_from_earliest_offset_or_start_of_day(spark):
    log = KafkaLog("broker:9092", "arrivals")
    stream_options = log.read_options(spark, max_records=500)
    assert (
        stream_options["startingOffsets"],
        stream_options["maxOffsetsPerTrigger"],
    ) == ("earliest", "500")
    day_options = log.read_options(spark, day=date(1970, 1, 2))
    assert (
        day_options["startingTimestamp"] == "86400000"
        and "startingOffsets" not in day_options
    )


def test_from_kafka_converts_connector_rows_to_log_records(spark):
    kafka_schema = build_struct(
        key=BINARY, value=BINARY, partition=INT, offset=BIGINT, timestamp=TIMESTAMP
    )
    row = {"key": b"k", "value": b"v", "partition": 3, "offset": 9, "timestamp": NOON}
    records_df = from_kafka(frame(spark, [row], kafka_schema))
    assert records_df.schema == schemas.LOG_RECORD
    assert collect_rows(records_df) == [(9, 3, NOON, b"k", b"v")]


def test_folder_log_partitions_by_key_with_increasing_offsets(spark, tmp_path):
    log = FolderLog(f"{tmp_path}/log")
    schema = build_struct(msg_key=STRING, msg_value=STRING, ingested_at=TIMESTAMP)
    for value, seconds in (("first", 0), ("second", DAY_S)):
        message = {"msg_key": "amber", "msg_value": value, "ingested_at": at(seconds)}
        log.append(frame(spark, [message], schema))
    first, second = collect_rows(log.read(spark))
    assert first[0] < second[0] and first[1] == second[1]
    assert collect_rows(log.read(spark, NOON.date()).select("msg_value")) == [
        (b"first",)
    ]


def test_replace_table_rejects_streaming_sink(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="commit log"):
        parquet.replace_table(spark.range(1), str(tmp_path))


def test_replace_table_preserves_existing_table_on_failure(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/table"
    original_move = storage.move_into_place
    parquet.replace_table(spark.range(3), path)

    def raise_connection_error(*_):
        raise ConnectionError

    def fail_staging_move(session, source, target):
        (raise_connection_error if ".staging" in source else original_move)(
            session, source, target
        )

    with pytest.raises(Exception, match="disk full"):
        parquet.replace_table(
            spark.range(1).filter(F.raise_error("disk full") > 0), path
        )
    with pytest.raises(ConnectionError):
        parquet.replace_table(spark.range(1), path, verify=raise_connection_error)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move_into_place", fail_staging_move)
        parquet.replace_table(spark.range(1), path)
    assert collect_rows(parquet.replace_table(spark.read.parquet(path), path)) == [
        (0,),
        (1,),
        (2,),
    ]


def test_materialise_writes_to_configured_shared_folder(spark):
    shared_root = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    files = scratch.materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(shared_root in path for path in files)


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_shared_root(spark)


def test_local_temp_folder_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    scratch.require_shared_storage(spark, "file:///mnt/share/working")
    with pytest.raises(RuntimeError, match="this machine alone"):
        scratch.require_shared_storage(spark, f"{tempfile.gettempdir()}/working")
