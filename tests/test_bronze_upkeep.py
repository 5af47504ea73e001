from datetime import timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from driftboard.jobs import compaction, recovery
from driftboard.jobs.conservation import CountMismatchError
from driftboard.session import applied
from driftboard.sources import parquet, schemas, storage
from driftboard.sources.message_log import FolderLog
from tests.comparison import assert_same_rows, collect_rows
from tests.feed import (
    HOUR_S,
    NOON,
    as_json,
    at,
    make_board_row,
    deliver,
    make_log_records,
)

DAY = NOON.date()
NOON_FOLDER = f"date={DAY}/hour=12"
NEXT_FOLDER = f"date={DAY}/hour=13"
NULL_PARTITION_PATH = "date=__HIVE_DEFAULT_PARTITION__/hour=__HIVE_DEFAULT_PARTITION__"


@pytest.fixture
def bronze(tmp_path):
    table_path = tmp_path / "bronze"
    for _ in range(4):
        deliver(table_path / NOON_FOLDER, [make_board_row(0)] * 20)
        deliver(table_path / NEXT_FOLDER, [make_board_row(HOUR_S)])
        deliver(table_path / NULL_PARTITION_PATH, [make_board_row(0, ingested_at=None)])
    return table_path


@pytest.fixture
def compacted(tmp_path):
    return tmp_path / "compacted"


@pytest.fixture
def hourly_writes(spark, monkeypatch):
    """Record the row count of each hour-partitioned write and whether it sorts or shuffles."""
    writes = []
    original_partition_by = DataFrameWriter.partitionBy

    def record_write(writer, *columns):
        if columns:
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            rows_per_file_df = writer._df.groupBy(
                F.spark_partition_id().alias("task"), *columns
            ).count()
            task_stats = collect_rows(
                rows_per_file_df.groupBy("task").agg(F.count("*"), F.sum("count"))
            )
            # Spark falls back to sorting the remaining rows once a task has this many files open.
            max_writers = int(
                spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            )
            has_sort = "Sort" in plan or any(
                n_files >= max_writers for _, n_files, _ in task_stats
            )
            n_rows = sum(n_rows for *_, n_rows in task_stats)
            writes.append(
                SimpleNamespace(
                    sorts=has_sort, shuffles="Exchange" in plan, n_rows=n_rows
                )
            )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_write)
    return writes


def read_bronze_table(spark, table_path):
    return parquet.read(spark, str(table_path), schemas.ARRIVAL.bronze)


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(
    spark, bronze, compacted
):
    assert len(compaction.compact(spark, str(bronze), str(compacted))) == 3
    assert compaction.compact(spark, str(bronze), str(compacted)) == []
    deliver(bronze / NEXT_FOLDER, [make_board_row(HOUR_S + 1)])
    assert compaction.compact(spark, str(bronze), str(compacted)) == [(DAY, 13)]
    assert len(list(compacted.glob("*/*/*.parquet"))) == 3
    assert_same_rows(
        read_bronze_table(spark, compacted), read_bronze_table(spark, bronze)
    )


def test_compaction_skips_partitions_before_since_date(spark, bronze, compacted):
    tomorrow = at(24 * HOUR_S).date()
    assert compaction.compact(spark, str(bronze), str(compacted), since=tomorrow) == [
        (None, None)
    ]


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, bronze, compacted
):
    n_bytes = sum(path.stat().st_size for path in (bronze / NOON_FOLDER).iterdir())
    compaction.compact(
        spark, str(bronze), str(compacted), max_file_bytes=n_bytes // 2 + 1
    )
    assert len(list((compacted / NOON_FOLDER).glob("*.parquet"))) == 2
    assert_same_rows(
        read_bronze_table(spark, compacted), read_bronze_table(spark, bronze)
    )


def test_compaction_resumes_after_interruption(spark, bronze, compacted, monkeypatch):
    original_move_into_place = storage.move_into_place

    def fail_after_first_partition(*args):
        original_move_into_place(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move_into_place", fail_after_first_partition)
        compaction.compact(spark, str(bronze), str(compacted))
    assert len(compaction.compact(spark, str(bronze), str(compacted))) == 2
    assert_same_rows(
        read_bronze_table(spark, compacted), read_bronze_table(spark, bronze)
    )


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, bronze, compacted, monkeypatch
):
    monkeypatch.setattr(compaction, "_in_large_files", lambda df, *_: df.distinct())
    with pytest.raises(CountMismatchError):
        compaction.compact(spark, str(bronze), str(compacted))
    assert read_bronze_table(spark, compacted).count() == 0


def test_replay_overwrites_only_partitions_covered_by_log(spark, bronze, tmp_path):
    replayed_row = make_board_row(7, ingested_at=at(5))
    values = [replayed_row, replayed_row, make_board_row(9, ingested_at=None), None]
    log = FolderLog(
        deliver(tmp_path / "log", make_log_records(values), schemas.LOG_RECORD)
    )
    for _ in range(2):
        assert collect_rows(
            recovery.replay(spark, log, str(bronze), f"{tmp_path}/aside")
        ) == [
            (DAY, 12, 2, 1, at(7), True),
            (DAY, 13, 4, 1, at(HOUR_S), False),
            (None, None, 4, 1, at(0), False),
        ]
    reasons_df = spark.read.parquet(f"{tmp_path}/aside").select("reason")
    assert collect_rows(reasons_df) == [("empty",), ("no_ingested_at",)]


def test_replay_preserves_earlier_rows_in_oldest_replayed_partition(
    spark, bronze, tmp_path
):
    log = FolderLog(
        deliver(
            tmp_path / "log", make_log_records([make_board_row(7)]), schemas.LOG_RECORD
        )
    )
    for _ in range(2):
        report_df = recovery.replay(spark, log, str(bronze), f"{tmp_path}/aside")
        assert collect_rows(report_df)[0] == (DAY, 12, 81, 1, at(7), True)


def test_compaction_preserves_replayed_rows_and_appends_newer_rows(
    spark, bronze, compacted, tmp_path
):
    replayed_rows = [make_board_row(HOUR_S + i, vehicle_id="7") for i in range(3)]
    log = FolderLog(
        deliver(tmp_path / "log", make_log_records(replayed_rows), schemas.LOG_RECORD)
    )

    def compact_and_get_vehicle_ids():
        compaction.compact(spark, str(bronze), str(compacted))
        return collect_rows(
            read_bronze_table(spark, compacted).filter("hour = 13").select("vehicle_id")
        )

    assert compact_and_get_vehicle_ids() == [("042",)] * 4
    recovery.replay(spark, log, str(compacted), f"{tmp_path}/aside")
    assert compact_and_get_vehicle_ids() == [("7",)] * 3
    deliver(
        bronze / NEXT_FOLDER,
        [replayed_rows[2], make_board_row(HOUR_S + 9, vehicle_id="8")],
    )
    assert (
        compact_and_get_vehicle_ids()
        == compact_and_get_vehicle_ids()
        == [("7",)] * 3 + [("8",)]
    )


def test_replay_can_skip_partition_partially_outside_log_retention(
    spark, bronze, tmp_path
):
    values = [make_board_row(3000), make_board_row(HOUR_S)]
    log = FolderLog(
        deliver(tmp_path / "log", make_log_records(values), schemas.LOG_RECORD)
    )
    oldest_retained = at(3000).replace(tzinfo=timezone.utc)
    report_df = recovery.replay(
        spark, log, str(bronze), f"{tmp_path}/aside", since=oldest_retained
    )
    assert collect_rows(report_df.select("hour", "n_rows")) == [
        (12, 80),
        (13, 1),
        (None, 4),
    ]


def test_compaction_task_size_stays_bounded_as_partition_count_grows(
    spark, tmp_path, monkeypatch
):
    for hour_offset in range(3 * spark.sparkContext.defaultParallelism):
        ingested_at = at(hour_offset * HOUR_S)
        deliver(
            tmp_path / f"date={ingested_at.date()}/hour={ingested_at.hour}",
            [make_board_row(0)] * 5,
        )
    monkeypatch.setattr(compaction, "_ROWS_PER_TASK", 10)
    partition_stats = compaction._collect_partition_stats(
        spark, str(tmp_path), schemas.ARRIVAL, None
    )
    bronze_df = spark.read.schema(schemas.ARRIVAL.bronze).parquet(str(tmp_path))
    repartitioned_df = compaction._in_large_files(
        bronze_df, partition_stats, compaction.MAX_FILE_BYTES
    )
    task_sizes = [
        size
        for _, size in collect_rows(
            repartitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (max(task_sizes), sum(task_sizes)) == (10, 5 * len(partition_stats))


def test_compaction_avoids_sort_with_many_small_partitions(
    spark, bronze, compacted, hourly_writes
):
    deliver(
        bronze / NOON_FOLDER,
        [make_board_row(0)] * 100 * spark.sparkContext.defaultParallelism,
    )
    for hour_offset in range(85):
        ingested_at = at(hour_offset * HOUR_S)
        deliver(
            bronze / f"date={ingested_at.date()}/hour={ingested_at.hour}",
            [make_board_row(0)],
        )
    original_conf = spark.conf.getAll
    compaction.compact(spark, str(bronze), str(compacted))
    deliver(bronze / NEXT_FOLDER, [make_board_row(HOUR_S)])
    compaction.compact(spark, str(bronze), str(compacted))

    assert [write.sorts for write in hourly_writes] == [False] * 3
    assert len(list(compacted.glob("*/*/*.parquet"))) == 86
    assert spark.conf.getAll == original_conf


def test_compaction_limits_rows_read_per_task(spark, tmp_path, monkeypatch):
    for _ in range(12):
        deliver(tmp_path / "bronze" / NOON_FOLDER, [make_board_row(0)] * 5)
    task_sizes = []
    original_in_large_files = compaction._in_large_files

    def record_task_sizes(df, *args):
        task_sizes.extend(
            size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
        )
        return original_in_large_files(df, *args)

    monkeypatch.setattr(compaction, "_ROWS_PER_TASK", 12)
    monkeypatch.setattr(compaction, "_in_large_files", record_task_sizes)
    with applied(spark, {"spark.sql.files.minPartitionNum": "1"}):
        compaction.compact(spark, f"{tmp_path}/bronze", f"{tmp_path}/compacted")
    assert max(task_sizes) <= 12 and sum(task_sizes) == 60


def test_compaction_preserves_null_empty_and_duplicate_rows(spark, bronze, compacted):
    edge_case_rows = [
        make_board_row(0, None, line_id=None),
        make_board_row(0, line_id=""),
        {},
    ] * 2
    for partition_path in (NOON_FOLDER, NULL_PARTITION_PATH):
        deliver(bronze / partition_path, edge_case_rows)
    deliver(bronze / f"date={DAY}/hour=14", [])
    assert len(compaction.compact(spark, str(bronze), str(compacted))) == 3
    assert_same_rows(
        read_bronze_table(spark, compacted), read_bronze_table(spark, bronze)
    )


def replay_values(spark, values, table_path):
    log = FolderLog(
        deliver(table_path.parent / "log", make_log_records(values), schemas.LOG_RECORD)
    )
    return recovery.replay(spark, log, str(table_path), f"{table_path.parent}/aside")


def test_replay_shuffles_only_fragmented_partitions(
    spark, compacted, hourly_writes, monkeypatch
):
    monkeypatch.setattr(recovery, "_ROWS_PER_STRETCH", 10)
    report_df = replay_values(
        spark, ([make_board_row(0)] * 9 + [make_board_row(HOUR_S)]) * 4, compacted
    )
    assert collect_rows(report_df.select("hour", "n_rows", "replaced")) == [
        (12, 36, True),
        (13, 4, True),
    ]
    assert [(write.shuffles, write.n_rows) for write in hourly_writes] == [
        (False, 36),
        (True, 4),
    ]
    assert len(list((compacted / NEXT_FOLDER).glob("*.parquet"))) == 1


@pytest.mark.parametrize("n_hours, n_moved", [(10, 0), (50, 34)])
def test_ordered_replay_shuffles_or_sorts_only_partitions_beyond_open_file_limit(
    spark, compacted, hourly_writes, n_hours, n_moved
):
    replay_values(
        spark,
        [make_board_row(hour_offset * HOUR_S) for hour_offset in range(n_hours)],
        compacted,
    )
    assert (
        sum(write.n_rows for write in hourly_writes if write.shuffles or write.sorts)
        == n_moved
    )
    assert len(list(compacted.glob("date=*/*/*.parquet"))) == n_hours


@pytest.mark.parametrize("n_files", [1, 3])
def test_replay_preserves_edge_case_rows_from_single_or_multiple_files(
    spark, bronze, tmp_path, n_files
):
    # Synthetic edge cases: a row in the wrong hour partition and an ingestion time in the year 10000.
    deliver(bronze / NOON_FOLDER, [make_board_row(-HOUR_S)])
    far_future_row = {**make_board_row(0), "ingested_at": "9999-12-31T23:30:00-05:00"}
    values = [
        make_board_row(7, line_id=None),
        make_board_row(7, line_id=""),
        as_json(far_future_row),
        None,
        "",
    ]
    for _ in range(n_files):
        log = FolderLog(
            deliver(tmp_path / "log", make_log_records(values), schemas.LOG_RECORD)
        )
    for _ in range(2):
        report_df = recovery.replay(spark, log, str(bronze), f"{tmp_path}/aside")
        assert collect_rows(
            report_df.select(F.year("date"), "hour", "n_rows", "n_lines", "replaced")
        ) == [
            (2025, 12, 81 + 2 * n_files, 2, True),
            (2025, 13, 4, 1, False),
            (10000, 4, n_files, 1, True),
            (None, None, 4, 1, False),
        ]


def test_replay_of_empty_log_overwrites_no_partitions(spark, bronze):
    report_df = replay_values(spark, [], bronze)
    assert collect_rows(report_df.select("n_rows", "replaced")) == [
        (4, False),
        (4, False),
        (80, False),
    ]
