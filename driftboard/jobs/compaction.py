"""Compact the small files that streaming writes to bronze into fewer, larger files.

The output goes to a separate table because the stream's commit log references the small files by
name. The source is never modified, so a failure cannot lose data, and an hour is recompacted only
if its row count differs between the two tables. A partition rebuilt by a replay takes precedence
over the source, so it only receives rows from files that landed after the replay.
"""

import logging
import math
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.jobs.conservation import require_equal
from driftboard.operators.joins import join_lookup
from driftboard.session import applied, concurrent_writer_settings
from driftboard.sources import parquet, schemas, storage
from driftboard.sources.schemas import MessageKind

logger = logging.getLogger(__name__)

MAX_FILE_BYTES = 256 * 2**20

# Small partitions share a task up to this limit. Rows are far larger in a shuffle than in a file.
_ROWS_PER_TASK = 250_000

# A task keeps one file open per hourly partition, and each open file buffers several megabytes.
_HOURS_PER_TASK = 8

_PARTITION_COLUMNS = schemas.HOUR_PARTITION.names
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAYOUT_SCHEMA = schemas.build_struct(
    schemas.HOUR_PARTITION, first_task=schemas.INT, n_files=schemas.INT
)
_REPLAY_SCHEMA = schemas.build_struct(
    schemas.HOUR_PARTITION, replayed_at=schemas.TIMESTAMP
)

HourPartition = tuple[date | None, int | None]


@dataclass(frozen=True)
class PartitionStats:
    """File, byte and row counts for one hourly partition."""

    n_files: int
    n_bytes: int
    n_rows: int


def get_partition_stats(
    spark: SparkSession, table: str, kind: MessageKind = schemas.ARRIVAL
) -> DataFrame:
    """Return file, byte and row counts per hourly partition without reading any data columns."""
    return (
        spark.read.schema(kind.bronze)
        .parquet(table)
        .groupBy(*_PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("file_size").alias("n_bytes"),
            F.sum("count").alias("n_rows"),
        )
    )


def compact(
    spark: SparkSession,
    source: str,
    destination: str,
    kind: MessageKind = schemas.ARRIVAL,
    since: date | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> list[HourPartition]:
    """Compact new and changed partitions of ``source`` and return the partitions rewritten.

    Partitions dated before ``since`` are pruned, which keeps scheduled runs cheap.
    """
    storage.make_dirs(spark, destination)
    replayed_hours = _backfill_replayed_partitions(
        spark, source, destination, kind, since
    )
    destination_stats = _collect_partition_stats(spark, destination, kind, since)
    source_stats = _collect_partition_stats(spark, source, kind, since)
    pending_hours = {
        hour: stats
        for hour, stats in source_stats.items()
        if hour not in destination_stats
        or (
            destination_stats[hour].n_rows != stats.n_rows
            and hour not in replayed_hours
        )
    }
    if not pending_hours:
        return []

    staging_path = (
        f"{storage.hidden_sibling_path(destination, 'staging')}/{uuid.uuid4().hex}"
    )
    source_df = spark.read.schema(kind.bronze).parquet(source)
    settings = _rewrite_settings(spark, source_stats)
    with applied(spark, settings):
        _in_large_files(source_df, pending_hours, max_file_bytes).write.partitionBy(
            *_PARTITION_COLUMNS
        ).parquet(staging_path)

    staged_counts = {
        hour: stats.n_rows
        for hour, stats in _collect_partition_stats(
            spark, staging_path, kind, since
        ).items()
    }
    for hour, stats in pending_hours.items():
        require_equal(
            f"rows in {_partition_path(hour)}", stats.n_rows, staged_counts.get(hour)
        )

    for hour in pending_hours.keys() - destination_stats.keys():
        partition_dir = _partition_path(hour)
        storage.move_into_place(
            spark, f"{staging_path}/{partition_dir}", f"{destination}/{partition_dir}"
        )
    if stale_hours := {
        hour: pending_hours[hour]
        for hour in pending_hours.keys() & destination_stats.keys()
    }:
        staged_df = spark.read.schema(kind.bronze).parquet(staging_path)
        replacement_df = _in_large_files(staged_df, stale_hours, max_file_bytes)
        with applied(spark, settings):
            parquet.replace_partitions(replacement_df, destination, _PARTITION_COLUMNS)

    logger.info(
        "%d hours compacted, %d of them again", len(pending_hours), len(stale_hours)
    )
    return list(pending_hours)


def record_replay(rows: DataFrame, table: str, started_at: datetime) -> None:
    """Record the partitions of ``rows`` as replayed so that compaction does not overwrite them."""
    replayed_hours_df = (
        rows.select(*_PARTITION_COLUMNS)
        .distinct()
        .withColumn("replayed_at", F.lit(started_at))
    )
    parquet.append(replayed_hours_df, _replay_log_path(table))


def _replay_log_path(table: str) -> str:
    return f"{table.rstrip('/')}/_notes/replays"


def _backfill_replayed_partitions(
    spark: SparkSession,
    source: str,
    destination: str,
    kind: MessageKind,
    since: date | None,
) -> set[HourPartition]:
    """Append missing rows that landed after a replay, and return all replayed partitions."""
    replay_log_df = parquet.read_or_empty(
        spark, _replay_log_path(destination), _REPLAY_SCHEMA
    )
    latest_replays_df = replay_log_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.max("replayed_at").alias("replayed_at")
    )
    replayed_hours = {(row.date, row.hour) for row in latest_replays_df.collect()}
    if days := [day for day, _ in replayed_hours if since is None or day >= since]:
        date_filter = F.col("date").isin(days)
        source_df = spark.read.schema(kind.bronze).parquet(source).filter(date_filter)
        post_replay_df = (
            source_df.withColumn("landed_at", F.col("_metadata.file_modification_time"))
            .join(F.broadcast(latest_replays_df), _PARTITION_COLUMNS)
            .filter(F.col("landed_at") > F.col("replayed_at"))
            .select(*kind.bronze.names)
        )
        if not post_replay_df.isEmpty():
            existing_df = parquet.read(spark, destination, kind.bronze).filter(
                date_filter
            )
            missing_df = post_replay_df.exceptAll(existing_df)
            parquet.append(
                parquet.cluster_by(missing_df, _PARTITION_COLUMNS),
                destination,
                _PARTITION_COLUMNS,
            )
    return replayed_hours


def build_compaction_report(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Return hourly control totals for arrivals, with file counts before and after compaction."""
    before_df = get_partition_stats(spark, source).select(
        *_PARTITION_COLUMNS, F.col("n_files").alias("files_before")
    )
    control_columns = ("n_rows", "min_event_ts", "max_event_ts", "sum_tts")
    after_df = (
        spark.read.schema(schemas.ARRIVAL.bronze)
        .parquet(destination)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("event_ts").alias("min_event_ts"),
            F.max("event_ts").alias("max_event_ts"),
            F.sum("time_to_station").alias("sum_tts"),
            F.count_distinct("_metadata.file_name").alias("files_after"),
        )
    )
    report_df = join_lookup(after_df, before_df, _PARTITION_COLUMNS)
    return report_df.select(
        *_PARTITION_COLUMNS, *control_columns, "files_before", "files_after"
    )


def _collect_partition_stats(
    spark: SparkSession, table: str, kind: MessageKind, since: date | None
) -> dict[HourPartition, PartitionStats]:
    """Collect hourly partition stats to the driver: 8,760 entries a year at any data volume."""
    stats_df = get_partition_stats(spark, table, kind)
    if since is not None:
        stats_df = stats_df.filter(F.isnull("date") | (F.col("date") >= since))
    return {
        (day, hour): PartitionStats(*counts)
        for day, hour, *counts in stats_df.collect()
    }


def _partition_path(hour: HourPartition) -> str:
    values = (_NULL_PARTITION if value is None else value for value in hour)
    return "/".join(
        f"{name}={value}" for name, value in zip(_PARTITION_COLUMNS, values)
    )


def _rewrite_settings(
    spark: SparkSession, hours: dict[HourPartition, PartitionStats]
) -> dict[str, str]:
    """Size input splits by row count, since a task feeding a wide shuffle buffers all its input."""
    n_bytes = sum(stats.n_bytes for stats in hours.values())
    n_rows = sum(stats.n_rows for stats in hours.values())
    return concurrent_writer_settings(
        spark, max_bytes=math.ceil(_ROWS_PER_TASK * n_bytes / n_rows)
    )


def _in_large_files(
    rows: DataFrame, hours: dict[HourPartition, PartitionStats], max_file_bytes: int
) -> DataFrame:
    """Filter to ``hours`` and repartition so that each task writes one file per assigned hour.

    Rows are assigned to files by a hash of their source position, so duplicates do not cause skew
    and task retries are deterministic. Rows are not sorted, because sorting a full file would take
    gigabytes of memory.
    """
    spark = rows.sparkSession
    n_rows = sum(stats.n_rows for stats in hours.values())
    rows_per_task = min(
        _ROWS_PER_TASK, math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    )
    layout = []
    n_tasks = 0
    remaining_capacity = 0
    n_hours = 0
    for hour, stats in hours.items():
        n_files = min(stats.n_files, math.ceil(stats.n_bytes / max_file_bytes))
        if (
            n_files > 1
            or stats.n_rows > remaining_capacity
            or n_hours == _HOURS_PER_TASK
        ):
            n_tasks = n_tasks + n_files
            remaining_capacity = rows_per_task
            n_hours = 0
        remaining_capacity = remaining_capacity - stats.n_rows
        n_hours = n_hours + 1
        layout.append((*hour, n_tasks - n_files, n_files))

    days = {day for day, _ in hours}
    date_filter = F.col("date").isin(list(days - {None})) | (
        F.isnull("date") & F.lit(None in days)
    )
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    task_id = F.col("first_task") + F.pmod("position", "n_files")
    assigned_df = join_lookup(
        rows.filter(date_filter).withColumn("position", position_hash),
        F.broadcast(parquet.create_small_df(spark, layout, _LAYOUT_SCHEMA)),
        _PARTITION_COLUMNS,
        "inner",
    )
    return assigned_df.repartitionById(n_tasks, task_id.cast("int")).select(
        *rows.columns
    )
