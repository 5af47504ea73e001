"""Recovery jobs that repair bronze tables after a bug or a killed batch."""

import logging
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftboard.functions.measures import total
from driftboard.functions.times import HOUR, floor_to, from_micros
from driftboard.jobs.compaction import record_replay
from driftboard.operators import messages
from driftboard.operators.joins import join_lookup
from driftboard.session import applied, concurrent_writer_settings
from driftboard.sources import listing, parquet, schemas, storage
from driftboard.sources.message_log import MessageLog
from driftboard.sources.schemas import MessageKind
from driftboard.sources.scratch import materialise

logger = logging.getLogger(__name__)

_PARTITION_COLUMNS = schemas.HOUR_PARTITION.names

# Segments in a table-relative file path: one directory per partition column, plus the file name.
_PATH_PARTS = len(_PARTITION_COLUMNS) + 1

# Each bronze file covers one hour, so a task copying this many files opens at most as many writers.
_FILES_PER_COPY = 8

# A replay materialises the parsed log as one file per contiguous range (a stretch). The task that
# writes out a range keeps one writer open per hour, up to _HOURS_PER_RUN.
_ROWS_PER_STRETCH = 100_000
_HOURS_PER_RUN = 16


def replay(
    spark: SparkSession,
    log: MessageLog,
    table: str,
    set_aside: str,
    kind: MessageKind = schemas.ARRIVAL,
    since: datetime | None = None,
) -> DataFrame:
    """Rebuild the bronze partitions covered by the retained log and return an hourly summary.

    The log is read as a batch, so checkpoints don't affect the starting offset. Rows with a null
    ``ingested_at`` are quarantined in ``set_aside`` with the invalid records, because the null
    partition spans the table's full history and can't be restored from the log. ``table`` must be
    a compacted or published table, not an active streaming sink.

    The log's oldest hour may have partly expired, so existing rows ingested before the first
    replayed row are preserved. Hours that start before ``since`` are not modified.
    """
    started_at = datetime.now(UTC)
    parsed_df = messages.parse_records(log.read(spark), kind)
    error_reason = F.coalesce("flaw", F.when(F.isnull("ingested_at"), "no_ingested_at"))
    parsed_df = parsed_df.withColumns(
        {
            "flaw": error_reason,
            "value_str": F.when(error_reason.isNotNull(), F.col("value_str")),
        }
    )
    snapshot_df = materialise(
        parsed_df, "replay", maxRecordsPerFile=str(_ROWS_PER_STRETCH)
    )

    valid_df = snapshot_df.filter(F.isnull("flaw")).select(*kind.fields.names)
    if since is not None:
        valid_df = valid_df.filter(floor_to("ingested_at", HOUR) >= since)
    replayed_df = messages.with_hour_partition(valid_df)
    rebuilt_df = replayed_df.unionByName(
        _snapshot_pre_replay_rows(replayed_df, table, kind)
    )
    hour_locality = _get_hour_locality(replayed_df)
    _overwrite_hour_partitions(rebuilt_df, table, hour_locality)
    partitions_df = _epoch_hours_to_partitions(spark, hour_locality.keys())
    record_replay(partitions_df, table, started_at)
    parquet.replace_table(messages.to_quarantine_rows(snapshot_df), set_aside)

    replaced_df = partitions_df.withColumn("replaced", F.lit(True))
    hourly_stats_df = (
        parquet.read(spark, table, kind.bronze)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("line_id").alias("n_lines"),
            F.max("event_ts").alias("max_event_ts"),
        )
    )
    return join_lookup(hourly_stats_df, replaced_df, _PARTITION_COLUMNS).fillna(
        False, ["replaced"]
    )


def _snapshot_pre_replay_rows(
    replayed_df: DataFrame, table: str, kind: MessageKind
) -> DataFrame:
    """Snapshot the existing rows in the oldest replayed hour that predate all replayed rows."""
    existing_df = parquet.read_or_empty(replayed_df.sparkSession, table, kind.bronze)
    (min_micros,) = replayed_df.agg(F.min(F.unix_micros("ingested_at"))).first()
    if min_micros is None:
        return existing_df.limit(0)
    cutoff = from_micros(min_micros)
    in_oldest_hour = (F.col("date") == cutoff.date()) & (F.col("hour") == cutoff.hour)
    return materialise(
        existing_df.filter(in_oldest_hour & (F.col("ingested_at") < cutoff)), "history"
    )


def _epoch_hour() -> Column:
    """Return a row's partition as epoch hours, which supports dates outside Python's range."""
    return F.unix_date("date").cast("bigint") * 24 + F.col("hour")


def _epoch_hours_to_partitions(
    spark: SparkSession, hour_numbers: Iterable[int]
) -> DataFrame:
    """Convert :func:`_epoch_hour` values to date and hour partition values."""
    hours_df = parquet.create_small_df(
        spark, list(zip(hour_numbers)), schemas.build_struct(n=schemas.BIGINT)
    )
    hour_starts_df = hours_df.select(
        F.timestamp_seconds(F.col("n") * 3600).alias("ingested_at")
    )
    return messages.with_hour_partition(hour_starts_df).select(*_PARTITION_COLUMNS)


def _get_hour_locality(replayed_df: DataFrame) -> dict[int, bool]:
    """Map each replayed epoch hour to whether its rows are co-located (8,760 entries per year).

    An hour is co-located if it spans few snapshot files relative to its row count and is among the
    largest hours in each of those files.
    """
    counts_df = replayed_df.groupBy(
        "_metadata.file_name", _epoch_hour().alias("number")
    ).count()
    rank_window = Window.partitionBy("file_name").orderBy(F.desc("count"), "number")
    counts_df = counts_df.withColumn("rank", F.row_number().over(rank_window))
    # An hour may start and end mid-file, but must fill half of each remaining file on average.
    spans_few_files = F.count("*") <= 2 + F.sum("count") / (_ROWS_PER_STRETCH / 2)
    is_top_ranked = F.max("rank") <= _HOURS_PER_RUN
    return dict(
        counts_df.groupBy("number").agg(spans_few_files & is_top_ranked).collect()
    )


def _overwrite_hour_partitions(
    rows: DataFrame, table: str, hour_locality: dict[int, bool]
) -> None:
    """Overwrite hour partitions, shuffling only those that would produce many small files.

    The log is appended in ingestion order, so most hours are already co-located.
    """
    spark = rows.sparkSession
    is_colocated = _epoch_hour().isin(
        [hour for hour, colocated in hour_locality.items() if colocated]
    )
    with applied(spark, concurrent_writer_settings(spark, max_files=1)):
        parquet.replace_partitions(rows.filter(is_colocated), table, _PARTITION_COLUMNS)
    if not all(hour_locality.values()):
        clustered_df = parquet.cluster_by(
            rows.filter(~is_colocated), _PARTITION_COLUMNS
        )
        parquet.replace_partitions(clustered_df, table, _PARTITION_COLUMNS)


def data_files(
    spark: SparkSession, table: str, kind: MessageKind = schemas.ARRIVAL
) -> DataFrame:
    """List every Parquet file in a streaming table with its row count and commit status.

    Empty or truncated files are reported with zero rows.
    """

    def relative_path(uri_column: str) -> Column:
        return F.substring_index(uri_column, "/", -_PATH_PARTS).alias("path")

    committed_df = listing.list_committed_files(spark, table)
    committed_df = committed_df.select(
        relative_path("uri"), F.lit(True).alias("committed")
    )
    # Read the date directories instead of the table root so that the scan bypasses the commit log.
    date_paths = [
        f"{table}/date={day}"
        for day in storage.list_partition_values(spark, table, "date")
    ]
    reader = spark.read.schema(kind.fields).option("ignoreCorruptFiles", True)
    rows = reader.parquet(
        *date_paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    row_counts_df = rows.groupBy(relative_path("_metadata.file_path")).agg(
        F.count("*").alias("n_rows")
    )
    partition_exprs = {
        field.name: F.regexp_extract("path", f"{field.name}=([^/]*)", 1).try_cast(
            field.dataType
        )
        for field in schemas.HOUR_PARTITION
    }
    return (
        listing.list_parquet_files(spark, table)
        .select(relative_path("uri"))
        .join(committed_df, "path", "left")
        .join(row_counts_df, "path", "left")
        .fillna({"committed": False, "n_rows": 0})
        .withColumns(partition_exprs)
        .select(*_PARTITION_COLUMNS, "path", "committed", "n_rows")
    )


def audit_orphans(
    spark: SparkSession,
    table: str,
    copy: str,
    report: str,
    kind: MessageKind = schemas.ARRIVAL,
) -> DataFrame:
    """Report a streaming table's uncommitted files and publish a copy without them.

    Spark ignores these orphan files, but tools that list the directory read duplicate rows. Orphans
    are recorded in ``report`` and are not deleted. Returns one row per hour.
    """
    files_df = materialise(data_files(spark, table, kind), "data-files")
    is_orphan = ~F.col("committed")
    orphans_df = parquet.replace_table(
        files_df.filter(is_orphan).drop("committed"), report
    )
    logger.info("%d orphan files in %s", orphans_df.count(), table)

    with applied(spark, concurrent_writer_settings(spark, max_files=_FILES_PER_COPY)):
        published_df = parquet.replace_table(
            parquet.read(spark, table, kind.bronze), copy, _PARTITION_COLUMNS
        )
    hourly_stats_df = files_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("n_rows").alias("n_listed"),
        total(F.when(~is_orphan, F.col("n_rows"))).alias("n_committed"),
        total(F.when(is_orphan, F.col("n_rows"))).alias("n_orphaned"),
        F.bool_or(is_orphan).alias("has_orphans"),
    )
    published_counts_df = published_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_published")
    )
    return join_lookup(hourly_stats_df, published_counts_df, _PARTITION_COLUMNS).fillna(
        0, ["n_published"]
    )
