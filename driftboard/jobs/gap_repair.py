"""Backfill messages that are in the retained log but missing from the raw table."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.functions.measures import total
from driftboard.jobs.conservation import require_equal
from driftboard.operators import warehouse
from driftboard.operators.messages import parse_valid_messages
from driftboard.sources import parquet, schemas
from driftboard.sources.scratch import materialise

logger = logging.getLogger(__name__)

_FIELDS = schemas.ARRIVAL.fields.names

# Missing copies of a message are generated in chunks of this size to spread them across tasks.
_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class RepairResult:
    """The appended rows, read back from the table, and the count of table rows not in the log."""

    appended: DataFrame
    n_surplus: int


def repair_gaps(records_df: DataFrame, table: str) -> RepairResult:
    """Append missing copies of each valid message until the table has as many as the log.

    Rows are copies if all twenty fields match. Existing rows are never modified. Gaps are computed
    from the table itself, so the job is idempotent and safe to rerun after an interruption. It must
    not run while a stream is writing to the table.
    """
    spark = records_df.sparkSession
    now = datetime.now(UTC)
    raw_df = spark.read.parquet(table)
    expected_df = materialise(
        _with_signed_count(parse_valid_messages(records_df, schemas.ARRIVAL), 1),
        "logged-messages",
    )
    gaps_df = materialise(_diff_message_counts(expected_df, raw_df), "gaps")
    count_diff = F.col("n_copies")
    (n_surplus,) = gaps_df.agg(total(F.when(count_diff < 0, -count_diff))).first()

    chunks_df = gaps_df.filter(count_diff > 0).select(
        *_FIELDS,
        F.explode(F.sequence(count_diff, F.lit(1), F.lit(-_COPIES_PER_CHUNK))).alias(
            "left"
        ),
    )
    repeat_array = F.array_repeat(
        F.lit(0), F.least("left", F.lit(_COPIES_PER_CHUNK)).cast("int")
    )
    missing_df = (
        chunks_df.hint("rebalance")
        .withColumn("left", F.explode(repeat_array))
        .select(*_FIELDS)
    )
    to_raw_format = (
        warehouse.as_raw_texts
        if "raw_json" in raw_df.columns
        else warehouse.as_raw_rows
    )
    parquet.append(
        to_raw_format(missing_df, F.lit(now)),
        table,
        warehouse.list_date_partitions(raw_df),
    )

    appended_df = (
        spark.read.schema(raw_df.schema)
        .parquet(table)
        .filter(F.col("loaded_at") == now)
    )
    remaining_gaps_df = _diff_message_counts(gaps_df, appended_df).filter(
        count_diff > 0
    )
    require_equal("messages that are still lacking", 0, remaining_gaps_df.count())
    logger.info("%s is complete, and has %d rows that the log lacks", table, n_surplus)
    return RepairResult(warehouse.unpack_raw_rows(appended_df), n_surplus)


def _with_signed_count(messages_df: DataFrame, sign: int) -> DataFrame:
    return messages_df.select(*_FIELDS, F.lit(sign).cast("long").alias("n_copies"))


def _diff_message_counts(expected_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return messages whose counts differ, with ``n_copies`` as expected minus actual."""
    combined_df = expected_df.unionByName(
        _with_signed_count(warehouse.unpack_raw_rows(raw_df), -1)
    )
    net_counts_df = combined_df.groupBy(*_FIELDS).agg(
        F.sum("n_copies").alias("n_copies")
    )
    return net_counts_df.filter(F.col("n_copies") != 0)
