"""Publish polled API responses as messages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.functions.measures import total
from driftboard.operators import messages, polls
from driftboard.sources import parquet, schemas
from driftboard.sources.message_log import MessageLog
from driftboard.sources.scratch import materialise

logger = logging.getLogger(__name__)

# Statuses and disruptions rarely change between polls, so they are deduplicated by content.
_DEDUPLICATED_TOPICS = {
    "status": (polls.STATUS_ENDPOINT, polls.status_messages),
    "disruptions": (polls.DISRUPTION_ENDPOINT, polls.disruption_messages),
}


@dataclass(frozen=True)
class PublishResult:
    """The published messages, their count, and the number of duplicates skipped."""

    messages: DataFrame
    n_sent: int
    n_skipped: int


def publish(
    responses_df: DataFrame, topic: str, log: MessageLog, rejects_path: str
) -> PublishResult:
    """Publish a batch of responses to ``log`` and append rejected records to ``rejects_path``.

    Every prediction is published; statuses and disruptions are deduplicated against the log.
    Messages are materialised before publishing, so a retried task resends the same messages.
    """
    if topic == schemas.ARRIVAL.topic:
        result, rejected_df = _prepare_prediction_messages(responses_df)
    else:
        result, rejected_df = _prepare_deduplicated_messages(responses_df, topic, log)
    append_new_rejects(rejected_df, rejects_path)
    log.append(result.messages)
    logger.info(
        "%s: %d messages sent, %d repeats skipped",
        topic,
        result.n_sent,
        result.n_skipped,
    )
    return result


def append_new_rejects(rejected_df: DataFrame, path: str) -> None:
    """Append rejected records not already stored at ``path``, so that reruns are idempotent."""
    existing_df = parquet.read_or_empty(
        rejected_df.sparkSession, path, rejected_df.schema
    )
    parquet.append(
        rejected_df.join(existing_df, ["source", "poll_id", "item_no"], "left_anti"),
        path,
    )


def _prepare_prediction_messages(
    responses_df: DataFrame,
) -> tuple[PublishResult, DataFrame]:
    """Build messages and rejects from one parse, since predictions are the bulk of the feed."""
    candidates_df = materialise(
        polls.build_candidate_arrival_messages(responses_df), "outbox"
    )
    accepted_df = polls.filter_accepted(candidates_df)
    return PublishResult(accepted_df, accepted_df.count(), 0), polls.get_rejected(
        candidates_df, polls.ARRIVALS
    )


def _prepare_deduplicated_messages(
    responses_df: DataFrame, topic: str, log: MessageLog
) -> tuple[PublishResult, DataFrame]:
    spark = responses_df.sparkSession
    endpoint, build_distinct_messages = _DEDUPLICATED_TOPICS[topic]
    empty_df = parquet.create_empty_df(spark, schemas.LOG_RECORD)
    logged_df = log.read(spark) if log.exists(spark) else empty_df
    flagged_df = messages.flag_already_logged(
        build_distinct_messages(responses_df), logged_df, endpoint.kind
    )
    candidates_df = materialise(flagged_df, "outbox")
    is_logged = F.col("is_logged")
    counts = candidates_df.agg(
        F.count_if(~is_logged), total("n_skipped") + F.count_if(is_logged)
    ).first()
    unpublished_df = candidates_df.filter(~is_logged).drop("is_logged")
    return PublishResult(unpublished_df, *counts), polls.rejects(responses_df, endpoint)
