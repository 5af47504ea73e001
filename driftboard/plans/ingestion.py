"""Plans for publishing API responses to message logs and ingesting the logs into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.jobs.publishing import publish
from driftboard.operators import audits, messages, polls
from driftboard.operators.joins import union_by_name
from driftboard.plans.inputs import read_table, lines
from driftboard.sources import schemas
from driftboard.sources.dataset import Dataset
from driftboard.sources.message_log import FolderLog
from driftboard.sources.scratch import materialise, new_scratch_path
from driftboard.streaming.bronze import LANDING_PACE, BronzeLanding

_ENDPOINT_BY_TABLE = {
    "arrival_polls": polls.ARRIVALS,
    "status_polls": polls.STATUS_ENDPOINT,
    "disruption_polls": polls.DISRUPTION_ENDPOINT,
}
_MESSAGE_KIND_BY_TABLE = {
    "arrival_topic": schemas.ARRIVAL,
    "status_topic": schemas.STATUS,
    "disruption_topic": schemas.DISRUPTION,
}


def _read_poll_responses(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, polls.Endpoint]]:
    return [
        (read_table(spark, data_dir, table), endpoint)
        for table, endpoint in _ENDPOINT_BY_TABLE.items()
    ]


def _publish_messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    root = new_scratch_path(spark, "publish")
    topic = _ENDPOINT_BY_TABLE[table].kind.topic
    responses = read_table(spark, data_dir, table)
    return publish(
        responses, topic, FolderLog(f"{root}/log"), f"{root}/rejects"
    ).messages


def _ingest_to_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    log = Dataset(spark, data_dir).log(table)
    landing = BronzeLanding.under(
        new_scratch_path(spark, "landing"), spark, log, _MESSAGE_KIND_BY_TABLE[table]
    )
    landing.run(LANDING_PACE.once())
    return landing.landed()


def publish_arrival_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each polled prediction as a JSON message keyed by line, and return the messages."""
    return _publish_messages(spark, data_dir, "arrival_polls")


def publish_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated line statuses and return them with counts of skipped duplicates."""
    return _publish_messages(spark, data_dir, "status_polls").drop(
        "msg_key", "msg_value"
    )


def publish_disruption_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated disruptions and return them with counts of skipped duplicates."""
    published_df = _publish_messages(spark, data_dir, "disruption_polls").drop(
        "msg_key", "msg_value"
    )
    return messages.with_route_and_stop_ids(published_df)


def poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected poll responses and elements, with the key that each is missing."""
    return union_by_name(
        *(
            polls.rejects(responses, endpoint)
            for responses, endpoint in _read_poll_responses(spark, data_dir)
        )
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily health per endpoint, including whether the poller requested known lines."""
    known_lines = lines(spark, data_dir)
    return union_by_name(
        *(
            polls.summarise_endpoint_health(responses, endpoint, known_lines)
            for responses, endpoint in _read_poll_responses(spark, data_dir)
        )
    )


def bronze_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrival log into hourly bronze partitions and return the bronze table."""
    return _ingest_to_bronze(spark, data_dir, "arrival_topic")


def bronze_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status log into hourly bronze partitions and return the bronze table."""
    return _ingest_to_bronze(spark, data_dir, "status_topic")


def bronze_disruptions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the disruption log into bronze and return it with nested routes and stops as ids."""
    return messages.with_route_and_stop_ids(
        _ingest_to_bronze(spark, data_dir, "disruption_topic")
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all three logs that bronze would quarantine, with the reason."""

    def build_topic_report(table: str, kind: schemas.MessageKind) -> DataFrame:
        quarantined_df = messages.get_quarantined_records(
            read_table(spark, data_dir, table), kind
        )
        return quarantined_df.select(F.lit(kind.topic).alias("topic"), "*")

    return union_by_name(
        *(
            build_topic_report(table, kind)
            for table, kind in _MESSAGE_KIND_BY_TABLE.items()
        )
    )


def message_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, null, mistyped and undeclared arrival message fields per schema version."""
    return audits.audit_message_contract(read_table(spark, data_dir, "arrival_topic"))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrival log records by partition and event type to reveal invalid records and skew."""
    return audits.count_event_types(read_table(spark, data_dir, "arrival_topic"))


def content_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each status and disruption message and flag duplicate content."""
    fingerprints = [
        messages.fingerprint_records(
            read_table(spark, data_dir, table), _MESSAGE_KIND_BY_TABLE[table]
        )
        for table in ("status_topic", "disruption_topic")
    ]
    return messages.flag_duplicates(
        materialise(union_by_name(*fingerprints), "fingerprints")
    )
