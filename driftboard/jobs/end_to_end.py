"""Run the full pipeline from polled predictions to warehouse arrivals and reconcile row counts."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.functions.measures import measured_delay
from driftboard.jobs import publishing, warehouse
from driftboard.jobs.conservation import require_equal
from driftboard.operators import polls
from driftboard.operators.joins import full_outer_join
from driftboard.operators.messages import with_json_fields
from driftboard.operators.warehouse import stage_raw_rows
from driftboard.sources import schemas, storage
from driftboard.sources.message_log import FolderLog
from driftboard.sources.scratch import materialise
from driftboard.streaming.bronze import (
    LANDING_PACE,
    LOADING_PACE,
    BronzeLanding,
    RawLoad,
)
from driftboard.streaming.runner import await_streams

_PUBLISHED_POLL_SCHEMA = schemas.build_struct(poll_id=schemas.BIGINT)

# Candidate message columns needed for rejects and the log. Typed fields come from the log later.
_REJECT_COLUMNS = ("poll_id", "item_no", "missing_key", "n_following")
_MESSAGE_COLUMNS = ("msg_key", "msg_value", "ingested_at")


def polls_to_arrivals(responses_df: DataFrame, root: str) -> DataFrame:
    """Process new responses through every table under ``root`` and return row counts per line.

    Responses are identified by ``poll_id`` and may arrive in any order, over any number of runs.
    The job fails unless every published message is either quarantined or loaded.
    """
    spark = responses_df.sparkSession
    log = FolderLog(f"{root}/log")
    _publish_new_responses(responses_df, log, root)
    bronze = BronzeLanding.under(root, spark, log, schemas.ARRIVAL)
    bronze.run(LANDING_PACE.once())
    raw_load = RawLoad(spark, bronze.table, f"{root}/raw", f"{root}/checkpoints/raw")
    await_streams(raw_load.start(LOADING_PACE.once()))
    predictions_df = warehouse.build_predictions(stage_raw_rows(raw_load.read()), root)
    arrivals_df = warehouse.build_arrivals(predictions_df, root)

    def count_by_line(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("line_id").agg(F.count("*").alias(count_column))

    line_id_field = schemas.ARRIVAL.fields["line_id"]
    message_keys_df = log.read(spark).select(
        F.col("msg_key").cast("string").alias("line_id")
    )
    counts_df = full_outer_join(
        ["line_id"],
        count_by_line(message_keys_df, "n_published"),
        count_by_line(
            with_json_fields(bronze.quarantined(), "value_str", [line_id_field]),
            "n_quarantined",
        ),
        count_by_line(stage_raw_rows(raw_load.read(), ["line_id"]), "n_loaded"),
        count_by_line(predictions_df, "n_predictions"),
        arrivals_df.groupBy("line_id").agg(
            F.count("*").alias("n_arrivals"),
            F.count_if("completed").alias("n_completed"),
            F.avg(measured_delay()).alias("avg_delay_s"),
        ),
    )
    report_df = materialise(counts_df.fillna(0, counts_df.columns[1:-1]), "line-counts")
    is_mismatch = F.col("n_published") != F.col("n_quarantined") + F.col("n_loaded")
    require_equal(
        "lines whose messages aren't all accounted for",
        0,
        report_df.filter(is_mismatch).count(),
    )
    return report_df


def _publish_new_responses(responses_df: DataFrame, log: FolderLog, root: str) -> None:
    """Publish each response once. A poll counts as published only when its batch is in the log."""
    spark = responses_df.sparkSession
    batch_id = uuid.uuid4().hex
    storage.make_dirs(spark, log.path)
    manifest_paths = [
        f"{root}/published_polls/{name}" for name in storage.list_dir(spark, log.path)
    ]
    published_df = spark.read.schema(_PUBLISHED_POLL_SCHEMA).parquet(*manifest_paths)
    unpublished_df = responses_df.join(published_df, "poll_id", "left_anti")
    if not unpublished_df.isEmpty():
        projected_df = polls.build_candidate_arrival_messages(unpublished_df).select(
            *_REJECT_COLUMNS, *_MESSAGE_COLUMNS
        )
        candidates_df = materialise(projected_df, "outbox")
        publishing.append_new_rejects(
            polls.get_rejected(candidates_df, polls.ARRIVALS), f"{root}/rejects"
        )
        unpublished_df.select("poll_id").write.parquet(
            f"{root}/published_polls/{batch_id}"
        )
        log.append(polls.filter_accepted(candidates_df), batch_id)
