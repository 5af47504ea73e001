"""Plans for monitoring warehouse completeness, freshness and load latency."""

from pyspark.sql import DataFrame, SparkSession

from driftboard.jobs.end_to_end import polls_to_arrivals
from driftboard.jobs.warehouse import repair_load_timestamps
from driftboard.operators import loads, messages, reconciliation, warehouse
from driftboard.operators.arrivals import SOURCE_FIELDS, arrivals_from_rows
from driftboard.plans.inputs import read_table
from driftboard.sources import schemas
from driftboard.sources.dataset import Dataset
from driftboard.sources.scratch import materialise, new_scratch_path


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check warehouse data freshness for each hour."""
    return loads.freshness_by_hour(Dataset(spark, data_dir).read("warehouse_raw"))


def load_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warehouse load latency in seconds per ingestion hour."""
    return loads.latency_by_hour(read_table(spark, data_dir, "warehouse_raw"))


def load_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw table with local-time load timestamps corrected, and list every load."""
    return repair_load_timestamps(
        read_table(spark, data_dir, "warehouse_raw"), new_scratch_path(spark, "raw")
    )


def reconcile_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log message counts with warehouse row counts by hour."""
    records = Dataset(spark, data_dir).read("arrival_topic")
    raw_df = read_table(spark, data_dir, "warehouse_raw")
    return reconciliation.reconcile_by_hour(records, raw_df).orderBy("hour_start")


def reconcile_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily log and warehouse totals and report possible causes of any mismatch."""
    records = read_table(spark, data_dir, "arrival_topic")
    return reconciliation.reconcile_daily_totals(
        records, read_table(spark, data_dir, "warehouse_raw")
    )


def reconcile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages missing from or duplicated in the warehouse, per five-minute window."""
    records = read_table(spark, data_dir, "arrival_topic")
    return reconciliation.reconcile_by_message(
        records, read_table(spark, data_dir, "warehouse_raw")
    )


def offset_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the accuracy of offset-based arrival log counts for each hour."""
    return reconciliation.audit_offset_counts(
        Dataset(spark, data_dir).read("arrival_topic")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage from log to windows and warehouse to detect silent data loss."""
    records = read_table(spark, data_dir, "arrival_topic")
    parsed_df = messages.parse_records(records, schemas.ARRIVAL, SOURCE_FIELDS)
    materialised_df = materialise(parsed_df.select("flaw", *SOURCE_FIELDS), "parsed")
    return reconciliation.count_rows_by_stage(
        materialised_df, Dataset(spark, data_dir).read("warehouse_raw")
    )


def engines_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals built from the log with those built in the warehouse."""
    records = read_table(spark, data_dir, "arrival_topic")
    prediction_rows = warehouse.to_prediction_rows(
        read_table(spark, data_dir, "warehouse_raw")
    )
    return reconciliation.compare_arrivals(
        arrivals_from_rows(
            messages.parse_valid_messages(records, schemas.ARRIVAL, SOURCE_FIELDS)
        ),
        warehouse.arrivals(warehouse.merge_predictions(prediction_rows)),
    )


def polls_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from polls to warehouse arrivals and return per-line counts by stage."""
    responses = read_table(spark, data_dir, "arrival_polls")
    return polls_to_arrivals(responses, new_scratch_path(spark, "end-to-end"))
