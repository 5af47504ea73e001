"""Reconciliation checks between the message log and the warehouse."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import is_valid_prediction, is_unattributable, total
from driftboard.functions.times import HOUR, floor_to, is_on_day, utc_date
from driftboard.operators import reliability
from driftboard.operators.arrivals import ARRIVAL_COLUMNS, arrivals_from_rows
from driftboard.operators.joins import full_outer_join, union_by_name
from driftboard.operators.messages import parse_valid_messages, get_quarantined_records
from driftboard.operators.warehouse import prune_receipt_partitions, stage_raw_rows
from driftboard.sources import schemas
from driftboard.sources.message_log import filter_by_sent_date

# The composite key that identifies an arrival message.
_MESSAGE_KEY = (
    *rules.PREDICTION_KEY,
    "ingested_at",
    "platform_name",
    "time_to_station",
)


def _filter_by_receipt_date(messages: DataFrame, day: date | None) -> DataFrame:
    received = messages.filter(F.isnotnull("ingested_at"))
    return received if day is None else received.filter(is_on_day("ingested_at", day))


def reconcile_by_hour(
    records: DataFrame, raw: DataFrame, day: date | None = None
) -> DataFrame:
    """Compare log record counts by hour sent with warehouse row counts by hour received."""
    sent = filter_by_sent_date(records, day).select(
        F.col("msg_ts").alias("at"), F.lit(1).alias("sent")
    )
    received = _filter_by_receipt_date(
        stage_raw_rows(prune_receipt_partitions(raw, day), ["ingested_at"]), day
    )
    loaded = received.select(F.col("ingested_at").alias("at"), F.lit(1).alias("loaded"))
    return (
        union_by_name(sent, loaded)
        .groupBy(floor_to("at", HOUR).alias("hour_start"))
        .agg(F.count("sent").alias("n_topic"), F.count("loaded").alias("n_warehouse"))
        .withColumn("diff", F.col("n_topic") - F.col("n_warehouse"))
    )


def reconcile_daily_totals(
    records: DataFrame, raw: DataFrame, day: date | None = None
) -> DataFrame:
    """Check that daily totals match exactly, for one day or for the full date range of the data.

    Quarantined records and log expiry are reported as possible causes, but a mismatch still fails.
    """
    hourly_counts = reconcile_by_hour(records, raw, day).withColumn(
        "day", utc_date("hour_start")
    )
    quarantined = get_quarantined_records(
        filter_by_sent_date(records, day), schemas.ARRIVAL
    )
    dfs = [hourly_counts, quarantined.select(utc_date("msg_ts").alias("day"), "reason")]
    if day is not None:
        dfs.append(records.sparkSession.range(1).select(F.lit(day).alias("day")))
    daily_counts = (
        union_by_name(*dfs)
        .groupBy(F.col("day").alias("day_with_data"))
        .agg(
            *(total(name).alias(name) for name in ("n_topic", "n_warehouse", "diff")),
            F.count_if(F.col("diff") != 0).cast("int").alias("n_hours_off"),
            F.count("reason").alias("n_quarantined"),
        )
    )
    totals_match = F.col("diff") == 0
    return _fill_missing_days(daily_counts).withColumns(
        {
            "source_expired": (F.col("n_topic") == 0) & (F.col("n_warehouse") > 0),
            "verdict": F.when(totals_match, "OK").otherwise("MISMATCH"),
            "exit_code": F.when(totals_match, 0).otherwise(1),
        }
    )


def _fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Fill gaps in the date range with zero-count rows."""
    data_date = F.col("day_with_data")
    fill_end = F.coalesce(
        F.date_sub(F.lead(data_date).over(Window.orderBy(data_date)), 1), data_date
    )
    count_cols = [
        F.when(F.col("day") == data_date, F.col(name)).otherwise(0).alias(name)
        for name in daily_counts.columns[1:]
    ]
    date_ranges = daily_counts.withColumn("days", F.sequence(data_date, fill_end))
    return date_ranges.withColumn("day", F.explode("days")).select("day", *count_cols)


def reconcile_by_message(
    records: DataFrame, raw: DataFrame, day: date | None = None
) -> DataFrame:
    """Count valid messages missing or surplus in the warehouse, per five-minute receipt window.

    Comparing by message key stops a skipped file and a duplicate load from cancelling out, as they
    can in the totals. Windows with ``n_missing`` above 0 need to be reloaded.
    """
    sent, loaded = F.col("sent"), F.col("loaded")
    combined = union_by_name(
        parse_valid_messages(records, schemas.ARRIVAL, _MESSAGE_KEY).withColumn(
            "sent", F.lit(1)
        ),
        stage_raw_rows(prune_receipt_partitions(raw, day), _MESSAGE_KEY).withColumn(
            "loaded", F.lit(1)
        ),
    )
    return (
        _filter_by_receipt_date(combined, day)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.count(sent).alias("sent"), F.count(loaded).alias("loaded"))
        .groupBy(floor_to("ingested_at", rules.WINDOW_LENGTH).alias("window_start"))
        .agg(
            F.sum(sent).alias("n_topic"),
            F.sum(loaded).alias("n_warehouse"),
            total(F.when(sent > loaded, sent - loaded)).alias("n_missing"),
            total(F.when(loaded > sent, loaded - sent)).alias("n_surplus"),
        )
    )


def audit_offset_counts(records: DataFrame) -> DataFrame:
    """Compare the log's actual hourly record counts with counts derived from offsets.

    A broker can count without reading records by subtracting the first offset at or after an
    hour's start from the first at or after its end. Offset gaps and out-of-order records make that
    count inaccurate, and ``overcount`` reports the error.
    """
    hour = floor_to("msg_ts", HOUR).alias("hour_start")
    desc_window = Window.partitionBy("msg_partition").orderBy(F.desc("hour_start"))
    log_end_offset = F.max("last_offset").over(Window.partitionBy("msg_partition")) + 1
    start_offset = F.min("first_offset").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.min("first_offset").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        records.groupBy("msg_partition", hour)
        .agg(
            F.count("*").alias("n_records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn(
            "n_by_offsets", F.coalesce(end_offset, log_end_offset) - start_offset
        )
        .groupBy("hour_start")
        .agg(*(F.sum(name).alias(name) for name in ("n_records", "n_by_offsets")))
        .withColumn("overcount", F.col("n_by_offsets") - F.col("n_records"))
    )


def reconcile_summary_totals(
    arrivals: DataFrame, summaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Check that each summary table's totals match the arrival counts for each UTC day.

    Each summary must have the columns ``day``, ``n_total`` and ``n_completed``.
    """
    count_cols = ("n_total", "n_completed")
    daily_counts = arrivals.groupBy(utc_date("last_event_seen").alias("day")).agg(
        F.count("*").alias("n_arrivals"),
        F.count_if("completed").alias("n_arrivals_completed"),
    )
    expected_totals = daily_counts.withColumn(
        "summary", F.explode(F.lit(list(summaries)))
    )
    summary_totals = [
        summary_df.groupBy(F.lit(summary_name).alias("summary"), "day").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        for summary_name, summary_df in summaries.items()
    ]
    totals_match = F.struct("n_arrivals", "n_arrivals_completed") == F.struct(
        *count_cols
    )
    joined = full_outer_join(["summary", "day"], expected_totals, *summary_totals)
    return joined.fillna(0).withColumn("conserved", totals_match)


def count_rows_by_stage(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the records, rows, predictions, arrivals and windows at each pipeline stage.

    ``parsed`` holds the arrival log's parsed records, including invalid ones; it is read twice.
    """
    is_valid = F.isnull("flaw")
    n_unattributable = F.count_if(is_valid & is_unattributable())
    n_valid_predictions = F.count_if(is_valid & is_valid_prediction())
    ingest_counts = parsed.agg(
        F.count("*").alias("topic"),
        F.count_if(is_valid).alias("bronze"),
        F.count("flaw").alias("quarantine"),
        n_unattributable.alias("unattributable"),
        n_valid_predictions.alias("kept"),
        (F.count_if(is_valid) - n_unattributable - n_valid_predictions).alias("other"),
    )
    transform_counts = (
        reliability.with_window(arrivals_from_rows(parsed.filter(is_valid)))
        .groupBy("window_start", *reliability.LINE_STATION_KEY)
        .agg(
            F.sum("n_predictions").alias("predictions"),
            F.count("*").alias("arrivals"),
            F.count_if("completed").alias("completed"),
        )
        .agg(
            *(
                total(name).alias(name)
                for name in ("predictions", "arrivals", "completed")
            ),
            F.count("*").alias("windows"),
        )
    )
    load_counts = raw.agg(F.count("*").alias("warehouse"))
    stage_counts = (ingest_counts, transform_counts, load_counts)
    return union_by_name(
        *(df.unpivot([], df.columns, "stage", "n") for df in stage_counts)
    )


def compare_arrivals(
    log_arrivals: DataFrame, warehouse_arrivals: DataFrame
) -> DataFrame:
    """Compare the arrivals built from the log and from the warehouse by arrival key."""
    value_cols = [name for name in ARRIVAL_COLUMNS if name not in rules.ARRIVAL_KEY]
    log, warehouse = F.col("log"), F.col("warehouse")
    outcome = (
        F.when(warehouse.isNull(), "log_only")
        .when(log.isNull(), "warehouse_only")
        .when(log == warehouse, "equal")
        .otherwise("different")
    )
    return full_outer_join(
        rules.ARRIVAL_KEY,
        log_arrivals.select(*rules.ARRIVAL_KEY, F.struct(*value_cols).alias("log")),
        warehouse_arrivals.select(
            *rules.ARRIVAL_KEY, F.struct(*value_cols).alias("warehouse")
        ),
    ).select(
        *rules.ARRIVAL_KEY,
        outcome.alias("outcome"),
        log["n_predictions"].alias("log_predictions"),
        warehouse["n_predictions"].alias("warehouse_predictions"),
        log["delay_s"].alias("log_delay_s"),
        warehouse["delay_s"].alias("warehouse_delay_s"),
    )
