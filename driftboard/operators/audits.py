"""Read-only data quality audits for log records and warehouse rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.json_text import parse_object_entries
from driftboard.functions.measures import total
from driftboard.operators import warehouse
from driftboard.operators.messages import parse_records
from driftboard.sources import schemas


def count_event_types(records: DataFrame) -> DataFrame:
    """Count arrival log records by partition and event type, with their share of the total."""
    total_count = records.agg(F.count("*")).scalar()
    return (
        parse_records(records, schemas.ARRIVAL, fields=())
        .groupBy("msg_partition", "event_type")
        .agg(F.count("*").alias("n_records"))
        .withColumn("share", F.try_divide("n_records", total_count))
    )


def audit_message_contract(records: DataFrame) -> DataFrame:
    """Count missing, null and wrong-type values in arrival messages by schema version and field."""
    contract = schemas.ARRIVAL
    declared_fields = contract.fields.names
    integer_fields = [
        field.name for field in contract.fields if field.dataType == schemas.INT
    ]
    field_type_counts = (
        parse_records(records, contract, ["schema_version"])
        .filter(F.isnull("flaw"))
        .select("schema_version", F.inline(parse_object_entries(F.col("value_str"))))
        .groupBy(
            "schema_version", "key", F.schema_of_variant("value").alias("json_type")
        )
        .agg(F.count("*").alias("n"))
    )

    # Every valid message has event_type, so its count is the message total for the version. Explode
    # those rows across all declared fields so that fields absent from every message are reported.
    is_event_type = F.col("key") == "event_type"
    fields = F.when(is_event_type, F.lit(declared_fields)).otherwise(F.array("key"))
    field = F.col("field")
    json_type = F.col("json_type")
    is_present = field == F.col("key")
    is_null = json_type == "VOID"
    declared_type = F.when(field.isin(integer_fields), "BIGINT").when(
        field.isin(declared_fields), "STRING"
    )
    role = (
        F.when(field.isin(sorted(contract.optional)), "optional")
        .when(field.isin(declared_fields), "required")
        .otherwise("undeclared")
    )

    def count_messages_where(condition):
        return total(F.when(is_present & condition, F.col("n")))

    return (
        field_type_counts.withColumn("field", F.explode(fields))
        .groupBy("schema_version", "field")
        .agg(
            count_messages_where(F.lit(True)).alias("n_present"),
            count_messages_where(is_null).alias("n_null"),
            count_messages_where(~is_null & (json_type != declared_type)).alias(
                "n_wrong_type"
            ),
        )
        .withColumn(
            "n_messages", F.max("n_present").over(Window.partitionBy("schema_version"))
        )
        .select(
            "schema_version",
            "field",
            role.alias("role"),
            "n_messages",
            (F.col("n_messages") - F.col("n_present")).alias("n_missing"),
            "n_null",
            "n_wrong_type",
        )
    )


def find_duplicate_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Find duplicate raw rows and classify the cause as a source duplicate, a reload or both.

    Rows are compared by fingerprint to avoid shuffling the raw text.
    """
    n_rows = F.col("n_rows")
    n_loads = F.col("n_loads")
    cause = F.when(n_loads == 1, "source_repeat").when(n_loads == n_rows, "reloaded")
    return (
        warehouse.stage_raw_rows(raw_df, ["line_id"])
        .groupBy("row_fingerprint", "line_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("loaded_at").alias("n_loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(n_rows > 1)
        .withColumn("cause", cause.otherwise("both"))
    )


def find_unknown_lines(raw_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Find warehouse line IDs that are missing from the ``lines`` reference table."""
    return (
        warehouse.stage_raw_rows(raw_df, ["line_id", "event_ts"])
        .filter(F.isnotnull("line_id"))
        .groupBy("line_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .join(lines, "line_id", "left_anti")
    )


def find_countdown_violations(raw_df: DataFrame) -> DataFrame:
    """Find warehouse rows whose expected arrival differs from event time plus countdown."""
    fields = (*rules.PREDICTION_KEY, "time_to_station", "expected_arrival")
    violations = warehouse.stage_raw_rows(raw_df, fields).filter(
        warehouse.is_countdown_violation()
    )
    offset = warehouse.countdown_offset().alias("off_s")
    return violations.select("row_fingerprint", *fields, "loaded_at", offset)
