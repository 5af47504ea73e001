"""Keyed message logs backed by a Kafka topic or a Parquet directory with the same schema."""

import uuid
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.functions.times import (
    DAY,
    MILLISECOND,
    floor_to,
    start_of_day,
    is_on_day,
)
from driftboard.sources import parquet, schemas, storage

_KAFKA_SCHEME = "kafka://"


class MessageLog(Protocol):
    """An append-only log whose records have the columns of ``schemas.LOG_RECORD``."""

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the log is available to read."""

    def read(self, spark: SparkSession, day: date | None = None) -> DataFrame:
        """Read the retained records as a batch, optionally only those sent on one UTC day."""

    def read_stream(
        self, spark: SparkSession, max_records: int | None = None
    ) -> DataFrame:
        """Stream all retained and future records in micro-batches of about ``max_records``."""

    def spread(self, records: DataFrame) -> DataFrame:
        """Distribute each micro-batch of this log's records across all cores."""

    def append(self, messages: DataFrame) -> None:
        """Publish rows with ``msg_key`` and ``msg_value`` columns.

        A file-backed log uses ``ingested_at`` as the record timestamp. Spark's Kafka sink can't set
        timestamps, so Kafka records get the send time, and polls must be published promptly for
        daily reconciliation.
        """


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by an existing topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str

    def exists(self, spark: SparkSession) -> bool:
        return True

    def read(self, spark: SparkSession, day: date | None = None) -> DataFrame:
        options = self.read_options(spark, day=day)
        return filter_by_sent_date(
            from_kafka(spark.read.format("kafka").options(**options).load()), day
        )

    def read_stream(
        self, spark: SparkSession, max_records: int | None = None
    ) -> DataFrame:
        options = self.read_options(spark, max_records)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def spread(self, records: DataFrame) -> DataFrame:
        """Return the records unchanged; the connector already partitions them by offset range."""
        return records

    def append(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**options).save()

    def read_options(
        self,
        spark: SparkSession,
        max_records: int | None = None,
        day: date | None = None,
    ) -> dict[str, str]:
        """Build connector options to read from the earliest offset or the start of ``day``.

        Topics are keyed by line, so a hot partition is split across tasks by offset range. The
        broker resolves a day's offsets from its time index. The read extends through the following
        day because records can be appended out of timestamp order.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if max_records:
            options["maxOffsetsPerTrigger"] = str(max_records)
        if day is not None:
            del options["startingOffsets"]
            options["startingTimestamp"] = _epoch_millis(day)
            options["endingTimestamp"] = _epoch_millis(day + 2 * DAY)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return options


@dataclass(frozen=True)
class FolderLog:
    """A log backed by Parquet files. Streams read whole files, so batch sizes are approximate."""

    path: str
    partitions: int = 11
    records_per_file: int = 100_000

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, self.path)

    def read(self, spark: SparkSession, day: date | None = None) -> DataFrame:
        reader = spark.read.schema(schemas.LOG_RECORD).option(
            "recursiveFileLookup", True
        )
        return filter_by_sent_date(reader.parquet(self.path), day)

    def read_stream(
        self, spark: SparkSession, max_records: int | None = None
    ) -> DataFrame:
        max_files = max_records and max(1, max_records // self.records_per_file)
        return parquet.read_stream(spark, self.path, schemas.LOG_RECORD, max_files)

    def spread(self, records: DataFrame) -> DataFrame:
        """Range-partition a batch's few files by time, keeping each hour's records in few tasks.

        Logs too small to fill one file are not repartitioned, to avoid tiny output files.
        """
        spark = records.sparkSession
        if (
            self.read(spark).limit(self.records_per_file).count()
            < self.records_per_file
        ):
            return records
        n_cores = spark.sparkContext.defaultParallelism
        repartitioned = records.repartitionByRange(n_cores, "msg_ts", "msg_offset")
        # Range sampling rereads the batch, which inflates Spark's own input row count.
        return repartitioned.observe("input", F.count("*").alias("n_input"))

    def append(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Append the messages atomically in a subdirectory named ``batch_name`` or a UUID."""
        storage.make_dirs(messages.sparkSession, self.path)
        existing_records = self.read(messages.sparkSession)
        next_offset = existing_records.agg(
            F.coalesce(F.max("msg_offset") + 1, F.lit(0))
        ).first()[0]
        records = messages.select(
            (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
            F.pmod(F.hash("msg_key"), self.partitions).alias("msg_partition"),
            floor_to("ingested_at", MILLISECOND).alias("msg_ts"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
        )
        staging_path = (
            f"{storage.hidden_sibling_path(self.path, 'staging')}/{uuid.uuid4().hex}"
        )
        records.write.option("maxRecordsPerFile", self.records_per_file).parquet(
            staging_path
        )
        target_path = f"{self.path}/{batch_name or uuid.uuid4().hex}"
        storage.move_into_place(messages.sparkSession, staging_path, target_path)


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the log record schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def open_log(address: str) -> MessageLog:
    """Open a log from a ``kafka://host:port/topic`` URI or a file or directory path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderLog(address)
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and topic):
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {address}")
    return KafkaLog(servers, topic)


def filter_by_sent_date(records: DataFrame, day: date | None) -> DataFrame:
    """Return the records sent on a UTC day, or all records if ``day`` is None."""
    return records if day is None else records.filter(is_on_day("msg_ts", day))


def _epoch_millis(day: date) -> str:
    return str(int(start_of_day(day).timestamp()) * 1000)
