"""Persist and summarise the progress metrics that streams report for each completed batch."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.functions.measures import total
from driftboard.sources import schemas, storage
from driftboard.sources.schemas import BIGINT, DOUBLE, TIMESTAMP, STRING

BATCH_PROGRESS_SCHEMA = schemas.build_struct(
    stream_name=STRING,
    batch_id=BIGINT,
    n_input=BIGINT,
    n_written=BIGINT,
    n_dropped=BIGINT,
    watermark=TIMESTAMP,
    batch_s=DOUBLE,
    state_rows=BIGINT,
)

# The watermark Spark reports before a stream has processed any events.
_NO_WATERMARK = "1970-01-01T00:00:00.000Z"


@dataclass(frozen=True)
class BatchRecord:
    """Metrics for one micro-batch.

    ``n_dropped`` counts late rows at the stateful operators, after duplicates have been merged.
    """

    stream_name: str
    batch_id: int
    n_input: int
    n_written: int
    n_dropped: int
    watermark: str | None
    batch_s: float
    state_rows: int

    @classmethod
    def of(cls, stream_name: str, progress: dict) -> "BatchRecord":
        """Build a record from a Spark progress report."""
        watermark = progress.get("eventTime", {}).get("watermark")
        observed_counts = get_observed_counts(progress)
        return cls(
            stream_name,
            batch_id=progress["batchId"],
            n_input=observed_counts.get("n_input", progress["numInputRows"]),
            n_written=observed_counts.get("n_written", 0),
            n_dropped=sum(
                op["numRowsDroppedByWatermark"] for op in progress["stateOperators"]
            ),
            watermark=None if watermark == _NO_WATERMARK else watermark,
            batch_s=progress["durationMs"]["triggerExecution"] / 1000,
            state_rows=sum(op["numRowsTotal"] for op in progress["stateOperators"]),
        )

    def store(self, spark: SparkSession, checkpoint: str) -> None:
        """Write the record to the checkpoint directory; a replayed batch doesn't overwrite it."""
        path = f"{checkpoint}/progress/{self.batch_id}.json"
        storage.write_if_absent(spark, path, json.dumps(asdict(self)).encode())


def get_observed_counts(progress: dict) -> dict[str, int]:
    """Return the counts collected by a stream's ``observe`` calls for one batch."""
    observations = progress.get("observedMetrics", {}).values()
    return {name: count for metrics in observations for name, count in metrics.items()}


def read_progress(spark: SparkSession, *checkpoints: str) -> DataFrame:
    """Read the batch records stored under the given checkpoints."""
    progress_dirs = (f"{checkpoint}/progress" for checkpoint in checkpoints)
    existing_dirs = [path for path in progress_dirs if storage.exists(spark, path)]
    return spark.read.schema(BATCH_PROGRESS_SCHEMA).json(existing_dirs)


def summarise_progress(records: DataFrame) -> DataFrame:
    """Return each stream's totals, latest watermark, longest batch duration and peak state size."""
    return records.groupBy("stream_name").agg(
        *(total(name).alias(name) for name in ("n_input", "n_written", "n_dropped")),
        F.max("watermark").alias("watermark"),
        F.count("batch_id").alias("n_batches"),
        F.coalesce(F.max("batch_s"), F.lit(0.0)).alias("max_batch_s"),
        F.coalesce(F.max("state_rows"), F.lit(0)).alias("peak_state_rows"),
    )
