"""Load landed files into the warehouse, recording every attempt in a per-file load history.

Unlike the streaming load, this job skips unreadable files, records them and retries them on the
next run. Files are processed in batches. A batch's rows become visible only after its history is
written, so the two tables stay consistent if a run is interrupted.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.jobs.conservation import require_equal
from driftboard.operators import warehouse
from driftboard.session import applied, small_task_settings
from driftboard.sources import parquet, schemas, storage
from driftboard.sources.listing import list_parquet_files
from driftboard.sources.schemas import BIGINT, TIMESTAMP, INT, STRING
from driftboard.sources.scratch import materialise

logger = logging.getLogger(__name__)

LOADED, FAILED = "loaded", "failed"

LOAD_ATTEMPT_SCHEMA = schemas.build_struct(
    load_no=INT,
    file_name=STRING,
    tried_at=TIMESTAMP,
    status=STRING,
    row_count=BIGINT,
    first_error_message=STRING,
)
_RAW_ROW_SCHEMA = schemas.build_struct(
    schemas.RAW_VARIANT_ROW, file_name=STRING, batch=INT
)

# The Parquet physical types that are compatible with each Spark type.
_PARQUET_PHYSICAL_TYPES = {
    INT: {"INT32"},
    STRING: {"BYTE_ARRAY"},
    TIMESTAMP: {"INT64", "INT96"},
}
_PHYSICAL_TYPES_BY_COLUMN = {
    field.name: _PARQUET_PHYSICAL_TYPES[field.dataType]
    for field in schemas.ARRIVAL.fields
}


@dataclass(frozen=True)
class FileLoader:
    """Loads new files from ``landing`` into the ``raw`` and ``history`` tables under ``root``."""

    spark: SparkSession
    landing: str
    root: str
    files_per_batch: int = 10_000

    def run(self) -> DataFrame:
        """Attempt to load every file not yet loaded, and return this run's history rows."""
        history_df = self.history()
        load_no = (history_df.agg(F.max("load_no")).first()[0] or 0) + 1
        loaded_df = history_df.filter(F.col("status") == LOADED).select(
            F.col("file_name").alias("uri")
        )
        pending_df = list_parquet_files(self.spark, self.landing).join(
            loaded_df, "uri", "left_anti"
        )
        pending_df = materialise(pending_df, "due-files")
        n_batches = math.ceil(pending_df.count() / self.files_per_batch)
        for batch_index in range(n_batches):
            batch = pending_df.filter(
                F.pmod(F.xxhash64("uri"), n_batches) == batch_index
            ).collect()
            self._load_batch(load_no, [row.uri for row in batch])
        return self.history().filter(F.col("load_no") == load_no)

    def history(self) -> DataFrame:
        """Return the load history, with one row per load and attempted file."""
        return parquet.read_or_empty(
            self.spark, f"{self.root}/history", LOAD_ATTEMPT_SCHEMA
        )

    def raw(self) -> DataFrame:
        """Return the rows of committed batches, each with its source ``file_name``."""
        raw_df = parquet.read_or_empty(self.spark, f"{self.root}/raw", _RAW_ROW_SCHEMA)
        return raw_df.filter(F.col("batch") < self._next_batch()).drop("batch")

    def _next_batch(self) -> int:
        return len(
            storage.list_partition_values(self.spark, f"{self.root}/history", "batch")
        )

    def _load_batch(self, load_no: int, uris: list[str]) -> None:
        partition_dir = f"batch={self._next_batch()}"
        now = datetime.now(UTC)
        results = dict.fromkeys(uris, (0, "the file is empty")) | _validate_files(
            self.spark, uris
        )
        valid_paths = [
            unquote(uri) for uri, (_, error) in results.items() if error is None
        ]
        source_df = self.spark.read.schema(schemas.ARRIVAL.fields).parquet(*valid_paths)
        file_name = F.col("_metadata.file_path").alias("file_name")
        raw_df = warehouse.as_raw_rows(source_df, F.lit(now), file_name)
        partition_columns = schemas.RAW_PARTITION.names
        codec_settings = {"spark.sql.parquet.compression.codec": warehouse.RAW_CODEC}
        with applied(self.spark, small_task_settings(self.spark) | codec_settings):
            written_df = parquet.overwrite_table(
                raw_df, f"{self.root}/raw/{partition_dir}", partition_columns
            )
        require_equal(
            "rows loaded",
            sum(n_rows for n_rows, _ in results.values()),
            written_df.count(),
        )

        attempts = [
            (load_no, uri, now, FAILED if error else LOADED, n_rows, error)
            for uri, (n_rows, error) in results.items()
        ]
        history_df = parquet.create_small_df(
            self.spark, attempts, LOAD_ATTEMPT_SCHEMA
        ).coalesce(1)
        parquet.replace_table(history_df, f"{self.root}/history/{partition_dir}")
        logger.info(
            "load %d: %d of %d files loaded", load_no, len(valid_paths), len(uris)
        )


def _validate_files(
    spark: SparkSession, uris: list[str]
) -> dict[str, tuple[int, str | None]]:
    """Return each file's row count or error. Spark could only skip or partly load a bad file."""

    def validate_and_count_rows(content: pa.Buffer) -> int:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        for column in parquet_file.schema:
            if (
                column.path in _PHYSICAL_TYPES_BY_COLUMN
                and column.physical_type not in _PHYSICAL_TYPES_BY_COLUMN[column.path]
            ):
                raise TypeError(f"{column.path} is stored as {column.physical_type}")
        return sum(map(len, parquet_file.iter_batches(use_threads=False)))

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["uri"], batch["content"]):
                try:
                    n_rows, error = validate_and_count_rows(content.as_buffer()), ""
                except (pa.ArrowException, OSError, TypeError) as exc:
                    n_rows, error = 0, f"{type(exc).__name__}: {exc}"
                yield pa.record_batch(
                    {"uri": [uri], "n_rows": [n_rows], "error": [error]}
                )

    files_df = spark.read.format("binaryFile").load(list(map(unquote, uris)))
    contents_df = files_df.select(F.col("_metadata.file_path").alias("uri"), "content")
    results = contents_df.mapInArrow(
        validate_batches, "uri string, n_rows long, error string"
    ).collect()
    return {uri: (n_rows, error or None) for uri, n_rows, error in results}
