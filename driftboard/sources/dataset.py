"""The feed's tables, stored in a single directory as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftboard.sources import parquet, schemas
from driftboard.sources.message_log import FolderLog

TABLE_SCHEMAS = {
    "board_rows": schemas.ARRIVAL.fields,
    "arrival_topic": schemas.LOG_RECORD,
    "status_topic": schemas.LOG_RECORD,
    "disruption_topic": schemas.LOG_RECORD,
    "warehouse_raw": schemas.RAW_TEXT_ROW,
    "arrival_polls": schemas.LINE_POLL,
    "status_polls": schemas.MODE_POLL,
    "disruption_polls": schemas.LINE_POLL,
    "transit_lines": schemas.LINE,
}


@dataclass(frozen=True)
class Dataset:
    """Readers for the tables under ``folder``; each may be a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return parquet.read(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def log(self, table: str) -> FolderLog:
        """Open a topic table as a message log."""
        return FolderLog(self.path(table))
