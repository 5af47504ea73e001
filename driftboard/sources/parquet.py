"""Helpers for reading, writing and replacing plain Parquet tables."""

import time
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftboard.sources import storage

_VERSION_FOLDERS = ("staging", "replaced")
_RECURSIVE_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, returning columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet."""
    return (
        read(spark, path, schema)
        if storage.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def get_backlog_size(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[int, int]:
    """Count the rows and files a new :func:`read_stream` would find, reading only footers."""
    df = spark.read.schema(schema).options(**_RECURSIVE_READ_OPTIONS).parquet(path)
    return df.count(), len(df.inputFiles())


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream from a Parquet directory or single file, reading each file once."""
    reader = spark.readStream.schema(schema).options(**_RECURSIVE_READ_OPTIONS)
    # The default would skip backfilled files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if storage.is_file(spark, path):
        # A file stream requires a directory or glob, so express the file path as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    verify: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace a table with a new version and read it back.

    The rows are written to a staging directory and passed to ``verify`` before the directories are
    swapped, so a failure leaves the old table intact and ``rows`` may be derived from it. The old
    version is kept in ``.<name>.replaced``.
    """
    spark = rows.sparkSession
    version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    _require_no_commit_log(spark, path)
    staging_path, backup_path = (
        f"{storage.hidden_sibling_path(path, suffix)}/{version}"
        for suffix in _VERSION_FOLDERS
    )
    rows.write.partitionBy(*partition_by).parquet(staging_path)
    if verify:
        verify(read(spark, staging_path, rows.schema))
    if storage.exists(spark, path):
        storage.move_into_place(spark, path, backup_path)
    try:
        storage.move_into_place(spark, staging_path, path)
    except BaseException:
        if storage.exists(spark, backup_path) and not storage.exists(spark, path):
            storage.move_into_place(spark, backup_path, path)
        raise
    return read(spark, path, rows.schema)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite and read back an intermediate table that its job can rebuild after a failure."""
    _overwrite(rows, path, partition_by, "static")
    return read(rows.sparkSession, path, rows.schema)


def append(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, which must not be a streaming file sink."""
    _require_no_commit_log(rows.sparkSession, path)
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``rows`` using dynamic partition overwrite."""
    _overwrite(rows, path, partition_by, "dynamic")


def cluster_by(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to reduce output files, splitting skewed partitions."""
    return rows.hint("rebalance", *partition_by)


def _require_no_commit_log(spark: SparkSession, path: str) -> None:
    if storage.has_commit_log(spark, path):
        raise ValueError(
            f"{path} is written by a stream, and a batch would bypass its commit log"
        )


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: str
) -> None:
    _require_no_commit_log(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    writer.partitionBy(*partition_by).parquet(path)
