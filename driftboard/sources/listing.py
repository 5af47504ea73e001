"""File listings of directories and streaming commit logs, as DataFrames."""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.sources import parquet, schemas, storage
from driftboard.sources.scratch import new_scratch_path

_FILE_SCHEMA = schemas.build_struct(uri=schemas.STRING)
_WRITE_BATCH_SIZE = 100_000


def list_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``uri`` of every Parquet file under ``folder``, ignoring any commit log.

    Uses file listings because a scan would skip the empty files that killed tasks often leave.
    Lists one subdirectory (e.g. a date partition) at a time and writes the results in batches.
    """

    def iter_uris() -> Iterator[str]:
        options = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}
        reader = spark.read.schema(_FILE_SCHEMA).options(**options)
        for child in storage.list_dir(spark, folder):
            if not child.startswith(("_", ".")):
                yield from reader.parquet(f"{folder}/{child}").inputFiles()

    listing_path = new_scratch_path(spark, "listing")
    for uri_batch in batched(zip(iter_uris()), _WRITE_BATCH_SIZE):
        parquet.append(
            parquet.create_small_df(spark, uri_batch, _FILE_SCHEMA), listing_path
        )
    # Normalise URIs with no host: scan metadata uses one slash, while listings use three.
    uri = F.regexp_replace("uri", r"^(\w+):///", "$1:/").alias("uri")
    return parquet.read_or_empty(spark, listing_path, _FILE_SCHEMA).select(uri)


def list_committed_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``uri`` of every file in a streaming file sink's commit log."""
    if not storage.has_commit_log(spark, table):
        raise ValueError(f"{table} has no commit log")
    log_path = f"{table}/_spark_metadata"
    batch_files = {
        int(name.removesuffix(".compact")): name
        for name in storage.list_dir(spark, log_path)
        if name.removesuffix(".compact").isdigit()
    }
    # A compacted entry includes all earlier entries.
    last_compact_id = max(
        (batch_id for batch_id, name in batch_files.items() if not name.isdigit()),
        default=0,
    )
    # Spark's readers reject paths inside a commit log, so read copies of these few entries.
    scratch_path = new_scratch_path(spark, "commit-log")
    storage.make_dirs(spark, scratch_path)
    for batch_id, name in batch_files.items():
        if batch_id >= last_compact_id:
            storage.copy(spark, f"{log_path}/{name}", f"{scratch_path}/{name}")
    return spark.read.schema("path string").json(scratch_path).dropna().toDF("uri")
