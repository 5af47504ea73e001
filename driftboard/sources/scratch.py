"""Scratch directories on shared storage that survives executor loss."""

import functools
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from driftboard.session import is_single_machine
from driftboard.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="driftboard-", ignore_cleanup_errors=True)


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """On a cluster, raise if ``folder`` is in the driver's local temp directory.

    Any other path on a mounted disk is assumed to be a network share.
    """
    if not is_single_machine(spark):
        temp_dir = storage.qualify_path(spark, Path(tempfile.gettempdir()).as_uri())
        if f"{storage.qualify_path(spark, folder)}/".startswith(f"{temp_dir}/"):
            raise RuntimeError(
                f"{folder} is on this machine alone, but all executors need it"
            )


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory; only local sessions fall back to a temp directory."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder := configured_dir or spark.sparkContext.getCheckpointDir():
        require_shared_storage(spark, folder)
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(_get_process_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(frame: DataFrame, label: str, **writer_options: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics for choosing downstream join strategies.
    """
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.options(**writer_options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
