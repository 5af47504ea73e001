"""SparkSession creation and configuration for this library's jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Percentile buffers of whole seconds are small, so delay the fallback to sort aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs and micro-batches repeat the same stages. These three settings let them share compiled
    # code, which each stream would otherwise regenerate in its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# The feed is highly repetitive, so its rows are 20 to 70 times larger in memory than on disk.
_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

# Leaves headroom above the 32 files a task can read under these size limits.
_MAX_OPEN_FILES = 40


def build_session(
    app_name: str = "driftboard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it.

    The defaults only affect performance and storage: results are the same in any session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Whether all executors run on this machine, and so share its disk."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if original_values[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep tasks small and skip the sort before a partitioned write.

    Session size limits that are already lower are left unchanged.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_settings = {
        key: str(limit)
        for key, limit in _SIZE_LIMITS.items()
        if parse_bytes(spark.conf.get(key)) > limit
    }
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    return size_settings | filter_unset_settings(spark, writer_settings)


def concurrent_writer_settings(
    spark: SparkSession,
    max_bytes: int = _SIZE_LIMITS[_MAX_PARTITION_BYTES_KEY],
    max_files: int = 32,
) -> dict[str, str]:
    """Return settings that let a task keep one writer open per partition instead of sorting.

    Each task reads at most ``max_bytes`` and ``max_files``. Unlike :func:`small_task_settings`,
    this never allows more small files per task than the session's existing limit.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    task_bytes, open_cost = (
        parse_bytes(spark.conf.get(key))
        for key in (_MAX_PARTITION_BYTES_KEY, _OPEN_COST_KEY)
    )
    n_bytes = min(max_bytes, task_bytes)
    open_cost_ratio = max(1 / max_files, open_cost / task_bytes)
    size_settings = {
        _MAX_PARTITION_BYTES_KEY: str(n_bytes),
        _OPEN_COST_KEY: str(math.ceil(n_bytes * open_cost_ratio)),
    }
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    return size_settings | filter_unset_settings(spark, writer_settings)
