"""Default Spark settings for streaming queries, applied unless already set on the session."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from driftboard.session import applied, is_single_machine, filter_unset_settings
from driftboard.sources import storage
from driftboard.sources.scratch import require_shared_storage

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Each state partition costs a task and a commit per batch, regardless of its row count.
ROWS_PER_STATE_PARTITION = 100_000

STATE_SETTINGS = {
    # RocksDB keeps state off the JVM heap, so state size isn't limited by memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    _CHANGELOG_CHECKPOINTING_KEY: "true",
    # Merge session windows before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Without Hadoop's native library, the default manager spawns subprocesses for each local rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def estimate_state_partitions(
    spark: SparkSession, rows_per_batch: int, at_least: int = 1
) -> int:
    """Estimate the state partition count for a batch size, capped at the session's count."""
    max_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    if (
        is_single_machine(spark)
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        max_partitions = spark.sparkContext.defaultParallelism
    return min(
        max_partitions,
        max(at_least, math.ceil(rows_per_batch / ROWS_PER_STATE_PARTITION)),
    )


def get_backlog_settings(
    spark: SparkSession, n_rows: int, n_batches: int
) -> dict[str, str]:
    """Return settings for a new stream that will process ``n_rows`` rows in ``n_batches`` batches.

    The session's shuffle partitions are sized for a whole table. With several batches, state
    partitions are sized for one batch instead, or the task count would grow with both the number
    of batches and the number of partitions.

    A large batch adds and evicts far more state than it retains. A restart would have to replay
    all of that from the changelog, so large batches use snapshot checkpointing instead.
    """
    rows_per_batch, settings = n_rows // n_batches, {}
    n_cores = spark.sparkContext.defaultParallelism
    if n_batches > 1:
        settings[SHUFFLE_PARTITIONS_KEY] = str(
            estimate_state_partitions(spark, rows_per_batch, at_least=n_cores)
        )
    if rows_per_batch >= n_cores * ROWS_PER_STATE_PARTITION:
        settings |= filter_unset_settings(
            spark, {_CHANGELOG_CHECKPOINTING_KEY: "false"}
        )
    return settings


@contextmanager
def stream_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Apply the defaults while a query starts and copies them, then restore the session config."""
    defaults = dict(STATE_SETTINGS)
    require_shared_storage(spark, checkpoint)
    if is_single_machine(spark):
        defaults |= LOCAL_DISK_SETTINGS if storage.is_local(spark, checkpoint) else {}
        # Each partition has its own state store, and they aren't coalesced as in a batch query.
        defaults[SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)

    with applied(spark, filter_unset_settings(spark, defaults)):
        yield
