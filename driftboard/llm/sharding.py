"""Assignment of documents to shards of nearly equal byte size, co-locating identical texts.

The largest differencing method is sequential, so it runs on blocks of groups. Groups are bucketed
into size tiers, which are assigned from largest to smallest. Within a tier all blocks run in
parallel, each starting from its share of the imbalance left by the larger tiers. Small groups thus
balance out large ones, as they would in a single pass over all groups, while only one total per
shard is collected to the driver.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard.llm.batches import to_utf8_bytes
from driftboard.llm.differencing import largest_differencing
from driftboard.llm.frames import assign_salted_buckets, salted_key, unique_column_name
from driftboard.sources.scratch import materialise

# Storage overhead per document: a length prefix.
RECORD_OVERHEAD_BYTES = 8

# Sizes in a tier differ by less than this factor, and a block has twice as many groups per shard.
# So even a tier's largest group is at most half of what its block contributes to a shard.
TIER_RATIO = 256
BLOCK_GROUPS_PER_SHARD = 2 * TIER_RATIO

# Each shard's slots are numbered in this many independent ranges.
_N_RANGES = 1024


def stored_size(text: Column | str) -> Column:
    """Return a document's size in a shard in bytes, including the record overhead."""
    return F.octet_length(to_utf8_bytes(text)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame, n_shards: int, block_groups_per_shard: int = BLOCK_GROUPS_PER_SHARD
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within the shard.

    Identical texts share a shard, and a null text is treated as empty. A group larger than the
    average shard gets its own shard, and the remaining shards are balanced. Slots follow a hash of
    text and id, so a shard is read in pseudorandom order. Duplicate rows and rows with a null id
    each get a slot. Input order and partitioning never affect the shard, and affect slots only in a
    shard where one row has so many duplicates that several tasks must number them.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, got {n_shards}")
    bucket_col = unique_column_name(docs, "cell")
    assignment_col = unique_column_name(docs, "place")
    # Hash collisions are harmless: they only put different texts in the same shard.
    bucket_key = salted_key(F.xxhash64(to_utf8_bytes("text")), "doc_id")
    n_bytes = F.sum(stored_size("text")).alias("bytes")
    bucketed_docs, buckets = assign_salted_buckets(
        docs, bucket_col, bucket_key, n_bytes
    )
    buckets = buckets.withColumnRenamed(bucket_col, "cell").withColumn(
        "group", F.col("cell.key")
    )
    groups = buckets.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    group_shards = _assign_group_shards(
        groups, n_shards, n_shards * block_groups_per_shard
    )

    assignments = _with_first_slot(buckets.join(group_shards, "group")).select(
        F.col("cell").alias(bucket_col),
        F.struct("shard", "first_slot").alias(assignment_col),
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_col).orderBy("doc_id")) - 1
    )
    return (
        bucketed_docs.join(assignments, bucket_col)
        .withColumn("shard", F.col(assignment_col)["shard"])
        .withColumn("slot", F.col(assignment_col)["first_slot"] + index_in_bucket)
        .drop(bucket_col, assignment_col)
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory per shard, with slots sorted across files in name order.

    A large shard is split across tasks. ``sharded_docs`` is read twice, so it should be materialised.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _assign_group_shards(
    groups: DataFrame, n_shards: int, groups_per_block: int
) -> DataFrame:
    """Assign each ``group`` to a ``shard``, balancing the total ``bytes`` per shard."""
    # Tiers start at the minimum record size, so the smallest has enough groups to balance the shards.
    tier_expr = F.floor(
        F.log(float(TIER_RATIO), F.col("bytes") / RECORD_OVERHEAD_BYTES)
    )
    tiered_groups = materialise(groups.withColumn("tier", tier_expr), "groups")
    tier_stats = (
        tiered_groups.groupBy("tier").agg(F.count("*"), F.sum("bytes")).collect()
    )
    shard_bytes = np.zeros(n_shards, np.int64)
    assignments = [tiered_groups.select("group", F.lit(0).alias("shard")).limit(0)]
    for tier, n_groups, n_bytes in sorted(tier_stats, reverse=True):
        groups_in_tier = tiered_groups.filter(F.col("tier") == tier)
        imbalance_per_byte = (shard_bytes - shard_bytes.min()) / n_bytes
        tier_shards = _assign_tier_shards(
            groups_in_tier, -(-n_groups // groups_per_block), imbalance_per_byte
        )
        for shard, added_bytes in tier_shards.groupBy("shard").sum("bytes").collect():
            shard_bytes[shard] += added_bytes
        assignments.append(tier_shards.select("group", "shard"))
    return reduce(DataFrame.union, assignments)


def _assign_tier_shards(
    groups: DataFrame, n_blocks: int, imbalance_per_byte: np.ndarray
) -> DataFrame:
    def assign_block_shards(block: pa.Table) -> pa.Table:
        block = block.select(["group", "bytes"]).sort_by("group")
        sizes = block["bytes"].to_pylist()
        shards = largest_differencing(sizes, (imbalance_per_byte * sum(sizes)).tolist())
        return block.append_column("shard", pa.array(shards, pa.int32()))

    blocks = groups.withColumn("block", F.pmod("group", F.lit(n_blocks))).groupBy(
        "block"
    )
    assignments = blocks.applyInArrow(
        assign_block_shards, "group long, bytes long, shard int"
    )
    return materialise(assignments, "placed-groups")


def _with_first_slot(buckets: DataFrame) -> DataFrame:
    """Add each bucket's ``first_slot``, using prefix sums within and across a shard's ranges."""

    def count_preceding_rows(window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("n_rows").over(cumulative_window) - F.col("n_rows")

    range_keys = ["shard", "stretch"]
    buckets = buckets.withColumn(
        "stretch", F.pmod(F.xxhash64("cell"), F.lit(_N_RANGES))
    )
    offset_in_shard = count_preceding_rows(
        Window.partitionBy("shard").orderBy("stretch")
    )
    offset_in_range = count_preceding_rows(
        Window.partitionBy(*range_keys).orderBy("cell")
    )
    range_sizes = buckets.groupBy(*range_keys).agg(F.sum("n_rows").alias("n_rows"))
    offsets = range_sizes.select(*range_keys, offset_in_shard.alias("offset"))
    return buckets.join(offsets, range_keys).withColumn(
        "first_slot", F.col("offset") + offset_in_range
    )
