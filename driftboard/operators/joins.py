"""Null-safe joins that never fan out rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Number of buckets that a skewed key is spread across.
_NUM_SALT_BUCKETS = 1024


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    No join strategy is forced: Spark broadcasts the lookup table only if its measured size allows,
    and otherwise shuffles both sides and splits skewed partitions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all updates plus the target rows whose key has no update.

    Streams call this after every micro-batch, so it uses a union and a window (one shuffle). A
    join would broadcast on every batch.
    """
    is_update = F.col("_is_update")
    existing_df = target_df.withColumn("_is_update", F.lit(False))
    combined_df = existing_df.unionByName(
        updates_df.withColumn("_is_update", F.lit(True))
    )
    is_current = is_update == F.max(is_update).over(Window.partitionBy(*keys))
    return (
        combined_df.withColumn("_is_current", is_current)
        .filter("_is_current")
        .select(*target_df.columns)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have at most one row per key."""
    combined_df = union_by_name(*dfs)
    aggregates = [
        F.max(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*aggregates)


def labels(
    spark: SparkSession, output_col: str, values: Sequence[str | int]
) -> DataFrame:
    """Return one row per value, so that a report keeps its fixed rows even with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(output_col)
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` of each row's group, salting by the value to avoid skew.

    ``value`` should be nearly unique within a group. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(value), _NUM_SALT_BUCKETS))
    minimums = (
        salted_df.groupBy(*keys, "_salt")
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*keys)))
    )
    return join_lookup(salted_df, minimums, [*keys, "_salt"]).drop("_salt")
