"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard.sources.scratch import materialise

# Number of salted buckets a hot key is spread across. Empty buckets add no overhead.
N_SALTS = 65_536

# Buckets with at most this many rows are never worth splitting.
_ROWS_PER_BUCKET = 1_024

# Oversample by this factor before truncating, so that a sample rarely falls short of its limit.
_OVERSAMPLE_FACTOR = 1.2


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Build a non-null key from the id and text hash, since ids may be null or duplicated."""
    # Cast to the exact materialised type so a join and a window on this key share one shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def materialise_large_rows(df: DataFrame, label: str) -> DataFrame:
    """Materialise rows of about 1 MB in small row groups, since readers buffer a whole group."""
    parquet_options = {
        "parquet.block.size": str(8 << 20),
        "parquet.page.size.row.check.min": "1",
    }
    return materialise(df, label, compression="zstd", **parquet_options)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, *seeds: Column | str) -> DataFrame:
    """Sample up to ``limit`` rows by hashing ``seeds``; keep all rows if within the limit."""
    random_value = deterministic_uniform(F.lit("sample"), *seeds)
    fraction = _OVERSAMPLE_FACTOR * limit / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(limit)


def salted_key(key: Column, salt_by: Column | str, salts: int = N_SALTS) -> Column:
    """Build a ``(key, salt)`` struct by hashing ``salt_by``, which should vary within each key."""
    return F.struct(
        key.alias("key"), F.pmod(F.xxhash64(salt_by), F.lit(salts)).alias("salt")
    )


def assign_salted_buckets(
    df: DataFrame, bucket_col: str, bucket_key: Column, *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with ``bucket_col`` added, and each bucket's ``n_rows`` and aggregates.

    ``bucket_key`` is a :func:`salted_key`. Salting can't separate duplicate rows, so oversized
    buckets are split by row position into sub-buckets, numbered by a third field, ``part``. Row
    positions are nondeterministic across reads, so the rows of these buckets are materialised. All
    other rows are read twice.
    """

    def aggregate_buckets(bucketed: DataFrame) -> DataFrame:
        return materialise(
            bucketed.groupBy(bucket_col).agg(F.count("*").alias("n_rows"), *agg_exprs),
            "cells",
        )

    unsplit_key = bucket_key.withField("part", F.lit(0).cast("long"))
    # Cast to the exact materialised type so a join and a window on this key share one shuffle.
    df = df.withColumn(
        bucket_col,
        unsplit_key.cast(df.select(unsplit_key).schema[0].dataType.simpleString()),
    )
    bucket_stats = aggregate_buckets(df)
    n_rows, largest_size = (
        n or 0 for n in bucket_stats.agg(F.sum("n_rows"), F.max("n_rows")).first()
    )
    size_limit = max(_ROWS_PER_BUCKET, n_rows // N_SALTS)
    if largest_size <= size_limit:
        return df, bucket_stats

    is_oversized = F.col("n_rows") > size_limit
    n_parts_col = unique_column_name(df, "n_parts")
    oversized = bucket_stats.filter(is_oversized).select(
        bucket_col, F.ceil(F.col("n_rows") / size_limit).alias(n_parts_col)
    )
    # Safe to broadcast: each bucket has over 1/N_SALTS of the rows, so there are fewer than N_SALTS.
    oversized = F.broadcast(oversized)
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col(n_parts_col))
    split_df = df.join(oversized, bucket_col).withColumn(
        bucket_col, F.col(bucket_col).withField("part", part)
    )
    split_df = materialise(split_df.drop(n_parts_col), "crowded-rows")
    return (
        df.join(oversized, bucket_col, "left_anti").unionByName(split_df),
        bucket_stats.filter(~is_oversized).unionByName(aggregate_buckets(split_df)),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column | str,
    how: str = "left",
    salts: int = N_SALTS,
) -> DataFrame:
    """Perform a null-safe salted join on a key that may be heavily skewed in ``df``.

    Lookup rows are replicated for each salted key present in ``df``, so ``df`` is read twice, the
    first time only for ``join_key`` and ``salt_by``. The replicated rows are materialised so that
    Spark knows their size and, if they are small enough, broadcasts them to avoid shuffling ``df``.
    """
    salted_col = unique_column_name(df, "cell")
    df = df.withColumn(salted_col, salted_key(F.col(join_key), salt_by, salts))
    join_condition = F.col(f"{salted_col}.key").eqNullSafe(F.col(join_key))
    salted_lookup = (
        df.select(salted_col).distinct().join(lookup_df, join_condition).drop(join_key)
    )
    return df.join(materialise(salted_lookup, "salted-table"), salted_col, how).drop(
        salted_col
    )
