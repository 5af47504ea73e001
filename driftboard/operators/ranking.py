"""Global row numbering for large tables without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard.sources.scratch import materialise


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_by``, which should have no ties.

    Rows are range-partitioned and numbered within each partition. Range boundaries are sampled,
    so the partitions are materialised before they are counted. Only those counts, one row per
    shuffle partition, are processed in a single task and broadcast as offsets.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_offset"))
    )
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, F.col("_offset") + local_rank)
        .drop("_range", "_offset")
    )
