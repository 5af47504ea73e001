"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the dataset directory.
All stages preserve the input columns, and the last adds ``shard`` and ``slot``. Empty input
produces empty output.
"""

import argparse
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from driftboard.llm import decontamination, mixing, quality_rules, sharding, simhash
from driftboard.llm.plans import N_SHARDS, SOURCE_WEIGHTS, read_table
from driftboard.session import build_session
from driftboard.sources import storage
from driftboard.sources.scratch import new_scratch_path, require_shared_storage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Copies keep their id."""
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, balancing by bytes. Identical texts share a shard."""
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    return run_with_checkpoints(
        spark, sf_dir, new_scratch_path(spark, "corpus-pipeline")
    )


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work`` and skip completed stages.

    An interrupted run loses only the stage in progress. Each attempt writes to a new directory
    and commits with a marker file, so output is never overwritten or read while incomplete.
    Checkpoints are keyed by dataset path; use a new ``work`` directory if data or stages change.
    """
    require_shared_storage(spark, work)
    dataset_key = hashlib.sha256(
        storage.qualify_path(spark, str(sf_dir)).encode()
    ).hexdigest()[:16]
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{work}/{dataset_key}/{stage_number}-{name}"
        attempt_id = min(storage.list_dir(spark, f"{stage_dir}/finished"), default=None)
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            storage.touch(spark, f"{stage_dir}/finished/{attempt_id}")
        docs = spark.read.parquet(f"{stage_dir}/{attempt_id}")
    return docs


def main() -> None:
    """Run the pipeline on a dataset directory and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="new folder for the shards")
    parser.add_argument(
        "--work", help="shared folder of stage results; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if storage.exists(spark, args.shards):
        parser.error(f"{args.shards} exists already")
    sharded_df = (
        run_with_checkpoints(spark, args.dataset, args.work)
        if args.work
        else run(spark, args.dataset)
    )
    sharding.write_shards(sharded_df, args.shards)


if __name__ == "__main__":
    main()
