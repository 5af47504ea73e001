"""Predefined reports that run each corpus operator on a full dataset with production settings.

A dataset directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<table>.parquet``.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.llm import (
    mixing,
    quality_rules,
    sharding,
    simhash,
    token_store,
    url_filter,
    warc,
)
from driftboard.llm.batches import to_utf8_bytes
from driftboard.llm.classifier import train_classifier
from driftboard.llm.decontamination import find_contamination
from driftboard.llm.frames import document_key
from driftboard.llm.language_model import score_texts
from driftboard.llm.tokenising import tokenizer_path
from driftboard.llm.url_filter import ALLOW, BLOCK, UrlRule
from driftboard.llm.words import ALPHANUMERIC_WORD_PATTERN, word_count
from driftboard.sources.scratch import materialise, new_scratch_path

# Production settings.
MIN_GOOD_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold. False for documents with a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on three of four folds."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    train_labels = labels.filter(~_is_held_out(4)).select(
        "doc_id", F.col("quality").alias("label")
    )
    scored = train_classifier(docs, train_labels).with_probabilities(docs)
    score = F.col("probabilities")[1].alias("score")
    report = scored.select("doc_id", _is_held_out(4).alias("held_out"), score)
    return report.withColumn(
        "predicted", (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its transitive near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    derived_cols = word_count("text").alias("size"), document_key().alias("document")
    sizes = materialise(docs.select("doc_id", "source", *derived_cols), "sizes")
    weights = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    docs_with_counts = mixing.with_copy_counts(
        sizes, weights, F.col("size"), F.col("document")
    )
    sampled_words = (F.col("size") * F.col("mix.copies")).alias("taken")
    return docs_with_counts.select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        sampled_words,
        "source",
        "mix.rate",
        "mix.copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a summary of the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
    )


# Brute-force DuckDB SQL equivalent of benchmark_overlap: compares every window at every position.
BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
        '{ALPHANUMERIC_WORD_PATTERN}') AS words
    FROM (
        SELECT doc_id AS id, text, true AS is_document FROM documents
        UNION ALL SELECT item_id, text, false FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ')
        FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE NOT is_document AND len(words) > 0),
stretches AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ')
        FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
          FROM texts WHERE is_document)),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place
          FROM stretches JOIN windows USING (passage))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE is_document
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), ~_is_held_out(7)
    ).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "text",
            sharding.stored_size("text").alias("size"),
            F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        ),
        N_SHARDS,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a token store, returning each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = new_scratch_path(spark, "tokens")
    token_store.write_token_store(docs, store_dir, tokenizer_path(TOKENIZER_FILE))
    return token_store.read_token_store(spark, store_dir).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by URL rule, falling back to a tree model trained on rule-labelled pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rule_result = quality_rules.evaluate_rules(
        "text", quality_rules.plan_cascade(docs), metrics
    )
    evaluated = docs.select("doc_id", rule_result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > quality_rules.MAX_REPEATED_PERCENT * n_words
    )
    return evaluated.select(
        "doc_id",
        *metrics,
        ((n_words < quality_rules.MIN_WORDS) | is_repetitive).alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


REPORTS = (
    quality_scores,
    simhash_groups,
    source_mix,
    benchmark_overlap,
    language_model_scores,
    balanced_shards,
    warc_round_trip,
    token_round_trip,
    url_verdicts,
    quality_verdicts,
)
