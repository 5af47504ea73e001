"""Score texts with an unpruned n-gram language model trained on a whole corpus.

The model is too large for a single machine, so it is never built in full. Texts are stored in
blocks of a few megabytes. Each block sends its distinct n-grams and their training counts to a
:class:`~driftboard.llm.tally.Tally` and receives the corpus-wide totals. It then builds and
traverses only the part of the backoff automaton reachable from its own texts. A block sends each
word once, regardless of its frequency. Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.llm.automaton import BackoffAutomaton, Smoothing, TokenStream
from driftboard.llm.batches import to_single_list_array, text_slices, to_utf8_bytes
from driftboard.llm.frames import materialise_large_rows
from driftboard.llm.tally import PANEL_SIZE, REQUEST_SCHEMA, Tally
from driftboard.llm.words import split_words

NGRAM_ORDER = 3

# Per-token arrays are serialised as binary so that Spark doesn't process individual elements.
_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, n_words array<long>, vocabulary binary, "
    "codes binary, n_tokens long, train_tokens long"
)
_SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, unigram_score double, score double"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def score_texts(
    docs: DataFrame,
    is_train: Column,
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_train`` is true.

    Tokens are whitespace-delimited, ASCII-lowercased words followed by one end-of-text token. The
    result has ``doc_id``, ``trains`` (the training flag), ``n_tokens``, ``n_known`` (tokens seen in
    training), ``unigram_score`` and ``score`` (log10 probabilities under an add-one unigram model
    and the full model), and the corpus-wide ``train_tokens`` count.

    A null or blank text has only the end-of-text token, and a null ``is_train`` is treated as false.
    Duplicate rows and rows with a null id are each counted and scored. With no training data, every
    score is 0. ``panel_size`` limits how many blocks' counts are aggregated in one task and does
    not affect the scores.
    """
    if order < 1:
        raise ValueError(f"order must be positive, got {order}")
    spark = docs.sparkSession
    blocks = materialise_large_rows(_pack_blocks(docs, is_train), "token-blocks")
    sizes = blocks.agg(F.count("*"), F.sum("n_tokens"), F.sum("train_tokens")).first()
    n_blocks, n_tokens, train_tokens = (size or 0 for size in sizes)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tally = Tally.sized_for(n_blocks, n_tokens, 4 * n_partitions, panel_size)
    with _shuffle_cleanup_enabled(spark):
        counts = [
            materialise_large_rows(_corpus_counts(blocks, width, tally), "ngram-counts")
            for width in range(order, 0, -1)
        ]
    unigram_total = train_tokens + _sum_column(counts[-1], "n_distinct") + 1

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        def get_corpus_counts(width: int, keys: np.ndarray) -> np.ndarray:
            return tally.totals(
                keys, responses.filter(pc.equal(responses["width"], width))
            )

        block = block_table.to_struct_array()[0]
        stream = _decode_token_stream(block)
        automaton = BackoffAutomaton(
            stream, order, get_corpus_counts, unigram_total, smoothing
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(stream.owners, values * stream.is_token)

        scores = {
            "doc_id": block["doc_ids"].values,
            "trains": block["trains"].values,
            "n_tokens": _field_to_numpy(block, "n_words") + 1,
            "n_known": sum_per_text(automaton.token_counts > 0).astype(np.int64),
            "unigram_score": sum_per_text(
                np.log10((automaton.token_counts + 1) / unigram_total)
            ),
            "score": sum_per_text(automaton.traverse()),
        }
        return pa.table(scores)

    responses = reduce(DataFrame.union, counts).drop("n_distinct")
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    scored = cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


def _pack_blocks(docs: DataFrame, is_train: Column) -> DataFrame:
    """Tokenise and pack whole texts into one row per few megabytes, with a unique ``block`` id."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words = split_words(batch["text"][row_slice])
                train_mask = batch["trains"][row_slice]
                n_tokens = words.lengths + 1
                block = {
                    "doc_ids": to_single_list_array(batch["doc_id"][row_slice]),
                    "trains": to_single_list_array(train_mask),
                    "n_words": to_single_list_array(words.lengths),
                    "vocabulary": [words.vocabulary_hashes().tobytes()],
                    "codes": [_compress(words.codes)],
                    "n_tokens": [n_tokens.sum()],
                    "train_tokens": [n_tokens @ np.asarray(train_mask)],
                }
                yield pa.record_batch(block)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_train, F.lit(False)).alias("trains"),
        to_utf8_bytes("text").alias("text"),
    )
    return texts.mapInArrow(pack_batches, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _corpus_counts(blocks: DataFrame, width: int, tally: Tally) -> DataFrame:
    """Return corpus-wide training counts for each block's n-grams of the given width."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                stream = _decode_token_stream(block)
                keys, starts, key_indices = stream.distinct_ngrams(width)
                is_train_token = (
                    _field_to_numpy(block, "trains")[stream.owners] & stream.is_token
                )
                counts = np.bincount(
                    key_indices[is_train_token[starts + width - 1]], minlength=len(keys)
                )
                yield tally.questions(block["block"].as_py(), keys, counts)

    return tally.answers(blocks.mapInArrow(build_requests, REQUEST_SCHEMA)).withColumn(
        "width", F.lit(width)
    )


def _compress(codes: np.ndarray) -> bytes:
    """Compress with zstd, byte-shuffling first because the high-order bytes are mostly zero."""
    return zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return byte_planes.T.ravel().view(np.int32)


def _field_to_numpy(block: pa.StructScalar, name: str) -> np.ndarray:
    return np.asarray(block[name].values)


def _decode_token_stream(block: pa.StructScalar) -> TokenStream:
    hashes = np.frombuffer(block["vocabulary"].as_py(), np.uint64)
    return TokenStream(
        hashes[_decompress(block["codes"].as_py())], _field_to_numpy(block, "n_words")
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable per-job shuffle file cleanup, so that disks hold one n-gram width at a time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
