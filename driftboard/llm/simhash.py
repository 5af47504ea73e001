"""Near-duplicate detection by 64-bit SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard.llm.batches import map_text_batches
from driftboard.llm.frames import document_key, salted_join, unique_column_name
from driftboard.llm.pigeonring import find_near_duplicate_pairs
from driftboard.operators.graph import connected_components
from driftboard.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on whitespace. A text shorter than a shingle
    counts as one shingle, and a null or blank text has a fingerprint of zero.
    """

    def compute_majority_bits(data: bytes) -> np.ndarray:
        words = data.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(digests, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return bits.sum(axis=0, dtype=np.int32) > len(bits) // 2

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [compute_majority_bits(data) for data in texts.to_pylist()]
        return pa.array(np.packbits(bits).view(np.int64))

    return map_text_batches(compute_fingerprints, text, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected
    component is labelled with its smallest id, or null if all its ids are null. Null and blank
    texts are duplicates of each other. Duplicate input rows each produce an output row.
    """
    grouped_docs = materialise(
        _with_group(docs, shingle_words, max_distance), "simhash-groups"
    )
    component_ids = grouped_docs.groupBy("group").agg(
        F.min("document.doc_id").alias("component_id")
    )
    labelled_docs = salted_join(grouped_docs, component_ids, "group", "document")
    return labelled_docs.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and arbitrarily if the hashes also match.
    """
    key_col = unique_column_name(docs, "document")
    row_number_col = unique_column_name(docs, "copy")
    sort_key = F.struct(F.isnull("document.doc_id"), "document")
    grouped_docs = _with_group(docs, shingle_words, max_distance)
    canonical_keys = grouped_docs.groupBy("group").agg(
        F.min(sort_key)["document"].alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(F.lit(0))),
        )
        .filter(F.col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _with_group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each ``document`` key, ``fingerprint`` and ``group`` (smallest connected fingerprint)."""
    fingerprint_expr = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialise(
        docs.select(document_key().alias("document"), fingerprint_expr), "fingerprints"
    )
    edges = find_near_duplicate_pairs(fingerprints, max_distance)
    components = connected_components(edges, "a", "b").toDF("fingerprint", "group")
    joined = salted_join(fingerprints, components, "fingerprint", "document")
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))
