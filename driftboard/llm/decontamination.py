"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Benchmark items are split into sliding word windows, each represented as a set of word shingles. A
document that contains a window must contain all of its shingles, so the prefix filter only needs
the shingle that is rarest in the corpus as the join key. Length and position filters then prune
windows that can't fit, and the remaining candidates are verified word by word against the
corresponding document span. Hashes are only used to generate candidates, so the result is exact.

The corpus is read twice, to count shingles and to probe. Texts are never shuffled, and the
benchmark is never collected or broadcast, so both may be of any size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard.llm.batches import to_list_array, get_parent_indices, map_text_batches
from driftboard.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from driftboard.llm.frames import document_key, salted_join, unique_column_name
from driftboard.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    Words,
    lower_ascii,
    hash_ngrams,
    split_words,
)
from driftboard.sources.scratch import materialise

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# To limit skew, a passage shared by many documents is verified in up to this many tasks.
_N_SALTS = 256

_PROBE_SCHEMA = (
    "struct<token: long, position: int, context_start: int, context: array<binary>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_positions`` and ``item_ids`` for each document.

    ``hit_positions`` holds the 0-based positions of words covered by any matching window, and
    ``item_ids`` the benchmark items those windows came from; both are sorted. An item shorter than
    ``window_words`` forms a single window. Matching ignores ASCII punctuation and ASCII case.

    Null or blank documents and items have no words and match nothing. An item with a null id
    contributes to ``hit_positions`` but not to ``item_ids``. Duplicate items count once. Every
    document produces an output row, including duplicates and those with a null id.
    """
    scanned, matches = _find_window_matches(
        docs, benchmark, window_words, shingle_words
    )
    matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = matches.groupBy("document").agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(matched_positions)))
        ).alias("hit_positions"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    # Spark only applies skew join optimisation if no aggregation shares the join's shuffle.
    hits = materialise(hits, "hits")
    array_cols = (
        F.coalesce(name, F.array()).alias(name)
        for name in ("hit_positions", "item_ids")
    )
    return scanned.join(hits, "document", "left").select(
        "document.doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the documents with no :func:`find_contamination` matches, preserving all columns."""
    key_col = unique_column_name(docs, "document")
    # Use a constant id so that a window shared by many items is checked only once per document.
    pooled_benchmark = benchmark.select(F.lit(0).alias("item_id"), "text")
    _, matches = _find_window_matches(
        docs, pooled_benchmark, window_words, shingle_words
    )
    # Materialise the keys so Spark knows their size and, if small, avoids shuffling the texts.
    contaminated_keys = materialise(
        matches.select(F.col("document").alias(key_col)).distinct(), "leaks"
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: one row per document, and one row per benchmark window match."""
    if not 1 <= shingle_words <= window_words:
        raise ValueError("shingle_words must be from 1 to window_words")
    shingles = materialise(
        _window_shingles(benchmark, window_words, shingle_words), "shingles"
    )
    # For each shingle width, the maximum number of words a window can extend past the shingle.
    margins_df = shingles.groupBy("width").agg(F.max(F.size("window") - F.col("width")))
    context_margins = dict(margins_df.collect())
    prefixes = materialise(
        _rarest_shingles(shingles, docs, list(context_margins)), "prefixes"
    )

    scan = _extract_probes(
        "text", broadcast_bloom_filter(prefixes, "token"), context_margins
    )
    scanned = docs.select(document_key().alias("document"), scan.alias("scan"))
    scanned = materialise(scanned.select("document", "scan.*"), "probes")
    probes = scanned.select("document", "n_words", F.inline("probes"))

    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    candidate_span = F.slice("context", start - F.col("context_start") + 1, length)
    matches = (
        salted_join(probes, prefixes, "token", "document", "inner", _N_SALTS)
        .filter(F.when(in_bounds, candidate_span == F.col("window")))
        .select("document", "item_id", start.alias("start"), length.alias("length"))
    )
    return scanned, matches


def _window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the ``offset``, ``width`` and hashed ``token`` of each shingle in each item window."""

    def explode_offsets(words_col: str, length: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.greatest(F.size(words_col) - length, F.lit(0)))
        )

    def hash_shingles(shingles: pa.Array) -> pa.Array:
        words = split_words(shingles, ALPHANUMERIC_WORD_PATTERN)
        hashes = words.vocabulary_hashes()[words.codes]
        parent_indices = get_parent_indices(words.lengths)
        shingle_hashes = np.zeros(len(shingles), np.uint64)
        for width in range(1, shingle_words + 1):
            positions, keys = hash_ngrams(hashes, parent_indices, width)
            shingle_hashes[parent_indices[positions]] = keys
        return pa.array(shingle_hashes.view(np.int64))

    words = F.regexp_extract_all(
        lower_ascii("text"), F.lit(ALPHANUMERIC_WORD_PATTERN), 0
    )
    shingle = F.slice("window", F.col("offset") + 1, shingle_words)
    return (
        benchmark.select("item_id", words.alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("first", explode_offsets("words", window_words))
        .select(
            "item_id",
            F.slice("words", F.col("first") + 1, window_words).alias("window"),
        )
        .distinct()
        .withColumn("offset", explode_offsets("window", shingle_words))
        .select(
            "item_id",
            F.col("window").cast("array<binary>"),
            "offset",
            F.size(shingle).alias("width"),
            map_text_batches(hash_shingles, F.array_join(shingle, " "), "long").alias(
                "token"
            ),
        )
    )


def _rarest_shingles(
    shingles: DataFrame, docs: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select the shingle with the lowest corpus frequency for each window."""
    bloom_filter = broadcast_bloom_filter(shingles, "token")

    def extract_candidate_tokens(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_WORD_PATTERN)
        positions, tokens, _ = _filter_shingles(words, bloom_filter.value, widths)
        return to_list_array(np.diff(np.searchsorted(positions, words.bounds)), tokens)

    corpus_tokens = docs.select(
        F.explode(
            map_text_batches(extract_candidate_tokens, "text", "array<long>")
        ).alias("token")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "token", "offset")
    return (
        shingles.join(corpus_tokens.groupBy("token").count(), "token", "left")
        .groupBy("item_id", "window")
        .agg(F.min(sort_key).alias("rarest"))
        .select("item_id", "window", "rarest.token", "rarest.offset")
    )


def _extract_probes(
    text: str, bloom_filter: Broadcast, context_margins: dict[int, int]
) -> Column:
    """Return each text's word count and its candidate prefix shingles with surrounding context."""
    margin_by_width = np.array(
        [context_margins.get(n, 0) for n in range(max(context_margins, default=0) + 1)]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_WORD_PATTERN)
        positions, tokens, widths = _filter_shingles(
            words, bloom_filter.value, list(context_margins)
        )
        n_probes = np.diff(np.searchsorted(positions, words.bounds))
        parent_indices = get_parent_indices(n_probes)
        margins = margin_by_width[widths]
        text_start = words.bounds[parent_indices]
        context_start = np.maximum(positions - margins, text_start)
        sizes = (
            np.minimum(positions + widths + margins, words.bounds[parent_indices + 1])
            - context_start
        )
        context_indices = np.arange(sizes.sum()) + np.repeat(
            context_start + sizes - np.cumsum(sizes), sizes
        )
        fields = {
            "token": tokens,
            "position": (positions - text_start).astype(np.int32),
            "context_start": (context_start - text_start).astype(np.int32),
            "context": to_list_array(
                sizes,
                words.vocabulary.take(words.codes[context_indices]).cast("binary"),
            ),
        }
        probes = to_list_array(n_probes, pa.record_batch(fields).to_struct_array())
        return pa.record_batch(
            {"n_words": words.lengths, "probes": probes}
        ).to_struct_array()

    return map_text_batches(
        scan_batch, text, f"struct<n_words: long, probes: array<{_PROBE_SCHEMA}>>"
    )


def _filter_shingles(
    words: Words, bloom_filter: np.ndarray, widths: Sequence[int]
) -> np.ndarray:
    """Return Bloom filter hits as a 3-row array (positions, tokens, widths), sorted by position."""
    hashes = words.vocabulary_hashes()[words.codes]
    parent_indices = get_parent_indices(words.lengths)

    def iter_candidates_by_width() -> Iterator[np.ndarray]:
        yield np.empty((3, 0), np.int64)
        for width in widths:
            positions, keys = hash_ngrams(hashes, parent_indices, width)
            tokens = keys.view(np.int64)
            hit_indices = probe_bloom_filter(bloom_filter, tokens)
            yield np.stack(
                [
                    positions[hit_indices],
                    tokens[hit_indices],
                    np.full(len(hit_indices), width),
                ]
            )

    candidates = np.hstack(list(iter_candidates_by_width()))
    return candidates.take(np.argsort(candidates[0], kind="stable"), axis=1)
