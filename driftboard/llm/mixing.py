"""Upsample and downsample documents so that each source gets its target share of the words.

Uses only DataFrame operations; neither sources nor documents are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard.llm.frames import (
    document_key,
    salted_join,
    deterministic_uniform,
    unique_column_name,
)
from driftboard.llm.words import word_count
from driftboard.operators.joins import join_lookup
from driftboard.operators.ranking import with_global_rank
from driftboard.sources.scratch import materialise

# Kept low so that the salted rates table can be broadcast for a typical number of sources.
_N_SALTS = 256


@dataclass(frozen=True)
class MixSettings:
    """Target ``scale`` times the corpus word count, capping each source's rate at ``max_rate``."""

    scale: float = 1.5
    max_rate: float = 2.0
    seed: int = 0


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_global_rank(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.lit([float(value) for value in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_sampling_rates(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Compute the ``source_size``, ``target`` size and sampling ``rate`` for each ``source``.

    The word budget is allocated in proportion to ``weight``. Any excess over a source's maximum
    rate is redistributed to the other sources, also by weight. A source with no positive weight or
    no words gets a target of zero. Multiple weights for the same source are summed.
    """
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    positive_weights = weights.filter(F.col("weight") > 0)
    source_weights = positive_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialise(
        join_lookup(sizes, source_weights, ["source"]).fillna({"weight": 0}), "sources"
    )
    max_size = F.col("source_size") * float(settings.max_rate)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, max_size, settings.scale),
        max_size,
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(
    sources: DataFrame, max_size: Column, scale: float
) -> float:
    """Find words per unit weight by water-filling; each step but the last caps more sources."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_size
        budget, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(scale),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_size).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    sampling_key: Column,
    settings: MixSettings = MixSettings(),
    output_col: str = "mix",
) -> DataFrame:
    """Add a struct with the :func:`compute_sampling_rates` fields and each document's ``copies``.

    ``copies`` is the stochastically rounded rate: its integer part, plus one with probability equal
    to its fractional part. The random value is a hash of the seed and ``sampling_key``, so it is
    the same across reruns and for rows with the same key.
    """
    rates = compute_sampling_rates(docs, weights, size, settings)
    rate_lookup = rates.select(
        "source", F.struct("source_size", "target", "rate").alias(output_col)
    )
    rate = F.col(output_col)["rate"]
    has_extra_copy = deterministic_uniform(
        F.lit("mix"), F.lit(settings.seed), sampling_key
    ) < rate - F.floor(rate)
    copies = (F.floor(rate) + has_extra_copy.cast("int")).cast("int")
    docs_with_rates = salted_join(
        docs.drop(output_col), rate_lookup, "source", "doc_id", salts=_N_SALTS
    )
    return docs_with_rates.withColumn(
        output_col, F.col(output_col).withField("copies", copies)
    )


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample documents according to :func:`with_copy_counts`, preserving ids and all columns.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source. Null and
    blank texts have no words but are still sampled at their source's rate. Duplicate rows are each
    counted and get the same number of copies; different texts with the same id or a null id are
    sampled independently.
    """
    mix_col = unique_column_name(docs, "mix")
    copy_col = unique_column_name(docs, "copy")
    docs_with_counts = with_copy_counts(
        docs, weights, word_count("text"), document_key(), settings, mix_col
    )
    repeats = F.array_repeat(F.lit(0), F.col(mix_col)["copies"])
    return docs_with_counts.withColumn(copy_col, F.explode(repeats)).drop(
        mix_col, copy_col
    )
