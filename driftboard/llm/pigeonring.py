"""Find all pairs of 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Split the bits into a ring of ``m`` segments. If at most ``t`` bits differ, there is a starting
segment from which every chain of ``l`` consecutive segments has at most ``l * t / m`` differing bits
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). With
``m = 2 * t + 1`` the first two segments of that chain must match exactly, so they serve as an
equi-join key. Longer chains prune the candidates before the full distance is computed.

Fingerprints in a bucket differ only in their non-key bits. Oversized buckets can therefore be split
recursively, without missing any pairs, by building a new ring over those bits.
"""

from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard.sources.scratch import materialise

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 256

# Cumulative bit masks of a chain: its first segment, its first two, and so on up to the full ring.
Chain = tuple[int, ...]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair is emitted once per matching chain. ``max_bucket_size`` limits how many fingerprints are
    compared pairwise and does not affect the set of pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}, got {max_distance}"
        )
    n_segments = 2 * max_distance + 1
    thresholds = [
        length * max_distance // n_segments for length in range(1, n_segments + 1)
    ]
    key_end = thresholds.count(0) - 1

    pending = materialise(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    pending, ring_masks, pair_dfs = (
        pending.withColumn("ring", F.lit(0)),
        [(1 << FINGERPRINT_BITS) - 1],
        [],
    )
    while True:
        chains = [
            chain
            for ring_mask in ring_masks
            for chain in _build_chains(ring_mask, n_segments)
        ]
        first_chain = F.col("ring") * n_segments
        entries = pending.select(
            "fingerprint",
            F.explode(F.sequence(first_chain, first_chain + n_segments - 1)).alias(
                "chain"
            ),
        ).withColumn(
            "key",
            F.col("fingerprint").bitwiseAND(
                _chain_prefix_mask(chains, "chain", key_end)
            ),
        )

        # Splitting needs one free bit per segment; with fewer, the bucket size is already bounded.
        free_bits = _chain_prefix_mask(chains, "chain", -1).bitwiseXOR(
            _chain_prefix_mask(chains, "chain", key_end)
        )
        must_split = (F.col("count") > max_bucket_size) & (
            F.bit_count(free_bits) >= n_segments
        )
        bucket_cols = ["chain", "key"]
        oversized = materialise(
            entries.groupBy(*bucket_cols).count().filter(must_split), "crowded"
        )
        pair_dfs.append(
            _join_candidates(
                entries.join(oversized, bucket_cols, "left_anti"), chains, thresholds
            )
        )

        chains_to_split = sorted(
            row.chain for row in oversized.select("chain").distinct().collect()
        )
        if not chains_to_split:
            return reduce(DataFrame.union, pair_dfs)
        ring_masks = [
            chains[index][-1] ^ chains[index][key_end] for index in chains_to_split
        ]
        ring_index = (
            F.array_position(_long_array_literal(chains_to_split), F.col("chain")) - 1
        )
        entries_to_split = entries.join(oversized, bucket_cols, "left_semi")
        pending = materialise(
            entries_to_split.select("fingerprint", ring_index.alias("ring")),
            "crowded-members",
        )


def _build_chains(ring_mask: int, n_segments: int) -> list[Chain]:
    """Split the set bits of ``ring_mask`` into segments and build the chain starting at each."""
    bit_masks = [
        1 << position
        for position in range(FINGERPRINT_BITS)
        if ring_mask >> position & 1
    ]
    boundaries = [
        len(bit_masks) * index // n_segments for index in range(n_segments + 1)
    ]
    segments = [sum(bit_masks[start:stop]) for start, stop in pairwise(boundaries)]
    rotations = (segments[start:] + segments[:start] for start in range(n_segments))
    return [tuple(accumulate(rotation, or_)) for rotation in rotations]


def _chain_prefix_mask(chains: list[Chain], chain_col: str, end: int) -> Column:
    """Return the bit mask of each row's chain up to and including segment ``end``."""
    signed_masks = [
        chain[end] - (chain[end] >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
        for chain in chains
    ]
    return _long_array_literal(signed_masks)[F.col(chain_col)]


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _join_candidates(
    entries: DataFrame, chains: list[Chain], thresholds: list[int]
) -> DataFrame:
    a = F.col("x.fingerprint")
    b = F.col("y.fingerprint")
    diff_bits = a.bitwiseXOR(b)
    same_bucket = [
        F.col("x.chain") == F.col("y.chain"),
        F.col("x.key") == F.col("y.key"),
    ]
    within_thresholds = [
        F.bit_count(diff_bits.bitwiseAND(_chain_prefix_mask(chains, "x.chain", end)))
        <= threshold
        for end, threshold in enumerate(thresholds[:-1])
        if threshold
    ]
    join_conditions = [
        *same_bucket,
        a < b,
        *within_thresholds,
        F.bit_count(diff_bits) <= thresholds[-1],
    ]
    return (
        entries.alias("x")
        .join(entries.alias("y"), join_conditions)
        .select(a.alias("a"), b.alias("b"))
    )
