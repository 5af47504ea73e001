"""A size-bounded Bloom filter for skipping non-matching hashes at scan time, before a join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With two probes per hash, this gives a false positive rate of about 1 in 16,000.
BITS_PER_HASH = 256

# Cap the filter at 32 MB. False positives then increase, but there are still no false negatives.
MAX_BITS = 1 << 28


def broadcast_bloom_filter(rows: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter of a 64-bit hash column. Each 32-bit half sets one bit."""
    n_bits = min(MAX_BITS, BITS_PER_HASH << rows.count().bit_length())
    hash_halves = F.array(column, F.shiftright(column, 32))
    bit_index = F.col("half").bitwiseAND(n_bits - 1)
    nonzero_words = (
        rows.select(F.explode(hash_halves).alias("half"))
        .groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that may be in the filter."""

    def is_set(hash_halves: np.ndarray) -> np.ndarray:
        return (
            bitset[(hash_halves >> 6) & (len(bitset) - 1)] >> (hash_halves & 63) & 1
        ).astype(bool)

    candidates = np.flatnonzero(is_set(hashes))
    return candidates[is_set(hashes[candidates] >> 32)]
