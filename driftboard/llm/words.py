"""Vectorised word tokenisation and n-gram hashing, avoiding a Python object per word."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftboard.llm.batches import pack_binary, unpack_binary

# A word is either delimited by ASCII whitespace or a run of a-z, 0-9 and non-ASCII characters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Fibonacci hashing multiplier (2**64 / golden ratio), which spreads small values across all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null text."""
    return F.coalesce(
        F.regexp_count(text, F.lit(WHITESPACE_WORD_PATTERN)), F.lit(0)
    ).cast("long")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, word_offsets: np.ndarray, bounds: np.ndarray
    ) -> "Words":
        """Split ``data`` into words starting at ``word_offsets`` and dictionary-encode them."""
        encoded = pack_binary(
            data, np.append(word_offsets, len(data))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: pa.Array, pattern: str = WHITESPACE_WORD_PATTERN, lower: bool = True
) -> Words:
    """Tokenise UTF-8 texts using ``pattern``, which must be one of this module's word patterns."""
    data, offsets = unpack_binary(texts)
    text_bytes = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))
    word_mask = np.frombuffer(text_bytes.translate(is_word_byte), np.bool_)
    follows_boundary = np.append(True, ~word_mask)
    follows_boundary[offsets] = True
    start_mask = word_mask & follows_boundary[:-1]
    bounds = np.searchsorted(np.flatnonzero(start_mask), offsets)
    return Words.cut(
        np.frombuffer(text_bytes, np.uint8)[word_mask],
        np.flatnonzero(start_mask[word_mask]),
        bounds,
    )


def hash_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of each n-gram that lies within a single text."""
    count = max(0, len(hashes) - n + 1)
    ngram_hashes = hashes[:count]
    for offset in range(1, n):
        ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 29)) * HASH_MULTIPLIER + hashes[
            offset : offset + count
        ]
    starts = np.flatnonzero(text_ids[:count] == text_ids[n - 1 :])
    return starts, ngram_hashes[starts]
