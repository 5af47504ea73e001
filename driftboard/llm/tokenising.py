"""Batch text encoding with the ``tokenizers`` library.

A byte-level tokenizer never merges across the start of whitespace, a single newline, or the boundary
between a letter and a following full stop or comma. Texts are split at these boundaries and each
distinct piece is encoded only once, which produces the same token ids several times faster. Other
tokenizer types encode whole texts.
"""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from driftboard.llm.batches import pack_binary, unpack_binary
from driftboard.llm.words import Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A task stops caching new pieces once it holds this many bytes of them. Frequent pieces tend to
# appear early.
_MAX_CACHE_BYTES = 8 << 20

# Uncached pieces are concatenated for encoding, about this many per tokenizer call.
_PIECES_PER_TEXT = 64

_SPLIT_CHARACTERS = " \n.,"

# Below this code point, all Unicode versions agree on which characters are letters.
_END_OF_LATIN = 0x250


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Encodes texts as serialised token id arrays ending in ``end_id``; no other token is added."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()

        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())
        # A byte-level token represents each byte as one character; an added token is plain text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as a serialised ``id_type`` array. Texts must be valid UTF-8."""
        data, offsets = unpack_binary(texts)
        if not self._may_cut:
            encoded = self._by_library(data, offsets)
            return [
                np.array(ids, self.id_type).tobytes() + self._end for ids in encoded
            ]
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        piece_starts = np.flatnonzero(split_mask[:-1])
        pieces = Words.cut(data, piece_starts, np.searchsorted(piece_starts, offsets))
        ids, id_offsets = unpack_binary(
            self._recall(pieces.vocabulary).take(pieces.codes)
        )
        return [
            ids[start:stop].tobytes() + self._end
            for start, stop in pairwise(id_offsets[pieces.bounds])
        ]

    def _by_library(self, data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        texts = (str(data[start:stop], "utf-8") for start, stop in pairwise(offsets))
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        cached_ids = self._piece_ids.take(pc.index_in(pieces, self._pieces))
        uncached_pieces = pieces.filter(cached_ids.is_null())
        new_ids = self._encode_pieces(uncached_pieces)
        if self._pieces.nbytes < _MAX_CACHE_BYTES:
            self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
            self._piece_ids = pa.concat_arrays([self._piece_ids, new_ids])
        # Each lookup builds a large hash table, which Arrow's allocator would otherwise hold on to.
        pa.default_memory_pool().release_unused()
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Concatenate pieces at safe boundaries, encode them, and split the ids by byte length."""
        data, offsets = unpack_binary(pieces)
        is_text_boundary = ~_safe_split_mask(data)[offsets]
        is_text_boundary[::_PIECES_PER_TEXT] = is_text_boundary[-1] = True
        encoded = self._by_library(data, offsets[is_text_boundary])
        ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
        token_byte_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return pack_binary(ids, np.searchsorted(token_byte_offsets, offsets))


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 text that no byte-level token can span.

    Only one- and two-byte neighbouring characters are recognised; longer ones never allow a split.
    """
    characters = [chr(code_point) for code_point in range(0x800)]
    is_non_space = np.array([not character.isspace() for character in characters])
    is_letter = np.array([character.isalpha() for character in characters])
    is_letter[_END_OF_LATIN:] = False
    padded = np.pad(data, (0, 3), constant_values=ord(" "))

    def decode_code_points(
        ascii_offsets: np.ndarray, lead_offsets: np.ndarray
    ) -> np.ndarray:
        first = padded[lead_offsets].astype(np.int32)
        second = padded[lead_offsets + 1]
        two_byte_codes = np.where(
            first >> 5 == 0b110, (first & 0x1F) << 6 | second & 0x3F, ord(" ")
        )
        return np.where(
            padded[ascii_offsets] < 0x80, padded[ascii_offsets], two_byte_codes
        )

    split_mask = np.zeros(len(data) + 1, bool)
    for character in _SPLIT_CHARACTERS:
        offsets = np.flatnonzero(data == ord(character))
        is_valid_predecessor = is_non_space if character.isspace() else is_letter
        offsets = offsets[
            is_valid_predecessor[decode_code_points(offsets - 1, offsets - 2)]
        ]
        split_mask[offsets] = True
        if character == "\n":
            split_mask[offsets + 1] |= is_non_space[
                decode_code_points(offsets + 1, offsets + 1)
            ]
    return split_mask


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens_span_splits = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(_SPLIT_CHARACTERS)
        for token in config.get("added_tokens", [])
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or added_tokens_span_splits
        )
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
