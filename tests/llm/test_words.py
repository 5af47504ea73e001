import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from driftboard.llm.batches import balanced_slices
from driftboard.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    WHITESPACE_WORD_PATTERN,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.text("aZ9 \t\n\x0b\x00,_é\u00a0😀", max_size=12), max_size=6
)


@settings(database=None, deadline=None)
@given(
    TEXTS_STRATEGY,
    st.sampled_from([WHITESPACE_WORD_PATTERN, ALPHANUMERIC_WORD_PATTERN]),
)
def test_split_words_matches_regex_findall(texts, pattern):
    encoded = [text.encode() for text in texts]
    words = split_words(pa.array([b"before", *encoded], pa.binary())[1:], pattern)
    actual = words.vocabulary.take(words.codes).to_pylist()
    assert [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [re.findall(pattern.encode(), text.lower()) for text in encoded]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=40))
def test_balanced_slices_cover_every_row_once_with_bounded_size(sizes):
    slices = balanced_slices(np.array(sizes, int), limit=100)
    assert [i for row_slice in slices for i in range(len(sizes))[row_slice]] == list(
        range(len(sizes))
    )
    assert all(
        sum(sizes[row_slice]) <= 100 + max(sizes[row_slice]) for row_slice in slices
    )
