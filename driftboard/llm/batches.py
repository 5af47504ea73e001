"""Helpers for size-bounded text batching and converting ragged arrays between Arrow and NumPy."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate amount of text a task processes at a time, which bounds its working memory.
SLICE_BYTES = 4 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of texts, passed as UTF-8 bytes."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    return F.arrow_udf(map_slices, return_type)(to_utf8_bytes(text))


def balanced_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of similar size, each at most ``limit`` plus one row."""
    cumulative_sizes = np.cumsum(sizes + 1)
    total = int(cumulative_sizes[-1]) if len(cumulative_sizes) else 0
    target_offsets = np.linspace(0, total, -(-total // limit) + 1)
    boundaries = np.unique(
        np.searchsorted(cumulative_sizes, target_offsets, side="right")
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def text_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of a few megabytes each, without splitting any text."""
    return balanced_slices(pc.binary_length(texts).to_numpy())


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Values must be non-null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index for each element of a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap all values in a single-row list array."""
    return to_list_array(np.array([len(values)]), values)
