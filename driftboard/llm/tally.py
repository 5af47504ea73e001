"""Tree aggregation of hashed key counts, returning corpus-wide totals to the source blocks.

A requester (``asker``) sends its distinct keys and their counts, as one row per hash range. A task
aggregates one range for one group of requesters (``panel``) and responds to each of them. Group size
is bounded, so multiple groups in turn become the requesters of a parent level with finer ranges. A
hot key that occurs in every block thus causes no task skew, and the number of rows per block doesn't
grow with the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.llm.batches import pack_binary, unpack_binary
from driftboard.llm.frames import materialise_large_rows

# Requesters per group. With 4 MB blocks, one level handles 64 GB of text and two handle a petabyte.
PANEL_SIZE = 16_384

# Approximate maximum number of keys aggregated by one task.
KEYS_PER_RANGE = 500_000

# Keys and counts are shuffled as binary values, so Spark doesn't process them element by element.
REQUEST_SCHEMA = (
    "asker long, range long, keys binary, small_counts binary, large_counts binary"
)
_RESPONSE_SCHEMA = (
    "asker long, range long, n_distinct long, small_counts binary, large_counts binary"
)

_LARGE_COUNT = np.iinfo(np.uint8).max


@dataclass(frozen=True)
class Tally:
    """One tree level. Requesters are hash-partitioned into groups of up to about ``panel_size``."""

    n_askers: int
    n_ranges: int
    panel_size: int

    @classmethod
    def sized_for(
        cls, n_requesters: int, n_keys: int, min_ranges: int, panel_size: int
    ) -> "Tally":
        """Create the leaf level for requesters that send up to ``n_keys`` keys in total."""
        if panel_size < 2:
            raise ValueError(f"panel_size must be at least 2, got {panel_size}")
        keys_per_group = n_keys // _n_panels(n_requesters, panel_size)
        return cls(
            n_requesters, max(min_ranges, keys_per_group // KEYS_PER_RANGE), panel_size
        )

    def questions(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the ``REQUEST_SCHEMA`` rows for a requester's distinct unsigned 64-bit keys."""
        order, ranges = self._by_range(keys)
        range_starts = np.flatnonzero(np.diff(ranges, prepend=-1))
        offsets = np.append(range_starts, len(keys))
        columns = {
            "asker": np.full(len(range_starts), requester_id),
            "range": ranges[range_starts],
            "keys": pack_binary(keys[order], offsets).cast(pa.binary()),
        }
        return pa.record_batch(columns | _pack_counts(counts[order], offsets))

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return a response per request. ``n_distinct`` sums to the number of keys with a total > 0.

        ``requests`` may be evaluated twice, so it must be deterministic.
        """
        n_groups = _n_panels(self.n_askers, self.panel_size)
        group_id = F.pmod(F.xxhash64("asker"), F.lit(n_groups))
        grouped_requests = requests.withColumn("panel", group_id).groupBy(
            "panel", "range"
        )
        if n_groups == 1:
            return grouped_requests.applyInArrow(
                _build_root_responses, _RESPONSE_SCHEMA
            )

        split_factor = min(n_groups, self.panel_size)
        parent = Tally(n_groups, self.n_ranges * split_factor, self.panel_size)

        # Responses omit the keys, so both steps must process requesters in the same order.
        def build_parent_requests(asked: pa.Table) -> pa.Table:
            subtotals = _PanelCounts(asked.sort_by("asker"))
            return pa.table(
                parent.questions(
                    asked["panel"][0].as_py(), subtotals.keys, subtotals.counts
                )
            )

        def build_child_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
            subtotals = _PanelCounts(asked.sort_by("asker"))
            n_distinct = responses["n_distinct"].to_numpy().sum()
            return subtotals.answers(
                parent.totals(subtotals.keys, responses), n_distinct
            )

        parent_responses = parent.answers(
            grouped_requests.applyInArrow(build_parent_requests, REQUEST_SCHEMA)
        )
        parent_totals = materialise_large_rows(parent_responses, "panel-totals")
        parent_totals = parent_totals.withColumn(
            "wider_range", F.expr(f"range DIV {split_factor}")
        )
        cogrouped = grouped_requests.cogroup(
            parent_totals.groupBy("asker", "wider_range")
        )
        return cogrouped.applyInArrow(build_child_responses, _RESPONSE_SCHEMA)

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode each key's total from a requester's responses; ``keys`` must keep their order."""
        totals = np.empty(len(keys), np.int64)
        totals[self._by_range(keys)[0]] = _unpack_counts(responses.sort_by("range"))
        return totals

    def _by_range(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort ``keys`` by hash range, and the sorted range ids."""
        ranges = ((keys >> 32) * self.n_ranges >> 32).astype(
            np.min_scalar_type(self.n_ranges)
        )
        order = np.argsort(ranges, kind="stable")
        return order, ranges[order].astype(np.int64)


class _PanelCounts:
    """The distinct ``keys`` and partial ``counts`` for one requester group and hash range."""

    def __init__(self, asked: pa.Table):
        data, offsets = unpack_binary(asked["keys"].combine_chunks())
        self._asked, self._offsets = asked, offsets // 8
        self._places, self.keys = pd.factorize(data.view(np.uint64))
        self.counts = np.bincount(self._places, _unpack_counts(asked)).astype(np.int64)

    def answers(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        """Build responses from the totals of ``keys``; only the first row carries ``n_distinct``."""
        columns = {
            "asker": self._asked["asker"],
            "range": self._asked["range"],
            "n_distinct": n_distinct * (np.arange(len(self._asked)) == 0),
        }
        return pa.table(columns | _pack_counts(totals[self._places], self._offsets))


def _n_panels(n_requesters: int, panel_size: int) -> int:
    return max(1, math.ceil(n_requesters / panel_size))


def _build_root_responses(asked: pa.Table) -> pa.Table:
    totals = _PanelCounts(asked)
    return totals.answers(totals.counts, np.count_nonzero(totals.counts))


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into rows at one byte each, with the few overflows in a separate column."""
    overflow_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    columns = {
        "small_counts": pack_binary(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets
        ),
        "large_counts": pack_binary(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }
    return {name: column.cast(pa.binary()) for name, column in columns.items()}


def _unpack_counts(table: pa.Table) -> np.ndarray:
    small_counts, _ = unpack_binary(table["small_counts"].combine_chunks())
    large_counts, _ = unpack_binary(table["large_counts"].combine_chunks())
    counts = small_counts.astype(np.int64)
    counts[small_counts == _LARGE_COUNT] = large_counts.view(np.int64)
    return counts
