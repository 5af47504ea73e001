from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from driftboard.llm.tally import KEYS_PER_RANGE, PANEL_SIZE, REQUEST_SCHEMA, Tally

# The first two keys are the minimum and maximum 64-bit hash values.
KEYS = np.append(
    np.array([0, 2**64 - 1], np.uint64),
    np.random.default_rng(0).integers(0, 2**64, 300, np.uint64),
)


def make_key_counts(requester_id):
    """Return both boundary keys plus a random sample, with counts in and beyond the uint8 range."""
    rng = np.random.default_rng(requester_id)
    keys = np.append(KEYS[:2], rng.choice(KEYS[2:], 40, replace=False))
    return keys, rng.choice([0, 0, 1, 254, 255, 2**33], len(keys))


@pytest.mark.parametrize("panel_size", [3, 5, PANEL_SIZE])
def test_each_requester_gets_global_totals_at_any_aggregation_depth(spark, panel_size):
    counts_by_requester = {
        requester_id: make_key_counts(requester_id) for requester_id in range(20)
    } | {20: (KEYS[:0], np.zeros(0, int))}
    expected = Counter()
    for keys, counts in counts_by_requester.values():
        expected.update(dict(zip(keys, counts)))

    tally = Tally.sized_for(len(counts_by_requester), 0, 3, panel_size)
    requests = pa.Table.from_batches(
        [
            tally.questions(requester_id, *key_counts)
            for requester_id, key_counts in counts_by_requester.items()
        ]
    )
    requests_df = spark.createDataFrame(
        requests.combine_chunks(), REQUEST_SCHEMA
    ).repartition(4)
    responses = tally.answers(requests_df).toArrow()

    assert pc.sum(responses["n_distinct"]).as_py() == len(+expected) < len(expected)
    for requester_id, (keys, _) in counts_by_requester.items():
        totals = tally.totals(
            keys, responses.filter(pc.equal(responses["asker"], requester_id))
        )
        assert totals.tolist() == [expected[key] for key in keys]


@pytest.mark.parametrize("n_askers", [10**4, 10**6, 10**8])
def test_rows_per_requester_are_bounded_at_any_scale(n_askers):
    tally = Tally.sized_for(n_askers, n_askers * KEYS_PER_RANGE, 1, PANEL_SIZE)
    assert PANEL_SIZE // 2 <= tally.n_ranges <= PANEL_SIZE


def test_rejects_panel_size_of_one():
    with pytest.raises(ValueError, match="panel_size"):
        Tally.sized_for(10, 10, 1, 1)
