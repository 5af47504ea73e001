from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from driftboard.llm import plans, simhash
from driftboard.llm.pigeonring import find_near_duplicate_pairs
from driftboard.sources.schemas import BIGINT, build_struct
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, read_table_rows, table


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), 42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=2):
    """Map each fingerprint to its connected component under the Hamming distance threshold."""
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= max_distance:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def brute_force_components(rows):
    fingerprints = [brute_force_fingerprint(row[1]) for row in rows]
    groups = brute_force_groups(fingerprints)
    min_id_by_group = {}
    for doc_id, fp in sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ):
        min_id_by_group.setdefault(groups[fp], doc_id)
    return [
        (row[0], fp, min_id_by_group.get(groups[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


def make_near_duplicate_chain():
    """Yield documents one word edit apart, so the first and last match only transitively."""
    words = generate_text(1, 1500).split()
    for i in range(40):
        words[37 * i] = f"edit{i}"
        yield 500 - i, " ".join(words), "web"


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (2, 9999), (2, 20), (3, 150)]
)
def test_pigeonring_finds_exactly_the_pairs_within_max_distance(
    spark, max_distance, max_bucket
):
    rng = Random(max_distance)
    fingerprints = {0, 1 << 63, (1 << 64) - 1}
    for n_variants, n_mutable_bits in ((500, 10), (150, 64), *[(4, 4)] * 40):
        centre, mutable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_mutable_bits
        )
        for _ in range(n_variants):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(mutable_bits, rng.randint(0, 4)))
            )
    fingerprints_df = table(
        spark,
        [(signed(fp),) for fp in fingerprints] * 2,
        build_struct(fingerprint=BIGINT),
    )
    expected = {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    assert (
        set(
            collect_rows(
                find_near_duplicate_pairs(fingerprints_df, max_distance, max_bucket)
            )
        )
        == expected
    )


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    docs = table(spark, [(1, " Two\tWÖRDS ")])
    hashes_match = simhash.fingerprint("text") == F.xxhash64(F.lit("two wÖrds"))
    assert collect_rows(docs.select(hashes_match)) == [(True,)]


def test_groups_match_brute_force_on_edge_case_rows(spark):
    long_near_duplicates = [(1, corpus.LONG_TEXT), (2, f"{corpus.LONG_TEXT} more")]
    rows = [*EDGE_CASE_DOCUMENTS, *make_near_duplicate_chain(), *long_near_duplicates]
    actual = collect_rows(
        simhash.find_near_duplicate_groups(
            corpus.with_conflicting_columns(table(spark, rows))
        )
    )
    expected = brute_force_components(rows)
    assert Counter(actual) == Counter(
        (id_, signed(fp), min_id) for id_, fp, min_id in expected
    )
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_duplicate_chain(),
        *[(None, generate_text(7, 30), "web")] * 50,
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        corpus.with_conflicting_columns(table(spark, rows))
    )
    expected = brute_force_components(rows)
    groups = brute_force_groups(fp for _, fp, _ in expected)
    actual = collect_rows(deduplicated_df.select("doc_id", "text"))
    assert Counter(
        (id_, groups[brute_force_fingerprint(text)]) for id_, text in actual
    ) == Counter({(min_id, groups[fp]) for _, fp, min_id in expected})
    assert corpus.get_preserved_columns(deduplicated_df) == set(
        corpus.CONFLICTING_COLUMNS
    )


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_rows(plans.simhash_groups(spark, sample_dir)) == sorted(
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected
    )
