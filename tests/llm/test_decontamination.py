import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from driftboard.llm import bloom, decontamination, plans
from driftboard.llm.decontamination import drop_contaminated, find_contamination
from driftboard.llm.frames import salted_join
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
)

PASSAGE = generate_text(50, 14).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[2:])),
    (1, "Needle"),
    (2, "two, WöRDS!"),
    (3, "la " * 12),
    (None, "an item without any id"),
    (4, None),
    (5, "?!"),
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, ", ".join(PASSAGE).upper(), None),
    (2, f"{generate_text(1, 30)} {' '.join(PASSAGE[:10])}", None),
    (3, f"{' '.join(PASSAGE[:9])} other {' '.join(PASSAGE[5:])}", None),
    (4, "la " * 25 + "needle", None),
    (5, " ".join(PASSAGE[:5]), None),
    (6, " ".join(PASSAGE[5:]), None),
    (6, "needles hide a needle", None),
    (None, "This is an item without any ID.", None),
]


def split_into_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(docs, items, window_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, split_into_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window_size])].add(item_id)
    for doc_id, words in ((row[0], split_into_words(row[1])) for row in docs):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids)
        )


def collect_matches(matches_df):
    return Counter(
        (*row[:2], tuple(row[2]), tuple(row[3])) for row in collect_rows(matches_df)
    )


def test_contamination_matches_brute_force_on_edge_case_and_long_texts(spark):
    rows = [*DOCUMENTS, (7, f"{corpus.LONG_TEXT} {' '.join(PASSAGE[4:])}")]
    docs, items = (
        corpus.with_conflicting_columns(df)
        for df in (
            table(spark, rows),
            table(spark, BENCHMARK_ITEMS, BENCHMARK_ITEM_SCHEMA),
        )
    )
    assert collect_matches(find_contamination(docs, items)) == Counter(
        brute_force_matches(rows, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize(("window", "shingle"), [(6, 3), (4, 1)])
def test_matches_are_exact_with_common_shingles_and_saturated_bloom_filter(
    spark, monkeypatch, window, shingle
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    docs = [(n, generate_text(n, 2 * n, vocabulary=3)) for n in range(60)]
    items = [(n, generate_text(100 + n, n, vocabulary=3)) for n in range(3, 14)]
    matches_df = find_contamination(
        table(spark, docs), table(spark, items, BENCHMARK_ITEM_SCHEMA), window, shingle
    )
    assert collect_matches(matches_df) == Counter(
        brute_force_matches(docs, items, window)
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["items", "no items"])
def test_drops_only_contaminated_rows(spark, items):
    docs = corpus.with_conflicting_columns(table(spark, DOCUMENTS))
    clean_df = drop_contaminated(docs, table(spark, items, BENCHMARK_ITEM_SCHEMA))
    expected = [
        row
        for row, matches in zip(DOCUMENTS, brute_force_matches(DOCUMENTS, items))
        if not matches[2]
    ]
    assert Counter(
        collect_rows(clean_df.select("doc_id", "text", "source"))
    ) == Counter(expected)
    assert corpus.get_preserved_columns(clean_df) == set(corpus.CONFLICTING_COLUMNS)


def test_drop_contaminated_deduplicates_windows_before_join(spark, monkeypatch):
    window_counts = []

    def salted_join_spy(probes, windows, *args):
        window_counts.append(windows.count())
        return salted_join(probes, windows, *args)

    monkeypatch.setattr(decontamination, "salted_join", salted_join_spy)
    items = table(
        spark, [(n, " ".join(PASSAGE)) for n in range(500)], BENCHMARK_ITEM_SCHEMA
    )
    clean_df = drop_contaminated(
        table(spark, [(1, " ".join(PASSAGE)), (2, generate_text(2, 30))]), items
    )
    assert collect_rows(clean_df.select("doc_id")) == [(2,)]
    assert window_counts == [len(PASSAGE) - 9]


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(sample_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(plans.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_overlap(spark, sample_dir), expected)


def test_skewed_duplicate_rows_are_joined_across_multiple_tasks(spark):
    session = corpus.session_without_coalescing(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    docs = table(session, [*EDGE_CASE_DOCUMENTS, *[(1, "a leaked answer")] * 30_000])
    matches_df = find_contamination(
        docs, table(session, [(5, "leaked answer")], corpus.BENCHMARK_ITEM_SCHEMA)
    )
    rows = collect_rows(
        matches_df.selectExpr("size(hit_positions)", "spark_partition_id()")
    )
    rows_per_partition = Counter(
        partition_id for n_hits, partition_id in rows if n_hits == 2
    )
    assert (
        rows_per_partition.total() == 30_000
        and max(rows_per_partition.values()) < 15_000
    )
