from collections import Counter

import pytest

from driftboard.llm import mixing, plans
from driftboard.llm.mixing import MixSettings
from driftboard.llm.words import word_count
from driftboard.sources.schemas import DOUBLE, STRING, build_struct
from tests.comparison import collect_records, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table

WEIGHT_SCHEMA = build_struct(source=STRING, weight=DOUBLE)


def compute_source_targets(spark, sizes, weights, settings=MixSettings()):
    docs = table(
        spark, [(0, generate_text(0, size), source) for source, size in sizes.items()]
    )
    rates = mixing.compute_sampling_rates(
        docs, table(spark, weights, WEIGHT_SCHEMA), word_count("text"), settings
    )
    return dict(collect_rows(rates.select("source", "target")))


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "Z", "a", "src10", "src2", "\uffff", "😀", None]
    docs = table(spark, [(0, "", source) for source in reversed(sorted_sources)] * 2)
    assert collect_rows(mixing.assign_round_robin_weights(docs, (5, 2, 1))) == list(
        zip(sorted_sources, [5, 2, 1] * 3)
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 120, "c": 435, None: 435}
    weights = [("a", 90), ("b", 6), ("c", 2), (None, 2)]
    assert compute_source_targets(spark, sizes, weights) == pytest.approx(
        {"a": 20, "b": 240, "c": 620, None: 620}
    )


def test_empty_or_unweighted_sources_get_zero_target_and_others_are_capped(spark):
    sizes = {"blank": 0, "unlisted": 50, "negative": 50, "twice": 10}
    weights = [
        ("blank", 1),
        ("negative", -1),
        ("twice", 1),
        ("twice", 2),
        ("twice", None),
    ]
    assert compute_source_targets(spark, sizes, weights) == {
        "blank": 0,
        "unlisted": 0,
        "negative": 0,
        "twice": 20,
    }


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    docs = table(
        spark, [(n, "one word", "hot" if n % 2 else "cold") for n in range(4000)]
    )
    weights = table(spark, [("hot", 7), ("cold", 1)], WEIGHT_SCHEMA)
    settings = MixSettings(scale=1)
    mixed_rows = collect_rows(mixing.mix(docs, weights, settings))
    copy_histogram = Counter(
        (source, n) for (_, _, source), n in Counter(mixed_rows).items()
    )
    assert set(copy_histogram) == {("hot", 1), ("hot", 2), ("cold", 1)}
    assert copy_histogram["hot", 1] + copy_histogram["hot", 2] == 2000
    assert (copy_histogram["hot", 2], copy_histogram["cold", 1]) == pytest.approx(
        (1500, 500), abs=70
    )
    assert (
        collect_rows(mixing.mix(docs.repartition(5), weights, settings)) == mixed_rows
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_reaches_target_with_null_or_duplicate_ids(spark, doc_id):
    docs = table(spark, [(doc_id, f"text {n}", "web") for n in range(2000)])
    mixed_df = mixing.mix(docs, table(spark, [("web", 1)], WEIGHT_SCHEMA))
    assert mixed_df.count() == pytest.approx(3000, abs=100)


def test_mix_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, corpus.LONG_TEXT, "web")]
    docs = corpus.with_conflicting_columns(table(spark, rows))
    mixed_df = mixing.mix(
        docs, mixing.assign_round_robin_weights(docs, (5, 2, 1)), MixSettings(scale=3)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(
        collect_rows(mixed_df.select("doc_id", "text", "source"))
    ) == Counter(rows * 2)
    assert corpus.get_preserved_columns(mixed_df) == set(corpus.CONFLICTING_COLUMNS)


def test_report_allocates_150_percent_of_input_words(spark, sample_dir):
    texts = corpus.read_table_rows(sample_dir, "documents", "doc_id", "text")
    report = collect_records(plans.source_mix(spark, sample_dir))
    sizes = sorted((doc_id, len(text.encode().split())) for doc_id, text in texts)
    assert [(row.doc_id, row.size) for row in report] == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    target_words = 1.5 * sum(row.size for row in report)
    assert sum({row.source: row.target for row in report}.values()) == pytest.approx(
        target_words
    )
    assert sum(row.taken for row in report) == pytest.approx(target_words, rel=0.05)
