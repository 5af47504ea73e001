import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from driftboard.llm import plans
from driftboard.llm.automaton import Smoothing
from driftboard.llm.language_model import score_texts
from tests.comparison import collect_records, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table

START, END = "start", "end"


def tokens_with_history(text, order):
    """Return the text's n-grams as (history, token) pairs."""
    tokens = [START, *(text or "").encode().lower().split(), END]
    return [
        (tuple(tokens[max(0, i - order + 1) : i]), tokens[i])
        for i in range(1, len(tokens))
    ]


def brute_force_scores(rows, order=3, smoothing=Smoothing()):
    """Yield reference scores for (doc_id, text, is_train) rows using the recursive definition."""
    ngram_counts = Counter()
    history_counts = Counter()
    for history, token in (
        ngram
        for _, text, is_train in rows
        if is_train
        for ngram in tokens_with_history(text, order)
    ):
        for start in range(len(history) + 1):
            ngram_counts[history[start:], token] += 1
            history_counts[history[start:]] += 1
    unigram_denominator = (
        history_counts[()] + sum(not history for history, _ in ngram_counts) + 1
    )

    def probability(history, token):
        if not history:
            return (ngram_counts[(), token] + 1) / unigram_denominator
        backoff_prob = probability(history[1:], token)
        prior = smoothing.prior
        smoothed_prob = (ngram_counts[history, token] + prior * backoff_prob) / (
            history_counts[history] + prior
        )
        return (
            1 - smoothing.reserve
        ) * smoothed_prob + smoothing.reserve * backoff_prob

    for doc_id, text, is_train in rows:
        ngrams = tokens_with_history(text, order)
        n_known = sum(ngram_counts[(), token] > 0 for _, token in ngrams)
        unigram_score = sum(math.log10(probability((), token)) for _, token in ngrams)
        score = sum(math.log10(probability(*ngram)) for ngram in ngrams)
        yield doc_id, is_train, len(
            ngrams
        ), n_known, unigram_score, score, history_counts[()]


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (repr(row[:4]), row[5]))

    assert sort_rows(actual) == [
        pytest.approx(row, abs=1e-9 * row[2]) for row in sort_rows(expected)
    ]


def is_web_source():
    return F.col("source") == "web"


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_recursive_definition(spark, order):
    regular_rows = [
        (n, generate_text(n, 17 * n, vocabulary=3 + n), "web" if n % 3 else "new")
        for n in range(30)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *regular_rows]
    scores = score_texts(
        corpus.with_conflicting_columns(table(spark, rows)), is_web_source(), order
    )
    expected = brute_force_scores(
        [(id_, text, source == "web") for id_, text, source in rows], order
    )
    assert_close(collect_rows(scores), expected)


def test_scores_are_unchanged_when_blocks_span_multiple_panels(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_text(n, 400, vocabulary=3 + n), "web") for n in range(12)),
    ]
    scores = score_texts(
        table(spark, rows).repartition(4), is_web_source(), panel_size=2
    )
    expected = brute_force_scores(
        [(id_, text, source == "web") for id_, text, source in rows]
    )
    assert_close(collect_rows(scores), expected)


def test_text_longer_than_a_block_is_not_truncated(spark):
    rows = [(1, corpus.LONG_TEXT, "new"), (2, corpus.LONG_TEXT[-3000:], "web")]
    expected = brute_force_scores(
        [(id_, text, source == "web") for id_, text, source in rows], 2
    )
    assert_close(
        collect_rows(score_texts(table(spark, rows), is_web_source(), 2)), expected
    )


def test_observed_and_backoff_probability_mass_sums_to_one():
    smoothing = Smoothing()
    next_token_counts = [5, 1, 30]
    observed_mass = sum(
        smoothing.own_share(count, sum(next_token_counts))
        for count in next_token_counts
    )
    assert observed_mass + smoothing.backoff(sum(next_token_counts)) == pytest.approx(1)
    assert smoothing.backoff(0) == 1


def test_word_order_affects_held_out_score(spark):
    words = generate_text(1, 30).split()
    rows = [
        *[(0, " ".join(words), "web")] * 20,
        (1, " ".join(words)),
        (2, " ".join(words[::-1])),
    ]
    original_doc, reversed_doc = collect_records(
        score_texts(table(spark, rows), is_web_source())
    )[-2:]
    assert original_doc.unigram_score == pytest.approx(reversed_doc.unigram_score)
    assert reversed_doc.score < original_doc.unigram_score < original_doc.score


def test_scores_are_zero_without_training_data(spark):
    scores = score_texts(table(spark, [(1, "some words"), (2, None)]), is_web_source())
    assert collect_rows(scores) == [
        (1, False, 3, 0, 0, 0, 0),
        (2, False, 1, 0, 0, 0, 0),
    ]


def test_report_matches_brute_force(spark, sample_dir):
    texts = corpus.read_table_rows(sample_dir, "documents", "doc_id", "text")
    rows = [(id_, text, zlib.crc32(str(id_).encode()) % 7 != 2) for id_, text in texts]
    report = plans.language_model_scores(spark, sample_dir).select(
        "doc_id",
        ~F.col("held_out"),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    )
    assert_close(collect_rows(report), brute_force_scores(rows))
