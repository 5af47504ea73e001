import re
from collections import Counter

import pytest

from driftboard.llm import plans, quality_rules
from driftboard.llm.quality_rules import RULES, QualityRule, TextMetrics
from tests.comparison import collect_records, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, read_table_rows, table

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(1, 5)} {generate_text(2, 39)} {generate_text(1, 5)}",
    "repeated_lines": "\n".join(
        ["menu", "home", "menu", generate_text(3, 40), "home", "menu", "menu"]
    ),
    "repeated_words": " ".join(
        f"{word} {word}" for word in generate_text(4, 20).split()
    ),
    "many_symbols": generate_text(5, 40).replace(" ", "# "),
    "word_length": " ".join(word * 9 for word in generate_text(6, 20).split()),
    "shouted": generate_text(7, 40).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
}


def brute_force_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("name", LOW_QUALITY_TEXTS)
def test_low_quality_text_is_rejected_only_by_expected_rule(name):
    assert [
        rule.name
        for rule in RULES
        if rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[name].encode()))
    ] == [name]


def test_texts_at_rule_thresholds_are_accepted():
    for text in (
        generate_text(1, 10),
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}",
    ):
        assert not any(rule.rejects(TextMetrics(text.encode())) for rule in RULES)


def test_metrics_match_brute_force_on_edge_case_and_long_texts(spark):
    texts = [
        *(row[1] for row in EDGE_CASE_DOCUMENTS),
        *LOW_QUALITY_TEXTS.values(),
        "a " * 7,
        "x\r\nx\n \n \nx",
    ]
    rows = list(enumerate([*texts, f"{corpus.LONG_TEXT} {corpus.LONG_TEXT[:60]}"]))
    verdict = quality_rules.evaluate_rules("text", RULES, METRIC_COLUMNS).alias(
        "verdict"
    )
    evaluated_df = (
        table(spark, rows).select("doc_id", verdict).select("doc_id", "verdict.*")
    )
    assert collect_rows(evaluated_df.drop("rejected_by")) == [
        (id_, *brute_force_metrics(text)) for id_, text in rows
    ]


def test_rules_are_ordered_by_rejections_per_cost_and_short_circuit(spark):
    def slow_predicate(metrics):
        return sum(range(200_000)) and metrics.n_words < 30

    def assert_passed_cheap_rule(metrics):
        assert metrics.n_words >= 20

    docs = table(spark, [(n, generate_text(n, n)) for n in range(40)])
    cheap_rule = QualityRule("cheap", lambda metrics: metrics.n_words < 20)
    rules = [
        QualityRule("idle", lambda metrics: False),
        QualityRule("slow", slow_predicate),
        cheap_rule,
    ]
    ordered_rules = quality_rules.plan_cascade(docs, rules)
    assert [rule.name for rule in ordered_rules] == ["cheap", "slow", "idle"]

    verdict = quality_rules.evaluate_rules(
        "text", [cheap_rule, QualityRule("later", assert_passed_cheap_rule)]
    )
    assert Counter(collect_rows(docs.select(verdict["rejected_by"]))) == {
        ("cheap",): 20,
        (None,): 20,
    }


def test_drop_rejected_evaluates_rows_independently_and_preserves_columns(spark):
    filtered_df = quality_rules.drop_rejected(
        corpus.with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    )
    expected = [
        row for row in EDGE_CASE_DOCUMENTS if brute_force_metrics(row[1])[0] >= 10
    ]
    assert Counter(
        collect_rows(filtered_df.select("doc_id", "text", "source"))
    ) == Counter(expected)
    assert corpus.get_preserved_columns(filtered_df) == set(corpus.CONFLICTING_COLUMNS)


def test_report_metrics_are_exact_and_extra_rules_keep_high_quality_documents(
    spark, sample_dir
):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    quality = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    report = collect_records(plans.quality_verdicts(spark, sample_dir))
    assert [row.doc_id for row in report] == sorted(texts)
    for row in report:
        assert tuple(
            getattr(row, name) for name in METRIC_COLUMNS
        ) == brute_force_metrics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    confusion_matrix = Counter(
        (quality.get(row.doc_id), row.kept) for row in report if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
