import numpy as np
import pyarrow as pa
import pytest

from driftboard.llm import plans
from driftboard.llm.classifier import ClassifierSettings, Features, train_classifier
from driftboard.sources.schemas import BIGINT, INT, build_struct
from tests.comparison import collect_records, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table

LABEL_SCHEMA = build_struct(doc_id=BIGINT, label=INT)
SMALL_SETTINGS = ClassifierSettings(
    n_classes=3, buckets=1 << 14, workers=2, passes=2, min_steps=300
)
CLASS_SUFFIXES = ("", "xq", "zk")


def add_class_suffix(doc_id, text=None):
    """Return a text whose only class signal is its word suffix; default words rarely repeat."""
    words = (text or generate_text(doc_id, 25, vocabulary=10**7)).split()
    return " ".join(word + CLASS_SUFFIXES[doc_id % 3] for word in words)


def test_mean_embeddings_match_between_scoring_and_training():
    texts = pa.array(
        [(row[1] or "").encode() for row in EDGE_CASE_DOCUMENTS] + [b"a a \xff b a"]
    )
    embeddings = np.random.default_rng(0).normal(size=(SMALL_SETTINGS.buckets, 2))
    bags = (
        Features(texts[row : row + 1], SMALL_SETTINGS).bag()
        for row in range(len(texts))
    )
    expected = np.array([weights @ embeddings[indices] for indices, weights in bags])
    assert Features(texts, SMALL_SETTINGS).means(embeddings) == pytest.approx(
        expected, abs=1e-5
    )


def test_classifies_unseen_words_by_subwords_with_edge_case_rows(spark):
    rows = [*((n, add_class_suffix(n)) for n in range(120)), *EDGE_CASE_DOCUMENTS]
    edge_case_labels = [
        (None, 1),
        (3, None),
        (4, 7),
        (555, 1),
        (9001, 0),
        (9010, 0),
        (9010, 1),
    ]
    labels = table(
        spark, [(n, n % 3) for n in range(90)] * 2 + edge_case_labels, LABEL_SCHEMA
    )
    model = train_classifier(
        corpus.with_conflicting_columns(table(spark, rows)), labels, SMALL_SETTINGS
    )
    retrained_model = train_classifier(table(spark, rows[::-1]), labels, SMALL_SETTINGS)
    assert np.array_equal(model.embeddings, retrained_model.embeddings)

    text_with_misleading_prefix = (
        f"{add_class_suffix(1)} {add_class_suffix(2, corpus.LONG_TEXT)}"
    )
    docs = corpus.with_conflicting_columns(
        table(spark, [*rows, (122, text_with_misleading_prefix)])
    )
    scored_df = model.with_probabilities(docs)
    actual = collect_rows(scored_df.select("doc_id", "probabilities"))
    probs_by_id = dict(actual)
    assert [sum(probs) for _, probs in actual] == pytest.approx([1] * (len(rows) + 1))
    assert all(np.argmax(probs_by_id[n]) == n % 3 for n in (*range(90, 120), 122))
    assert probs_by_id[9001] == probs_by_id[9002] == probs_by_id[9003]
    assert corpus.get_preserved_columns(scored_df) == set(
        corpus.CONFLICTING_COLUMNS
    ) - {"probabilities"}


def test_probabilities_are_uniform_without_labels(spark):
    docs = table(spark, [(1, "some words")])
    model = train_classifier(docs, table(spark, [], LABEL_SCHEMA))
    assert collect_rows(model.with_probabilities(docs).select("probabilities")) == [
        ([0.5, 0.5],)
    ]


def test_report_predicts_quality_of_held_out_documents(spark, sample_dir):
    quality = dict(corpus.read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    report = collect_records(plans.quality_scores(spark, sample_dir))
    assert len(report) == len(corpus.read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in report
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in report if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.85
