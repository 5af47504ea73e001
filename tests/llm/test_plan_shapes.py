"""Check that the operators produce query plans that scale to a large corpus."""

import re

import pytest

import corpus_pipeline
from driftboard.llm import plans
from tests.test_scaling import get_query_plan


@pytest.mark.parametrize(
    ("stage", "n_shuffles"), list(zip(dict(corpus_pipeline.STAGES), [0, 1, 0, 0, 1]))
)
def test_stage_shuffles_text_column_at_most_once(spark, sample_dir, stage, n_shuffles):
    session = spark.newSession()
    if n_shuffles:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = plans.read_table(session, sample_dir, "documents")
    plan = get_query_plan(
        dict(corpus_pipeline.STAGES)[stage](session, docs, sample_dir)
    )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == n_shuffles
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("report", [plans.source_mix, plans.url_verdicts])
def test_mixing_and_url_filtering_use_no_python_udfs(spark, sample_dir, report):
    plan = get_query_plan(report(spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|html", plan)


def test_near_deduplication_applies_partial_window_limit_before_shuffle(
    spark, sample_dir
):
    docs = plans.read_table(spark, sample_dir, "documents")
    plan = get_query_plan(corpus_pipeline.drop_near_duplicates(spark, docs, sample_dir))
    assert "row_number(), 1, Partial" in plan
