from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftboard.llm import plans
from driftboard.llm.__main__ import main
from driftboard.sources.schemas import BIGINT, INT, build_struct
from driftboard.sources.scratch import materialise
from tests.comparison import collect_rows
from tests.feed import deliver
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table

TABLE_SCHEMAS = {
    "documents": corpus.DOCUMENT_SCHEMA,
    "benchmark": corpus.BENCHMARK_ITEM_SCHEMA,
    "pages": corpus.PAGE_SCHEMA,
    "labels": build_struct(doc_id=BIGINT, quality=INT),
}
REPORTS = (*plans.REPORTS, corpus_pipeline.run)

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 2000 if n == 0 else 60), f"source {n % 2}") for n in range(40)
]
LOW_QUALITY_DOCUMENT = (100, "buy now " * 30, "source 0")
DUPLICATE_DOCUMENT = (101, CLEAN_DOCUMENTS[1][1].replace(" ", "\n"), "source 0")
NEAR_DUPLICATE_DOCUMENT = (102, f"{CLEAN_DOCUMENTS[0][1]} more", "source 1")
CONTAMINATED_DOCUMENT = (
    103,
    f"{generate_text(103, 40)} {generate_text(500, 10)}",
    "source 1",
)
INPUT_DOCUMENTS = [
    *CLEAN_DOCUMENTS,
    LOW_QUALITY_DOCUMENT,
    DUPLICATE_DOCUMENT,
    NEAR_DUPLICATE_DOCUMENT,
    CONTAMINATED_DOCUMENT,
]


def dataset(data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        deliver(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


@pytest.fixture
def planted_dir(tmp_path):
    return dataset(
        tmp_path, documents=INPUT_DOCUMENTS, benchmark=[(1, generate_text(500, 20))]
    )


def test_each_stage_transforms_previous_stage_output(spark, planted_dir):
    docs = corpus.with_conflicting_columns(
        table(spark, [*INPUT_DOCUMENTS, *EDGE_CASE_DOCUMENTS])
    )
    columns = docs.columns
    snapshots = [Counter([*INPUT_DOCUMENTS, *EDGE_CASE_DOCUMENTS])]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, planted_dir), name)
        assert docs.columns == columns
        snapshots.append(Counter(collect_rows(docs.select("doc_id", "text", "source"))))

    raw, filtered, deduplicated, decontaminated, mixed, sharded = snapshots
    too_short = [row for row in EDGE_CASE_DOCUMENTS if len(row[1] or "") < 20]
    assert raw - filtered == Counter([LOW_QUALITY_DOCUMENT, *too_short])
    assert filtered - deduplicated == Counter(
        [
            DUPLICATE_DOCUMENT,
            NEAR_DUPLICATE_DOCUMENT,
            (9010, generate_text(9010, 40), "web"),
        ]
    )
    assert deduplicated - decontaminated == Counter([CONTAMINATED_DOCUMENT])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert sharded == mixed
    assert corpus.get_preserved_columns(docs) == set(corpus.CONFLICTING_COLUMNS) - {
        "shard",
        "slot",
    }


def test_run_assigns_unique_slot_to_each_clean_document_copy(spark, planted_dir):
    result_df = corpus_pipeline.run(spark, planted_dir)
    rows = collect_rows(result_df)
    assert result_df.columns == [*corpus.DOCUMENT_SCHEMA.names, "shard", "slot"]
    assert {row[:3] for row in rows} <= set(CLEAN_DOCUMENTS)
    assert len({row[3:] for row in rows}) == len(rows) > len(CLEAN_DOCUMENTS)


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    calls = []

    def keep_clean(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id < 100")

    def fail_once(spark, docs, sf_dir):
        calls.append("second")
        should_pass = (F.col("doc_id") != 7) | F.lit(calls.count("second") > 1)
        return docs.filter(F.isnull(F.assert_true(should_pass, "interrupted")))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_clean), ("second", fail_once)]
    )
    input_dir = dataset(tmp_path / "planted", documents=INPUT_DOCUMENTS)
    checkpoint_dir = str(tmp_path / "work")
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, checkpoint_dir)
    assert (
        collect_rows(
            corpus_pipeline.run_with_checkpoints(spark, input_dir, checkpoint_dir)
        )
        == CLEAN_DOCUMENTS
    )
    assert (
        collect_rows(
            corpus_pipeline.run_with_checkpoints(spark, f"{input_dir}/", checkpoint_dir)
        )
        == CLEAN_DOCUMENTS
    )
    assert calls == ["first", "second", "second"]

    other_input_dir = dataset(tmp_path / "other", documents=CLEAN_DOCUMENTS[:3])
    assert (
        collect_rows(
            corpus_pipeline.run_with_checkpoints(spark, other_input_dir, checkpoint_dir)
        )
        == CLEAN_DOCUMENTS[:3]
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_produce_no_rows(spark, tmp_path, report):
    assert collect_rows(report(spark, dataset(tmp_path))) == []


def test_cli_writes_report(spark, planted_dir):
    main(["quality_verdicts", planted_dir, f"{planted_dir}/report"], spark)
    rejected_df = spark.read.parquet(f"{planted_dir}/report").filter("NOT kept")
    assert collect_rows(rejected_df.select("doc_id")) == [LOW_QUALITY_DOCUMENT[:1]]
