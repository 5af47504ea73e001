"""Builders for small test corpora. All texts, pages and URLs are synthetic."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.sources.schemas import BIGINT, STRING, build_struct
from tests.feed import frame

DOCUMENT_SCHEMA = build_struct(doc_id=BIGINT, text=STRING, source=STRING)
PAGE_SCHEMA = build_struct(page_id=BIGINT, url=STRING, html=STRING)
BENCHMARK_ITEM_SCHEMA = build_struct(item_id=BIGINT, text=STRING)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "cell _cell document copy group place mix count key size rate weight rank label fingerprint "
    "token shard slot probabilities host path rule verdict page suffix entropy payload odd.name"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    word_ids = Random(seed).choices(range(100, 100 + vocabulary), k=n_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeioulmnrs")
    )


LONG_TEXT = generate_text(-1, 900_000, vocabulary=200_000)

EDGE_CASE_DOCUMENTS = [
    (9001, None, None),
    (9002, "", "web"),
    (9003, " \t\r\n\x0b\x0c", "web"),
    (9004, "One", None),
    (9005, "TWO  Wörds", "books"),
    (9006, "ÄÖÜ İstanbul ẞ \u00a0 \u2003 😀😀 x\x00y \x1c \x85 end.", "Ärger"),
    (None, generate_text(9007, 40), "web"),
    (None, generate_text(9008, 40), None),
    (None, None, None),
    (9010, generate_text(9010, 40), "web"),
    (9010, generate_text(9010, 40), "web"),
    (9011, generate_text(9011, 40), "books"),
    (9011, generate_text(9012, 40), "web"),
    (-5, generate_text(9013, 40), ""),
]


def table(spark: SparkSession, rows: list[tuple], schema=DOCUMENT_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame from tuples, padding short rows with nulls."""
    return frame(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).repartition(3)


def session_without_coalescing(spark: SparkSession) -> SparkSession:
    """Create a session with AQE partition coalescing disabled, so that task skew is visible."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the names of the conflicting columns that are still present and unchanged."""
    result = df.toArrow()
    present = set(CONFLICTING_COLUMNS) & set(result.column_names)
    return {
        name for name in present if result[name].to_pylist() == ["theirs"] * len(result)
    }


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a dataset table as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
