import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftboard.llm import plans
from driftboard.llm.token_store import (
    TokenStoreSettings,
    read_token_store,
    write_token_store,
)
from driftboard.llm.tokenising import Encoder, tokenizer_path
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table

TEXT_FRAGMENTS = [
    *" \n\t.,'sa1é×à😀\u00a0\u2003\u3000\x1c\x85",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(plans.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def both_ways(request):
    tokenizer_json = tokenizer_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, end_id=0), Tokenizer.from_str(tokenizer_json)


def encode_whole_texts(tokenizer, texts, end_id=0):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=5))
def test_chunked_encoding_matches_whole_text_encoding(both_ways, texts):
    encoder, tokenizer = both_ways
    encoded = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    encoded_uint32 = [
        np.frombuffer(ids, encoder.id_type).astype("<u4").tobytes() for ids in encoded
    ]
    assert encoded_uint32 == encode_whole_texts(tokenizer, texts)


@pytest.mark.parametrize(
    ("end_id", "extra"),
    [(0, corpus.LONG_TEXT), (70_000, "")],
    ids=["narrow ids", "wide ids"],
)
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, path, end_id, extra
):
    rows = [*EDGE_CASE_DOCUMENTS, (1, extra)]
    store_dir = f"{tmp_path}/a store"
    docs_df = corpus.with_conflicting_columns(table(spark, rows))
    write_token_store(docs_df, store_dir, path, TokenStoreSettings(end_id=end_id))
    stored_rows = collect_rows(
        read_token_store(spark, store_dir).select("start", "doc_id", "ids")
    )
    offsets, doc_ids, token_ids = zip(*stored_rows)

    expected = encode_whole_texts(
        Tokenizer.from_file(str(path)), (row[1] for row in rows), end_id
    )
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        zip((row[0] for row in rows), expected)
    )
    assert list(doc_ids) == sorted(doc_ids, key=lambda id_: (id_ is None, id_ or 0))
    assert offsets == tuple(
        accumulate((len(array) // 4 for array in token_ids[:-1]), initial=0)
    )


def test_short_documents_support_dictionary_compression_and_random_access(
    spark, tmp_path, path
):
    texts = [generate_text(n, 40, vocabulary=60) for n in range(600)]
    store_dir = f"{tmp_path}/store"
    write_token_store(table(spark, list(enumerate(texts))), store_dir, path)
    expected = encode_whole_texts(Tokenizer.from_file(str(path)), texts)
    encoded_uint16 = (
        np.frombuffer(ids, "<u4").astype("<u2").tobytes() for ids in expected
    )
    baseline_bytes = sum(len(zstandard.compress(ids)) for ids in encoded_uint16)
    assert (
        sum(file.stat().st_size for file in Path(store_dir).glob("*.tok"))
        < 0.8 * baseline_bytes
    )

    filtered_df = read_token_store(
        spark, store_dir, F.col("doc_id").isin(3, 5, 6, 599)
    ).drop("start")
    assert collect_rows(filtered_df) == [
        (doc_id, expected[doc_id]) for doc_id in (3, 5, 6, 599)
    ]

    # Deliberately truncate the dictionary to test corruption detection.
    (dictionary_path,) = Path(store_dir).glob("*.dict")
    dictionary_path.write_bytes(dictionary_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, store_dir).collect()


def test_round_trip_report_matches_whole_text_encoding(spark, sample_dir, path):
    doc_ids, texts = zip(
        *sorted(corpus.read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_arrays = encode_whole_texts(Tokenizer.from_file(str(path)), texts)
    token_counts = [len(ids) // 4 for ids in token_arrays]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, token_arrays),
    )
    assert collect_rows(plans.token_round_trip(spark, sample_dir)) == list(expected)


def test_skewed_duplicate_rows_are_distributed_across_files(spark, tmp_path, path):
    docs_df = table(spark, [(1, "Hello"), *[(2, "Hello")] * 3_000, (3, "Hello")])
    store_dir = f"{tmp_path}/store"
    write_token_store(docs_df, store_dir, path)
    stored_rows = collect_rows(
        read_token_store(spark, store_dir).select("start", "doc_id")
    )
    assert stored_rows == list(zip(range(0, 6_004, 2), [1, *[2] * 3_000, 3]))
    docs_per_file = collect_rows(
        spark.read.parquet(f"{store_dir}/index").groupBy("file").count()
    )
    assert max(n_docs for _, n_docs in docs_per_file) < 1_500


def test_file_size_stays_bounded_with_rare_long_documents(spark, tmp_path, path):
    texts = [*["Hello"] * 3_000, *(generate_text(n, 2_000) for n in range(60))]
    store_dir = f"{tmp_path}/store"
    store_settings = TokenStoreSettings(text_bytes_per_file=30_000, sample_size=5)
    write_token_store(
        table(spark, list(enumerate(texts))), store_dir, path, store_settings
    )
    index_rows = collect_rows(
        spark.read.parquet(f"{store_dir}/index").select("start", "doc_id", "file")
    )
    assert [doc_id for _, doc_id, _ in index_rows] == list(range(len(texts)))
    text_bytes_by_file = Counter()
    for _, doc_id, file in index_rows:
        text_bytes_by_file[file] += len(texts[doc_id])
    assert max(text_bytes_by_file.values()) < store_settings.text_bytes_per_file + max(
        map(len, texts)
    )


def test_empty_input_produces_empty_store(spark, tmp_path, path):
    write_token_store(table(spark, [(1, "Hello")]).limit(0), f"{tmp_path}/store", path)
    assert collect_rows(read_token_store(spark, f"{tmp_path}/store")) == []
