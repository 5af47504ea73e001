import base64
import hashlib
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from driftboard.llm import plans, warc
from driftboard.llm.warc import ArchiveSettings
from driftboard.llm.warc_records import parse_records
from tests.comparison import collect_records, collect_rows
from tests.llm import corpus
from tests.llm.corpus import PAGE_SCHEMA, generate_text, table

# The payload that mimics a WARC record and the URL with an injected header are synthetic test data.
PAGES = [
    *(
        (n, f"https://a.example/{n}", generate_text(n % 40, 100))
        for n in range(120, 0, -1)
    ),
    *[(200, "https://a.example/again", "<p>twice</p>")] * 2,
    (201, None, None),
    (202, "", ""),
    (
        203,
        "https://a.example/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 1\r\n\r\nü😀",
    ),
    (203, "https://ü.example/", corpus.LONG_TEXT),
    (None, "https://a.example/null", "<p>twice</p>"),
    *[(None, None, "only without an id")] * 2,
]
SMALL_SETTINGS = ArchiveSettings(frame_bytes=3000, bundle_bytes=5000)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = f"{tmp_path_factory.mktemp('warc')}/an archive"
    warc.write_archive(
        corpus.with_conflicting_columns(table(spark, PAGES, PAGE_SCHEMA)),
        archive_dir,
        SMALL_SETTINGS,
    )
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    records = collect_records(warc.read_archive(spark, archive))
    records_by_id = {record.record_id: record for record in records}
    restored_pages = []
    for record in records:
        response = records_by_id[record.refers_to_record or record.record_id]
        html = response.payload.decode()
        restored_pages.append((record.page_id, html))
        page_ids = [
            page[0] for page in PAGES if (page[2] or "") == html and page[0] is not None
        ]
        assert (response.record_type, response.page_id) == (
            "response",
            min(page_ids, default=None),
        )
        assert (record.payload_bytes, record.payload_digest) == (
            len(html.encode()),
            digest(html),
        )
        if record is not response:
            assert (record.record_type, record.refers_to) == (
                "revisit",
                response.page_id,
            )
    assert Counter(restored_pages) == Counter(
        (id_, html or "") for id_, _, html in PAGES
    )
    assert len(records_by_id) == len(PAGES)
    assert sum(r.payload is not None for r in records) == len(
        {html for _, html in restored_pages}
    )
    expected_urls = {
        None,
        "",
        "https://ü.example/",
        "https://a.example/x%0D%0AWARC-Type:%20revisit",
    }
    assert expected_urls <= {record.url for record in records}


def test_bundles_are_readable_by_standard_zstd_decompressor(archive):
    bundle_paths = list(Path(archive).glob("*.warc.zst"))
    reader = zstandard.ZstdDecompressor().stream_reader
    contents = [
        reader(path.read_bytes(), read_across_frames=True).read()
        for path in bundle_paths
    ]
    assert len(bundle_paths) > 2 and all(
        data.startswith(b"WARC/1.1\r\n") for data in contents
    )
    assert all(
        path.read_bytes().endswith(bytes.fromhex("b1ea928f")) for path in bundle_paths
    )
    assert sum(1 for data in contents for _ in parse_records(data)) == len(PAGES)


def test_fetch_reads_only_requested_frames_and_full_scan_detects_corruption(
    spark, tmp_path
):
    archive_dir = f"{tmp_path}/archive"
    warc.write_archive(
        table(spark, PAGES[:120], PAGE_SCHEMA), archive_dir, SMALL_SETTINGS
    )
    requested_df = warc.read_index(spark, archive_dir).filter(
        "frame > 0 AND offset > 0"
    )
    expected = collect_rows(
        warc.read_archive(spark, archive_dir).join(
            requested_df, "record_id", "left_semi"
        )
    )
    # Deliberately corrupt the first frame of each bundle.
    for path in Path(archive_dir).glob("*.warc.zst"):
        path.write_bytes(bytes(40) + path.read_bytes()[40:])
    assert (
        collect_rows(warc.fetch_records(requested_df.union(requested_df), archive_dir))
        == expected
        != []
    )
    with pytest.raises(PythonException):
        warc.read_archive(spark, archive_dir).collect()


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "", "abc"), (2, "", "abc"), (3, "", "abcd"), (4, "", "abcd")],
        PAGE_SCHEMA,
    )
    warc.write_archive(
        pages_df, f"{tmp_path}/archive", ArchiveSettings(min_revisit_bytes=4)
    )
    records_df = warc.read_archive(spark, f"{tmp_path}/archive").select(
        "page_id", "refers_to"
    )
    assert collect_rows(records_df) == [(1, None), (2, None), (3, None), (4, 3)]


def test_skewed_duplicate_pages_are_distributed_across_bundles_with_one_response(
    spark, tmp_path
):
    rows = [*[(7, "", "same")] * 30_000, (8, "", "same"), *[(None, "", "same")] * 3_000]
    archive_dir = f"{tmp_path}/archive"
    warc.write_archive(
        table(corpus.session_without_coalescing(spark), rows, PAGE_SCHEMA), archive_dir
    )
    records = warc.read_archive(spark, archive_dir).toArrow().to_pylist()
    (response,) = (record for record in records if record["record_type"] == "response")
    assert response["page_id"] == 7
    assert Counter(record["page_id"] for record in records) == Counter(
        row[0] for row in rows
    )
    assert len({record["record_id"] for record in records}) == len(rows)
    assert {record["refers_to_record"] for record in records} == {
        None,
        response["record_id"],
    }
    records_per_bundle = collect_rows(
        warc.read_index(spark, archive_dir).groupBy("bundle").count()
    )
    assert max(n_records for _, n_records in records_per_bundle) < len(rows) / 2


def test_write_fails_if_output_directory_exists(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(table(spark, [], PAGE_SCHEMA), archive)


def test_round_trip_report_includes_size_and_digest_of_every_page(spark, sample_dir):
    pages = corpus.read_table_rows(sample_dir, "pages", "page_id", "html")
    report_df = plans.warc_round_trip(spark, sample_dir)
    assert collect_rows(
        report_df.select("page_id", "payload_bytes", "payload_digest")
    ) == sorted((id_, len(html.encode()), digest(html)) for id_, html in pages)
