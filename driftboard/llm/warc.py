"""Read and write web archives as seekable Zstandard bundles with deduplicated payloads.

An archive is a directory of ``*.warc.zst`` bundles and a Parquet table named ``index``. The index
maps each record ID to its bundle, frame and offset within that frame, so fetching a record only
reads a footer and one frame.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftboard.llm.batches import to_utf8_bytes
from driftboard.llm.files import create, create_output_dir, open_seekable
from driftboard.llm.frames import assign_salted_buckets, salted_key
from driftboard.llm.seekable import SeekableReader, SeekableWriter
from driftboard.llm.warc_records import RECORD_SCHEMA, format_record, parse_records
from driftboard.sources import storage

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class ArchiveSettings:
    """Uncompressed frame size, compressed bundle size and minimum payload size to deduplicate."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    min_revisit_bytes: int = 0


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to ``archive_dir``, which must not already exist.

    Among pages with identical payloads, the one with the lowest ID becomes the response record and
    the rest become revisit records. Null IDs sort last, and duplicate rows yield exactly one
    response. Null HTML is written as an empty payload. Spaces and control characters in URLs are
    percent-encoded. Records are timestamped with ``captured_at``, which defaults to now.
    """
    archive_uri = create_output_dir(pages.sparkSession, archive_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundle(rows: Iterable[dict]) -> Iterator[dict]:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with create(f"{archive_uri}/{bundle}") as file:
            writer = SeekableWriter(file, settings.frame_bytes)
            for page in rows:
                record = format_record(page, warc_date)
                location = (bundle, *writer.add(record), len(record))
                yield dict(
                    zip(
                        INDEX_SCHEMA.names,
                        (page["record_id"], page["page_id"], *location),
                    )
                )
                if writer.bytes_written >= settings.bundle_bytes:
                    break
            writer.finish()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            for entries in batched(
                write_bundle(chain([first_row], rows)), _ROW_BATCH_SIZE
            ):
                yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    records = _plan_records(pages, settings.min_revisit_bytes)
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{archive_uri}/index"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive's index of record locations."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records. Revisit records include the payload's size and digest but no payload."""
    archive_uri = storage.qualify_path(spark, archive_dir)

    def scan_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with open_seekable(f"{archive_uri}/{row['bundle']}") as file:
                reader = SeekableReader(file)
                for frame_index in range(reader.n_frames):
                    yield _parse_record_batch(reader.frame(frame_index))

    bundles = read_index(spark, archive_dir).select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(
        scan_bundles, from_arrow_schema(RECORD_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the record for each distinct ``record_id``, reading only the required frames."""
    spark = record_ids.sparkSession
    archive_uri = storage.qualify_path(spark, archive_dir)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with open_seekable(f"{archive_uri}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    spans = map(itemgetter("offset", "length"), frame_entries)
                    yield _parse_record_batch(
                        b"".join(frame[start : start + size] for start, size in spans)
                    )

    locations = read_index(spark, archive_dir).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    locations_by_frame = locations.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return locations_by_frame.mapInArrow(
        fetch_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record ID and link each revisit to its response record."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    bucket_key = salted_key(F.unhex(F.sha2("payload", 256)), "page_id")
    payloads, buckets = assign_salted_buckets(
        payloads, "cell", bucket_key, F.min("page_id").alias("first_id")
    )
    buckets = buckets.withColumns(
        {"key": F.col("cell.key"), "first_part": F.col("cell.part")}
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "first_part")
    canonical_by_hash = buckets.groupBy("key").agg(F.min(sort_key).alias("first"))
    canonical_by_bucket = buckets.join(canonical_by_hash, "key").select(
        "cell", "first.first_id", "first.first_part"
    )

    page_window = Window.partitionBy("cell", "page_id").orderBy("url")
    row_key = F.col("page_id"), F.col("cell.part"), F.col("repeat")
    canonical_key = F.col("first_id"), F.col("first_part"), F.lit(1)
    # Compare as arrays for null-safe equality on IDs.
    is_canonical = F.array(*row_key) == F.array(*canonical_key)
    is_revisit = ~is_canonical & (F.octet_length("payload") >= min_revisit_bytes)
    return (
        payloads.join(canonical_by_bucket, "cell")
        .withColumn("repeat", F.row_number().over(page_window))
        .select(
            _record_id(*row_key).alias("record_id"),
            "page_id",
            "url",
            F.when(~is_revisit, F.col("payload")).alias("payload"),
            F.octet_length("payload").alias("payload_bytes"),
            F.unhex(F.sha1("payload")).alias("sha1"),
            F.when(is_revisit, _record_id(*canonical_key)).alias("refers_to_record"),
            F.when(is_revisit, F.col("first_id")).alias("refers_to"),
        )
    )


def _record_id(page_id: Column, salt: Column, occurrence: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    components = (component.cast("string") for component in (salt, occurrence, page_id))
    name = F.concat_ws("/", F.hex("cell.key"), *components)
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _parse_record_batch(data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(parse_records(data)), RECORD_SCHEMA)
