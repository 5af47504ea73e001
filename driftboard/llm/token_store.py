"""On-disk storage of token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own. A dictionary trained on their token id arrays recovers
much of the compression ratio while preserving random access. A store is a directory containing:

* ``<sha256>.dict``: the dictionary, named by its hash;
* ``*.tok``: a header with the token id width and the dictionary's hash, then one frame per document.
  Reading the files in name order yields the documents in id order;
* ``index``: a Parquet table of each document's file, byte range and token range.
"""

import hashlib
import math
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from driftboard.llm.batches import balanced_slices, text_slices, to_utf8_bytes
from driftboard.llm.files import create, create_output_dir, open_seekable
from driftboard.llm.frames import bounded_sample
from driftboard.llm.tokenising import Encoder
from driftboard.sources import storage
from driftboard.sources.scratch import materialise

_MAGIC = b"TOKZ"
_HEADER_FORMAT = "<4sB32s"
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, n_tokens long, start long"
)


@dataclass(frozen=True)
class TokenStoreSettings:
    """Settings for the end-of-document token, approximate text limit per file, and dictionary.

    The dictionary is trained on texts of up to ``short_text_bytes`` among ``sample_size`` documents.
    """

    end_id: int = 0
    text_bytes_per_file: int = 128 << 20
    dictionary_bytes: int = 112 << 10
    sample_size: int = 2_000
    short_text_bytes: int = 8 << 10


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: Path | str,
    settings: TokenStoreSettings = TokenStoreSettings(),
) -> None:
    """Tokenise every row with the JSON ``tokenizer_file`` into ``store_dir``, which must not exist.

    A null or empty text is encoded as just the end-of-document token. Rows with a null id come last,
    and rows with the same id are all written, ordered by a hash of their text.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        F.col("doc_id").cast("long"),
        to_utf8_bytes(F.make_valid_utf8("text")).alias("text"),
    )
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    store_uri = create_output_dir(docs.sparkSession, store_dir)

    short_text = F.when(
        F.octet_length("text") <= settings.short_text_bytes, F.col("text")
    )
    sample = bounded_sample(texts, settings.sample_size, "doc_id", "text")
    sample = sample.select(short_text.alias("text")).toArrow()
    encoder = Encoder(tokenizer_broadcast.value, settings.end_id)
    training_samples = encoder.encode(sample["text"].combine_chunks().drop_null())
    dictionary = _train_dictionary(training_samples, settings.dictionary_bytes)
    digest = hashlib.sha256(dictionary).digest()
    header = struct.pack(_HEADER_FORMAT, _MAGIC, encoder.id_type.itemsize, digest)
    with create(f"{store_uri}/{digest.hex()}.dict") as file:
        file.write(dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        )
        # groupby yields one group, and so one file, per non-empty partition and none for an empty one.
        for partition_id, partition_slices in groupby(
            slices, lambda _: TaskContext.get().partitionId()
        ):
            filename = f"{partition_id:08d}-{uuid.uuid4().hex}.tok"
            with create(f"{store_uri}/{filename}") as file:
                file.write(header)
                task_encoder = Encoder(tokenizer_broadcast.value, settings.end_id)
                yield from _write_frames(
                    partition_slices, file, filename, task_encoder, dictionary
                )

    partitioned_texts, n_files = _range_partition_by_bytes(
        texts, settings.text_bytes_per_file
    )
    sorted_texts = partitioned_texts.sortWithinPartitions(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    index = _with_global_offsets(
        materialise(
            sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA), "token-index"
        )
    )
    sorted_index = index.repartitionByRange(n_files, "start").sortWithinPartitions(
        "start"
    )
    sorted_index.write.parquet(f"{store_uri}/index")


def _range_partition_by_bytes(
    texts: DataFrame, max_bytes: int
) -> tuple[DataFrame, int]:
    """Range-partition by id, balancing text bytes, and return the rows and the partition count.

    A partition's text can exceed ``max_bytes`` only because of its last document, including that
    row's duplicates from the same input partition.
    """
    # Duplicate rows can be in any order, so the source partition id is used to split a hot key.
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    keyed_texts = texts.withColumn("key", sort_key)
    # Count the end-of-document token as one byte, so that empty texts are distributed too.
    sizes = keyed_texts.select("key", (F.octet_length("text") + 1).alias("size"))
    sizes = materialise(
        sizes.groupBy("key").agg(F.sum("size").alias("size")), "text-sizes"
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    # Target a multiple of the core count, so that no core idles during the last wave of tasks.
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    target_partitions = n_cores * math.ceil(total_bytes / max_bytes / n_cores)
    boundaries = _compute_range_boundaries(
        sizes, math.ceil(total_bytes / target_partitions)
    )
    n_ranges = max(1, len(boundaries))

    # Binary search for the last range that starts at or before the row's key.
    lower_bounds = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(sizes.schema["key"].dataType)
    )
    steps = F.lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= F.col("key"), index + step
        ).otherwise(index)

    with_range_id = keyed_texts.select(
        *texts.columns, F.aggregate(steps, F.lit(0), advance_search).alias("range")
    )
    return with_range_id.repartitionById(n_ranges, "range").drop("range"), n_ranges


def _compute_range_boundaries(sizes: DataFrame, target_bytes: int) -> list[str]:
    """Return the first ``key`` starting in each ``target_bytes`` interval, in order and as JSON."""
    partitioned = sizes.repartitionByRange("key").withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = materialise(partitioned, "ordered-text-sizes")
    partition_sizes = partitioned.groupBy("part").agg(F.sum("size").alias("in_part"))
    partition_offset = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    joined = partitioned.join(
        F.broadcast(partition_sizes.select("part", partition_offset.alias("earlier"))),
        "part",
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("part").orderBy("key")
    ) - F.col("size")
    with_range_id = joined.withColumn(
        "share", F.floor((F.col("earlier") + local_offset) / target_bytes)
    )
    boundaries = with_range_id.groupBy("share").agg(F.to_json(F.min("key")))
    return [boundary for _, boundary in sorted(boundaries.collect())]


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Add the token count of all earlier files to each ``start``, sorting only one row per file."""
    file_totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    base_offset = F.sum("in_file").over(Window.orderBy("file")) - F.col("in_file")
    joined = entries.join(
        file_totals.select("file", base_offset.alias("before")), "file"
    )
    return joined.withColumn("start", F.col("before") + F.col("start")).select(
        *entries.columns
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw samples as the dictionary.
        return (bytes(8) + b"".join(samples))[:size]


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    file: pa.NativeFile,
    filename: str,
    encoder: Encoder,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Append one frame per document and yield index rows with file-relative offsets."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True, write_dict_id=False
    )
    byte_offset = struct.calcsize(_HEADER_FORMAT)
    token_offset = 0
    for batch in batches:
        token_arrays = encoder.encode(batch["text"])
        lengths = np.array(
            [file.write(compressor.compress(ids)) for ids in token_arrays]
        )
        n_tokens = (
            np.array([len(ids) for ids in token_arrays]) // encoder.id_type.itemsize
        )
        entries = {
            "doc_id": batch["doc_id"],
            "file": pa.repeat(filename, len(batch)),
            "offset": byte_offset + np.cumsum(lengths) - lengths,
            "length": lengths,
            "n_tokens": n_tokens,
            "start": token_offset + np.cumsum(n_tokens) - n_tokens,
        }
        byte_offset = byte_offset + lengths.sum()
        token_offset = token_offset + n_tokens.sum()
        yield pa.record_batch(entries)


def read_token_store(
    spark: SparkSession, store_dir: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and token ``ids``.

    Token ids are serialised as little-endian unsigned 32-bit integers, whatever their width on disk.
    If ``where``, a predicate on ``doc_id``, is given, only the matching documents' frames are read.
    """
    store_uri = storage.qualify_path(spark, store_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _FrameReader(store_uri)
        for batch in batches:
            for entries in _coalesce_reads(batch):
                ids = pa.array(reader.read(entries), pa.binary())
                yield entries.select(["doc_id", "start"]).append_column("ids", ids)

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")
    filtered_index = index if where is None else index.filter(where)
    return filtered_index.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into runs of contiguous frames that fit in one read of a few megabytes."""
    files, offsets, lengths = (
        np.asarray(entries[name]) for name in ("file", "offset", "length")
    )
    is_run_boundary = (files[1:] != files[:-1]) | (
        offsets[1:] != (offsets + lengths)[:-1]
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(is_run_boundary) + 1), len(entries)]
    ):
        run = entries[start:stop]
        yield from (
            run[rows] for rows in balanced_slices(4 * run["n_tokens"].to_numpy())
        )


class _FrameReader:
    """Reads runs of contiguous frames, loading and verifying each dictionary once."""

    def __init__(self, store_uri: str):
        self._address = store_uri
        self._decompressors: dict[bytes, zstandard.ZstdDecompressor] = {}

    def read(self, entries: pa.RecordBatch) -> list[bytes]:
        filename = entries["file"][0].as_py()
        end_offsets = np.cumsum(entries["length"].to_numpy())
        with open_seekable(f"{self._address}/{filename}") as file:
            magic, id_width, digest = struct.unpack(
                _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
            )
            data = file.read_at(int(end_offsets[-1]), entries["offset"][0].as_py())
        if magic != _MAGIC:
            raise ValueError(f"{filename} is not a token file")
        decompress = self._decompressor(digest).decompress
        token_arrays = (
            decompress(data[start:stop]) for start, stop in pairwise([0, *end_offsets])
        )
        return [
            np.frombuffer(ids, f"<u{id_width}").astype("<u4").tobytes()
            for ids in token_arrays
        ]

    def _decompressor(self, digest: bytes) -> zstandard.ZstdDecompressor:
        if digest not in self._decompressors:
            with open_seekable(f"{self._address}/{digest.hex()}.dict") as file:
                dictionary = file.read()
            if hashlib.sha256(dictionary).digest() != digest:
                raise ValueError(f"the dictionary {digest.hex()} is damaged")
            compression_dict = zstandard.ZstdCompressionDict(dictionary)
            self._decompressors[digest] = zstandard.ZstdDecompressor(
                dict_data=compression_dict
            )
        return self._decompressors[digest]
