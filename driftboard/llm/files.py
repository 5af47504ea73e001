"""Helpers for reading and writing custom file formats on shared storage from Spark tasks.

Any Arrow-supported filesystem works: a mounted disk, HDFS, S3, GCS or Azure. Each task attempt
writes to unique file names, and an index committed by Spark lists the valid files. A failed or
retried task therefore leaves at most an orphaned file.
"""

import re

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from driftboard.sources import storage


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory that must not already exist and return its fully qualified URI."""
    if storage.exists(spark, path):
        raise FileExistsError(path)
    storage.make_dirs(spark, path)
    return storage.qualify_path(spark, path)


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
