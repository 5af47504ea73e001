"""Hadoop FileSystem helpers for local disk, HDFS and object storage."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a mounted disk rather than HDFS or object storage."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def has_commit_log(spark: SparkSession, table: str) -> bool:
    """Return whether a table has a file sink commit log, which limits reads to committed files."""
    return exists(spark, f"{table}/_spark_metadata")


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of a directory's ``<column>=<value>`` partitions as sorted strings."""
    name_parts = (name.partition("=") for name in list_dir(spark, folder))
    return [value for key, _, value in name_parts if key == column]


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_if_absent(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file if it doesn't exist. Readers never see a partial write."""
    if not exists(spark, path):
        fs, temp_path = _get_fs_and_path(spark, hidden_sibling_path(path, "draft"))
        output_stream = fs.create(temp_path, True)
        try:
            output_stream.write(content)
        finally:
            output_stream.close()
        move_into_place(spark, temp_path.toString(), path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across filesystems."""
    copy_args = *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def hidden_sibling_path(path: str, suffix: str) -> str:
    """Return the sibling path ``.<name>.<suffix>``, which Spark's readers skip."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{suffix}"


def move_into_place(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source = _get_fs_and_path(spark, staged)
    _, destination = _get_fs_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not move {staged} to {target}")
