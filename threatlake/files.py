"""File operations built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalized URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the qualified, percent-encoded URI of a path, matching Spark's `_metadata.file_path` column."""
    return _resolve_path(spark, qualify_path(spark, path))[1].toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a hidden temporary path and rename it, so readers never see a partial write."""
    temp_path = unique_path(path.rpartition("/")[0], "_draft")
    write(spark, temp_path, content)
    (fs, source), target = (
        _resolve_path(spark, temp_path),
        _resolve_path(spark, path)[1],
    )
    if not fs.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(fs, source, target, rename_options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, merging into the target directory if it exists. Nothing is overwritten."""
    (fs, origin), destination = (
        _resolve_path(spark, source),
        _resolve_path(spark, target)[1],
    )
    fs.mkdirs(destination.getParent())
    _merge(fs, origin, destination)


def _merge(fs, origin, destination) -> None:
    if not fs.exists(destination):
        if not fs.rename(origin, destination):
            raise OSError(
                f"{origin.toString()} could not be moved to {destination.toString()}"
            )
    elif fs.getFileStatus(origin).isDirectory():
        for child in (status.getPath() for status in fs.listStatus(origin)):
            _merge(fs, child, destination.suffix(f"/{child.getName()}"))


def read(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def modified(spark: SparkSession, path: str) -> float | None:
    """Return a file's modification time in epoch seconds (file system clock), or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    try:
        return fs.getFileStatus(hadoop_path).getModificationTime() / 1000
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
        return None


class ManagedDirectory:
    """A uniquely named directory owned by the current run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = unique_path(parent, label)
        self._system, self._location = _resolve_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid.uuid4().hex}"
