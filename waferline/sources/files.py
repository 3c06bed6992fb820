"""File metadata operations via Hadoop's FileSystem API, supporting any URI Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, whose scheme tells executors which file system to use."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def find_first_data_file(spark: SparkSession, uri: str) -> str | None:
    """Return the first non-empty, non-hidden file at `uri` (a file or directory), or None."""
    fs, path = _get_fs_and_path(spark, uri)
    for status in fs.listStatus(path) if fs.exists(path) else []:
        is_hidden = status.getPath().getName().startswith(("_", "."))
        if not is_hidden and status.isFile() and status.getLen() > 0:
            return status.getPath().toString()
    return None


def create_dir(spark: SparkSession, uri: str) -> None:
    fs, path = _get_fs_and_path(spark, uri)
    fs.mkdirs(path)


def create_output_dir(spark: SparkSession, uri: str) -> str:
    """Create an output directory and return its qualified URI. Raise if it is not empty."""
    fs, path = _get_fs_and_path(spark, uri)
    if fs.exists(path) and fs.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{uri} is not empty")
    fs.mkdirs(path)
    return qualify_uri(spark, uri)


def publish_output(spark: SparkSession, source: str, target: str) -> None:
    """Move completed output to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not publish {source} as {target}")


def create_temp_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory in `parent` that Hadoop deletes on application exit."""
    temp_dir = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


@contextmanager
def temporary(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory in `parent` and delete it when the `with` block exits."""
    temp_dir = create_temp_dir(spark, parent, label)
    try:
        yield temp_dir
    finally:
        delete_temp_dir(spark, temp_dir)


def delete_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Delete a directory only if `create_temp_dir` created it in this application."""
    fs, path = _get_fs_and_path(spark, temp_dir)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


class DirectoryManager:
    """Creates directories that persist after the application exits, and limits deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def make(self, parent: str, label: str) -> str:
        fs, path = _get_fs_and_path(self._spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        fs.mkdirs(path)
        directory = fs.makeQualified(path).toString()
        self._made.add(directory)
        return directory

    def discard(self, directory: str) -> bool:
        """Delete a directory created by `make`, or its direct child. Return True if deleted."""
        fs, path = _get_fs_and_path(self._spark, directory)
        path = fs.makeQualified(path)
        is_managed = (
            path.toString() in self._made or path.getParent().toString() in self._made
        )
        return is_managed and fs.delete(path, True)
