"""Helpers for folder listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_FILE_UTIL_CLASS = "org.apache.hadoop.fs.FileUtil"
_SCALA_CLASS = "scala.runtime.ScalaRunTime"

# Table files written by this application. It never deletes any other table files.
_own_files: set[str] = set()


@lru_cache(maxsize=16)
def _java_class(jvm, name: str):
    return getattr(jvm, name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute URI, with special characters escaped."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = _java_class(spark._jvm, _FILE_UTIL_CLASS).stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    return sorted(_basenames(spark, paths))


def input_file_names(rows: DataFrame) -> set[str]:
    """Return the base names of a DataFrame's input files."""
    return set(_basenames(rows.sparkSession, rows._jdf.inputFiles()))


def _basenames(spark: SparkSession, java_paths) -> Iterator[str]:
    # Concatenate in the JVM, because fetching entries individually takes three Py4J calls each.
    listing = (
        _java_class(spark._jvm, _SCALA_CLASS)
        .genericWrapArray(java_paths)
        .mkString("\0")
    )
    return (path.rpartition("/")[2] for path in listing.split("\0") if path)


def size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_file_sizes(
    spark: SparkSession, folder: str, skip_hidden: bool = False
) -> dict[str, int]:
    """Recursively list file sizes by relative path. Return `{}` if the folder doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    sizes = {}
    for entry in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        name = entry.getPath().getName()
        if skip_hidden and name.startswith(("_", ".")):
            continue
        if entry.isDirectory():
            child_sizes = list_file_sizes(spark, f"{folder}/{name}", skip_hidden)
            sizes |= {
                f"{name}/{path}": n_bytes for path, n_bytes in child_sizes.items()
            }
        else:
            sizes[name] = entry.getLen()
    return sizes


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named subfolder, and delete only that subfolder when the block exits."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def create_app_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named subfolder, and delete only that subfolder on application exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def publish(spark: SparkSession, source: str, destination: str) -> None:
    """Move a completed file or folder to an unused destination path whose parent exists."""
    file_system, hadoop_path = _resolve(spark, destination)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{destination} exists already")
    if not file_system.rename(_resolve(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {destination}")


def register_owned_file(path: str) -> None:
    """Record a newly created file as owned by this application."""
    _own_files.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a file if this application created it, and return whether it was deleted."""
    if path not in _own_files:
        return False
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.delete(hadoop_path, False) and file_system.exists(hadoop_path):
        raise OSError(f"Could not remove {path}")
    _own_files.discard(path)
    return True


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file. Fails if the path exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
