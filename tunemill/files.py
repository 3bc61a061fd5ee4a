"""Small-file I/O and directory listing on any file system that Spark supports.

PySpark has no public API for these, so this module uses Hadoop's `FileSystem`.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_suffix() -> str:
    """Return a random suffix for a new file or directory name."""
    return uuid.uuid4().hex[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if the destination exists."""
    file_system, source = _resolve_path(spark, path)
    _, destination = _resolve_path(spark, new_path)
    if not file_system.exists(destination) and file_system.rename(source, destination):
        return
    if file_system.exists(destination):
        raise FileExistsError(f"{new_path} exists")
    raise OSError(f"cannot rename {path} to {new_path}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, raising `FileExistsError` if it already exists.

    If concurrent writers create the same file, exactly one succeeds.
    """
    temp_path = f"{path.rpartition('/')[0]}/_draft-{unique_suffix()}"
    file_system, temp_hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(temp_hadoop_path, False)
    try:
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        uri = file_system.resolvePath(temp_hadoop_path).toUri()
        if uri.getScheme() == "file":
            # Unlike HDFS, a POSIX rename overwrites an existing file; a hard link fails instead.
            os.link(
                uri.getPath(),
                f"{os.path.dirname(uri.getPath())}/{os.path.basename(path)}",
            )
        else:
            rename(spark, temp_path, path)
    finally:
        file_system.delete(temp_hadoop_path, False)


@contextmanager
def new_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique output path under `parent`, deleting partial output if the write fails."""
    directory = f"{parent}/{label}-{unique_suffix()}"
    try:
        yield directory
    except Exception:
        with suppress(Py4JJavaError):
            file_system, hadoop_path = _resolve_path(spark, directory)
            file_system.delete(hadoop_path, True)
        raise


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot make the folder {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under `parent` that is deleted when the application exits."""
    directory = f"{parent.rstrip('/')}/tunemill-{unique_suffix()}"
    make_folder(spark, directory)
    file_system, hadoop_path = _resolve_path(spark, directory)
    file_system.deleteOnExit(hadoop_path)
    return directory
