"""File utilities for any Hadoop-compatible file system. None of them deletes files."""

import posixpath
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files in ``folder`` as sorted relative paths, skipping hidden files as Spark does."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    files = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        nested_files = (
            list_data_files(spark, f"{folder}/{name}") if status.isDirectory() else None
        )
        files += (
            [name]
            if nested_files is None
            else [f"{name}/{file}" for file in nested_files]
        )
    return sorted(files)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded ``absolute_path``, for APIs that expect a URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    content = read_bytes(spark, path)
    return None if content is None else content.decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Raise if ``path`` already exists."""
    parent, name = posixpath.split(path)
    temp_path = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else")


def reserve_output_path(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Reserve ``path`` for output, or raise if it contains anything but previous output of this library.

    Spark's overwrite mode clears its target, so a mistyped output path must be rejected first. The reservation is a
    hidden marker file next to the directory, where it survives both completed and interrupted overwrites.
    """
    is_managed = is_managed_output(spark, path)
    entries = list_names(spark, path)
    output_prefixes = (
        "part-",
        "_SUCCESS",
        "_temporary",
        ".spark-staging",
        *(f"{column}=" for column in partition_by),
    )
    has_only_output = all(
        entry.startswith(output_prefixes) or entry.endswith(".crc") for entry in entries
    )
    if entries and not (is_managed and has_only_output):
        raise FileExistsError(
            f"{path} holds files that are not an earlier result; refusing to replace it"
        )
    if not is_managed:
        write_text(spark, _get_marker_path(path), "")


def is_managed_output(spark: SparkSession, path: str) -> bool:
    """Return whether a marker file reserves ``path`` for output of this library."""
    return exists(spark, _get_marker_path(path))


def _get_marker_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{name}.flowlens")
