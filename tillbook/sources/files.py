"""File and folder operations on the Hadoop file system that Spark is configured to use."""

import re
from collections.abc import Iterable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def escape(path: str) -> str:
    """Escape glob metacharacters, for readers that interpret paths as glob patterns."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escape(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder within a file system, creating the target's parent if needed."""
    make_folder(spark, target.rpartition("/")[0])
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")


def concatenate(
    spark: SparkSession, start: str, paths: Sequence[str], target: str
) -> None:
    """Write the text ``start``, followed by the contents of a few small files, to a new file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, target)
    # Use the raw file system for local paths, or Hadoop leaves a checksum file next to the target.
    target_fs = (
        file_system.getRawFileSystem()
        if file_system.getScheme() == "file"
        else file_system
    )
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(target_fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(start.encode())
        for path in paths:
            with closing(
                file_system.open(resolve_hadoop_path(spark, path)[1])
            ) as input_stream:
                copy_bytes(input_stream, output_stream, 1 << 16)


def set_modification_times(
    spark: SparkSession, folder: str, times: Iterable[tuple[str, int]]
) -> None:
    """Set the modification times of paths under a folder, if the file system supports it."""
    set_times = resolve_hadoop_path(spark, folder)[0].setTimes
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for path, epoch_millis in times:
        set_times(path_class(f"{folder}/{path}"), epoch_millis, -1)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI, as required by executors."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def has_ascii_only_listing(spark: SparkSession, path: str) -> bool:
    """Return whether the path is local and the JVM was started without a UTF-8 locale.

    Such a JVM silently omits files with non-ASCII names from directory listings.
    """
    is_local = qualified_uri(spark, path).startswith("file:")
    return is_local and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
