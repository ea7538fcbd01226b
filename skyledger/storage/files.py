"""Marker file and listing utilities for any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create the directory if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    fs.mkdirs(jvm_path)


def mark(spark: SparkSession, directory: str, marker: str) -> None:
    """Create an empty file named ``marker`` in the directory."""
    fs, jvm_path = hadoop_path(spark, f"{directory}/{marker}")
    fs.create(jvm_path, True).close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(jvm_path) or ()
    )


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted immediate subdirectories of ``parent`` (a path or glob) that contain the marker file."""
    return [
        path.removesuffix(f"/{marker}")
        for path in glob_paths(spark, f"{parent}/*/{marker}")
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = hadoop_path(spark, source), hadoop_path(
        spark, target
    )
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_line(spark: SparkSession, directory: str, filename: str, line: str) -> None:
    """Write a new single-line file via a hidden temporary file, so Spark readers never see a partial write."""
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, temp_path)
    with closing(fs.create(jvm_path)) as stream:
        stream.write(f"{line}\n".encode())
    move(spark, temp_path, f"{directory}/{filename}")
