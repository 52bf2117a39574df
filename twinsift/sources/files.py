"""Small-file I/O and path listing on any file system that Spark supports."""

import re
from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import Row, SparkSession

from twinsift.session import create_small_dataframe


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that tasks use to access a path through Arrow's file systems."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:",
        "s3:",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether ``pattern`` exists as a literal path or matches any path as a glob."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.exists(hadoop_path) or bool(file_system.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, creating parent folders as needed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file atomically by renaming a temporary file."""
    write_text(spark, f"{path}.partial", text)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path.suffix(".partial"), hadoop_path):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def copy_files(spark: SparkSession, source_by_target: Mapping[str, str]) -> None:
    """Copy each source file to its target. The copies run on the executors, using Arrow's file systems."""

    def copy_file(row: Row) -> None:
        fs.copy_files(row.source, row.target)

    for folder in {target.rpartition("/")[0] for target in source_by_target}:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
    uri_pairs = [
        (resolve_uri(spark, source), resolve_uri(spark, target))
        for target, source in source_by_target.items()
    ]
    create_small_dataframe(spark, uri_pairs, "source string, target string").foreach(
        copy_file
    )
