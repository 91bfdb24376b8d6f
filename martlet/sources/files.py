"""Listing folders, and small text files, on any file system that Spark can reach."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """One file or folder of a listing."""

    name: str
    path: str
    is_folder: bool
    size: int


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as one of its paths."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def entries(spark: SparkSession, path: str) -> list[Entry]:
    """What lies directly in the folder ``path``; nothing if it does not exist."""
    system, where = file_system(spark, path)
    if not system.exists(where):
        return []
    return [Entry(found.getPath().getName(), found.getPath().toString(), found.isDirectory(),
                  found.getLen()) for found in system.listStatus(where)]


def is_hidden(name: str) -> bool:
    """Whether Spark's readers skip a file or folder of this name."""
    return name.startswith(("_", "."))


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    system, where = file_system(spark, path)
    stream = system.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not exist yet."""
    system, where = file_system(spark, path)
    stream = system.create(where, False)
    stream.write(text.encode())
    stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    system, where = file_system(spark, path)
    system.delete(where, True)
