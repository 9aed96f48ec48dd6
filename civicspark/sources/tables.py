"""Reading landed tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a partitioned directory).  Partition columns such as ``year``,
``month`` or ``ingest_date`` are discovered from directory names, and
filters on them prune whole directories.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one landed table by name, with the files it holds now."""
    return spark.read.parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Scan a published table (a file or a partitioned directory).

    With a schema, partition columns keep their declared types and a table
    without rows can be read.
    """
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the session's Hadoop file system."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
                    .exists(hpath))
    except Exception:
        return os.path.exists(_local(path))


def is_directory(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
    except Exception:
        return os.path.isdir(_local(path))


def stream_source(spark: SparkSession, reader, path: str) -> DataFrame:
    """A streaming Parquet scan of a table stored as a folder or a single file.

    File streams watch folders; a single-file table is read through its
    parent folder with a file-name filter.
    """
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)
