"""Shared wiring for jobs: inputs, output folders and cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.session import run_folder
from civicspark.sources.tables import read_table


def out_path(spark: SparkSession, out_dir: str | None, table: str) -> str:
    """Where a job publishes ``table``.

    With an explicit ``out_dir`` the table is replaced there (the snapshot
    semantics of a publishing job).  Without one, every write goes to a
    fresh run folder under the session's output root, so a default run
    never replaces data it did not write itself.
    """
    if out_dir:
        return f"{out_dir.rstrip('/')}/{table}"
    return f"{run_folder(spark, table.replace('/', '_'))}/{table}"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
