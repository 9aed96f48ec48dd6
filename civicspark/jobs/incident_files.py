"""Jobs over the landed incident files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicspark import rules as R
from civicspark.jobs.common import table
from civicspark.plans import incident_files as P
from civicspark.session import run_folder, utc_now_iso
from civicspark.sources.sinks import without_placeholders, write_snapshot
from civicspark.sources.tables import read_parquet

MANIFEST_FIRST = date(2024, 1, 1)
MANIFEST_LAST = date(2025, 6, 1)


def incident_file_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every landed file into a month-partitioned incident table.

    Each call works in a fresh run folder (unless ``out_dir`` is given) and
    returns the table as read back.
    """
    root = out_dir or run_folder(spark, "incident_file_ingest")
    report = P.ingest_files(spark, table(spark, base_dir, "incident_files"), f"{root}/incidents",
                            f"{root}/staging/parsed", utc_now_iso())
    # Per-file outcome (ok, empty, header_only, unreadable, no_month) with rows yielded.
    write_snapshot(report, f"{root}/file_report")
    return without_placeholders(read_parquet(spark, f"{root}/incidents").select(*R.INCIDENT_COLUMNS))


def incident_header_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.header_map(spark, table(spark, base_dir, "incident_files"))


def month_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.month_manifest(table(spark, base_dir, "incident_files"), MANIFEST_FIRST, MANIFEST_LAST)
