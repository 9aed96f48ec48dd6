"""Ingest of landed monthly incident files into the canonical incident table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.sources import incident_files as S
from civicspark.sources.sinks import replace_partitions, write_snapshot
from civicspark.sources.tables import read_parquet


class NoMonthLoaded(RuntimeError):
    """Raised when not a single landed file yields incident rows."""


def ingest_files(spark: SparkSession, files: DataFrame, table_path: str, staging_path: str,
                 ingested_at: str) -> DataFrame:
    """Decode files, replace the month partitions they cover, report per file.

    Decoded output is staged once (cutting the lineage), so the table write
    and the report do not decode the files twice.  Months not in this run
    stay as they are.  Returns the per-file report.
    """
    write_snapshot(S.parse_incident_files(spark, files), staging_path)
    parsed = read_parquet(spark, staging_path)
    rows = S.canonical_rows(parsed, ingested_at)
    if rows.select("year").limit(1).count() == 0:
        raise NoMonthLoaded("no landed incident file yielded rows")
    months = parsed.select("year", "month").dropna()
    replace_partitions(rows, table_path, ["year", "month"], covered=months)
    return S.file_report(parsed)


def header_map(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every raw header name with its normalized text and canonical column."""
    heads = S.raw_headers(spark, files)
    normalized = F.regexp_replace(F.lower(F.col("raw_header")), "[^a-z0-9_]", "")
    return heads.groupBy("raw_header").agg(F.count_distinct("file_id").alias("files")) \
        .select("raw_header", normalized.alias("normalized"),
                F.try_element_at(S.alias_map(), normalized).alias("canonical"), "files")


def month_manifest(files: DataFrame, first: date, last: date) -> DataFrame:
    """Expected folder and file name of every source and month, and whether it landed.

    The month list is a literal sequence exploded per source, so the
    expected grid needs no join of its own.
    """
    seg = F.split(F.col("path"), "/")
    sources = files.filter(F.size(seg) >= 2).select(F.get(seg, 1).alias("source")).distinct()
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    grid = sources.select("source", F.explode(months).alias("d"))
    y, m = F.year("d"), F.month("d")
    fixed_y, fixed_m = R.MANIFEST_FIXED_FOLDER_UNTIL
    fixed = (y < fixed_y) | ((y == fixed_y) & (m <= fixed_m))
    folder = F.when(fixed, F.lit(f"{fixed_y:04d}/{fixed_m:02d}")) \
        .otherwise(F.date_format(F.add_months("d", 1), "yyyy/MM"))
    names = F.array(*[F.lit(n) for n in R.MONTH_NAMES])
    file_name = F.concat(F.get(names, m - 1), F.lpad(y.cast("string"), 4, "0"), F.lit(".csv"))
    expected = grid.select("source", y.alias("year"), m.alias("month"), folder.alias("folder"),
                           file_name.alias("file_name"))
    landed = files.filter(F.length("content") > 0).select(F.col("path").alias("_p")).distinct()
    path = F.concat(F.lit("raw/"), F.col("source"), F.lit("/"), F.col("folder"), F.lit("/"),
                    F.col("file_name"))
    j = expected.join(landed, path == F.col("_p"), "left")
    return j.select("source", "year", "month", "folder", "file_name",
                    F.col("_p").isNotNull().alias("landed"))
