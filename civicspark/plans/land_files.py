"""Which landed assessor files count, and the records and shapes that they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicspark.sources import land_files as L


def file_report(files: DataFrame) -> DataFrame:
    """One row per landed file: why it can't be read (null if it can), and whether it is the one that counts.

    Of each path that is the readable file that landed last, ties by greatest id.
    """
    known = ["file_id", "path", "landed_at"]
    tables = L.table_layout(files.where(F.col("path").endswith(".dbf")), L.LAND_FIELDS).select(*known, "reason")
    archives = files.where(F.col("path").endswith(".zip"))
    others = files.where(~F.col("path").endswith(".dbf") & ~F.col("path").endswith(".zip"))
    read = (tables.unionByName(archives.select(*known).join(L.archive_reasons(archives), "file_id"))
            .unionByName(others.select(*known, F.lit("neither a table nor an archive").alias("reason"))))
    latest = Window.partitionBy("path", F.col("reason").isNull()).orderBy(F.desc("landed_at"), F.desc("file_id"))
    return read.select(*known, "reason", (F.col("reason").isNull() & (F.row_number().over(latest) == 1)).alias("counts"))


def land_records(files: DataFrame, report: DataFrame) -> DataFrame:
    """Land records of the dBASE files that count, with their values as numbers."""
    chosen = files.where(F.col("path").endswith(".dbf")).join(report.where("counts").select("file_id"), "file_id")
    rows = L.table_records(L.table_layout(chosen, L.LAND_FIELDS), L.LAND_FIELDS)
    return rows.withColumns({name: L.as_number(F.col(name)) for name in L.NUMBERS})


def parcel_shapes(files: DataFrame, report: DataFrame) -> DataFrame:
    """Parcel shapes of the archives that count."""
    return L.archive_shapes(files.where(F.col("path").endswith(".zip")).join(report.where("counts").select("file_id"), "file_id"))
