"""Jobs over land records and parcel shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.jobs.common import out_path, table
from civicspark.plans import land_files as L
from civicspark.plans import parcels as P
from civicspark.session import utc_now_iso
from civicspark.sources.sinks import write_snapshot, write_snapshot_counted
from civicspark.sources.tables import read_parquet


def parcel_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parcel_centroids(table(spark, base_dir, "parcel_shapes"))


def build_parcels(spark: SparkSession, base_dir: str, ingested_at: str | None = None) -> DataFrame:
    """The canonical parcel table as a lazy plan (not written)."""
    return P.parcel_table(table(spark, base_dir, "land_records"),
                          P.parcel_centroids(table(spark, base_dir, "parcel_shapes")),
                          "land_records+parcel_shapes", ingested_at or utc_now_iso())


def parcel_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the parcel snapshot, reconcile rows written with rows read
    back (the report is written beside the table), and return the table."""
    path = out_path(spark, out_dir, "parcels")
    written = write_snapshot_counted(build_parcels(spark, base_dir), path)
    parcels = read_parquet(spark, path)
    read_back = parcels.count()
    report = spark.createDataFrame([(written, read_back, written == read_back)],
                                   "rows_written long, rows_read_back long, matches boolean")
    write_snapshot(report, path + "_reconcile")
    if written != read_back:
        raise RuntimeError(f"parcel snapshot wrote {written} rows but reads back {read_back}")
    return parcels


def build_parcel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parcel_features(build_parcels(spark, base_dir), table(spark, base_dir, "areas"))


def parcel_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the parcel feature snapshot and return it read back."""
    path = out_path(spark, out_dir, "parcel_features")
    write_snapshot(build_parcel_features(spark, base_dir), path)
    return read_parquet(spark, path)


def parcel_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parcel_code_lookup(table(spark, base_dir, "land_records"),
                                table(spark, base_dir, "areas"))


def parcel_shape_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parcel_shape_coverage(table(spark, base_dir, "land_records"),
                                   table(spark, base_dir, "parcel_shapes"))


def parcel_vacancy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.vacancy_counts(table(spark, base_dir, "land_records"))


def parcel_record_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the landed assessor files into a table of land records and one of parcel shapes.

    Both snapshots are replaced, and beside them a report of every landed file with the
    reason if it can't be read.  Returns the rows of both tables together.
    """
    files = table(spark, base_dir, "land_record_files")
    target = out_path(spark, out_dir, "land_files")
    write_snapshot(L.file_report(files), f"{target}/report")
    report = read_parquet(spark, f"{target}/report")
    write_snapshot(L.land_records(files, report), f"{target}/land_records")
    write_snapshot(L.parcel_shapes(files, report), f"{target}/parcel_shapes")
    both = read_parquet(spark, f"{target}/land_records").unionByName(
        read_parquet(spark, f"{target}/parcel_shapes"), allowMissingColumns=True)
    return both.select("file_id", "record_no", "handle", "siteaddr", "nbrhd", "ward", "asmtland", "asmttotal", "vacantland", "shape")
