"""Assessor land records and parcel shapes: the parcel table and area rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.functions import geometry as G
from civicspark.functions.cleaning import (clean_key, integral_code, nan_to_null,
                                           vacancy_flag)

PARCEL_COLUMNS = ["parcel_id", "address", "neighborhood", "ward", "latitude", "longitude",
                  "appraised_value", "assessed_value", "is_vacant", "_source", "_ingested_at"]
REQUIRED_LAND_FIELDS = ["handle", "siteaddr", "nbrhd", "ward", "asmtland", "asmttotal",
                        "vacantland"]


def parcel_centroids(shapes: DataFrame) -> DataFrame:
    """Area centroid in the NAD27 state plane, then WGS84 longitude/latitude.

    The centroid is taken in the projected plane before conversion; the
    datum shift is the three-parameter NAD27 (CONUS) to WGS84 shift.
    """
    c = shapes.filter(F.col("shape").isNotNull()) \
        .select("handle", G.col(G.polygon_centroid("shape")).alias("c"))
    nad27 = G.MISSOURI_EAST_NAD27_FT.inverse_point("c.x", "c.y")
    wgs = G.let(nad27, lambda v: G.shift_datum(f"{v}.x", f"{v}.y", G.CLARKE1866, G.WGS84,
                                                 G.NAD27_TO_WGS84_SHIFT))
    # The one-element inline is a barrier: filters on the outputs (as in the
    # parcel join) cannot be pushed below it, so the projection series is
    # evaluated once per shape instead of once per predicate.
    return c.select("handle", G.col(wgs).alias("w"), "c").select(
        "handle", F.inline(F.array(F.struct(
            F.col("c")["x"].alias("centroid_x"), F.col("c")["y"].alias("centroid_y"),
            F.col("w")["x"].alias("longitude"), F.col("w")["y"].alias("latitude")))))


def require_fields(df: DataFrame, fields: list[str]) -> None:
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"land records lack required fields: {', '.join(missing)}")


def parcel_table(land: DataFrame, centroids: DataFrame, source: str,
                 ingested_at: str) -> DataFrame:
    """Canonical parcels: cleaned land records with matched centroids.

    A record with several matching shapes gives one row per match; one
    without a match keeps null coordinates.
    """
    require_fields(land, REQUIRED_LAND_FIELDS)
    rec = land.select(clean_key(F.col("handle")).alias("parcel_id"),
                      F.col("siteaddr").alias("address"),
                      clean_key(F.col("nbrhd")).alias("neighborhood"),
                      clean_key(F.col("ward")).alias("ward"),
                      nan_to_null(F.col("asmtland").cast("double")).alias("appraised_value"),
                      nan_to_null(F.col("asmttotal").cast("double")).alias("assessed_value"),
                      F.col("vacantland").alias("is_vacant"))
    cen = centroids.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & (F.col("latitude") != 0) & (F.col("longitude") != 0)) \
        .select(F.trim("handle").alias("_h"), "latitude", "longitude")
    j = rec.join(cen, rec["parcel_id"] == cen["_h"], "left")
    return j.select(*PARCEL_COLUMNS[:9], F.lit(source).alias("_source"),
                    F.lit(ingested_at).alias("_ingested_at"))


def residential_lookup(areas: DataFrame) -> DataFrame:
    return areas.filter(F.col("area_kind") == R.RESIDENTIAL) \
        .select(F.col("area_id").alias("_code"), F.col("area_name").alias("_name"))


def with_area_name(df: DataFrame, areas: DataFrame, code_col: str) -> DataFrame:
    """Add ``code`` and ``neighborhood_name`` (``Unknown`` when no area matches)."""
    d = df.withColumn("code", integral_code(F.col(code_col)))
    j = d.join(residential_lookup(areas), d["code"] == F.col("_code"), "left")
    return j.withColumn("neighborhood_name", F.coalesce("_name", F.lit("Unknown"))) \
        .drop("_code", "_name")


def parcel_features(parcels: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per known neighborhood: counts, vacancy and value statistics."""
    named = with_area_name(parcels, areas, "neighborhood") \
        .filter(F.col("neighborhood_name") != "Unknown")
    vacant = vacancy_flag(F.col("is_vacant"))
    av, ap = F.col("assessed_value"), F.col("appraised_value")
    agg = named.groupBy(F.col("code").alias("neighborhood_id"), "neighborhood_name").agg(
        F.count(F.lit(1)).alias("total_parcels"),
        F.sum(vacant).cast("bigint").alias("vacant_parcels"),
        F.round(F.avg(F.when(av > 0, av)), 2).alias("avg_assessed_value"),
        F.round(F.avg(F.when(ap > 0, ap)), 2).alias("avg_appraised_value"),
        F.round(F.sum(av.cast("decimal(38,6)")).cast("double"), 2)
        .alias("total_assessed_value"))
    return agg.select("neighborhood_id", "neighborhood_name", "total_parcels", "vacant_parcels",
                      "avg_assessed_value", "avg_appraised_value", "total_assessed_value",
                      (F.col("total_parcels") - F.col("vacant_parcels")).alias("occupied_parcels"),
                      F.round(F.col("vacant_parcels") / F.col("total_parcels"), 4)
                      .alias("vacancy_rate"))


def parcel_code_lookup(land: DataFrame, areas: DataFrame) -> DataFrame:
    raw = land.groupBy("nbrhd").agg(F.count(F.lit(1)).alias("record_count"))
    return with_area_name(raw, areas, "nbrhd").select("nbrhd", "code", "neighborhood_name",
                                                      "record_count")


def parcel_shape_coverage(land: DataFrame, shapes: DataFrame) -> DataFrame:
    """How land records and parcel shapes match on trimmed handle."""
    rec = land.select(F.trim("handle").alias("k"))
    shp = shapes.filter(F.col("shape").isNotNull()).select(F.trim("handle").alias("k"))
    shape_keys = shp.groupBy("k").agg(F.count(F.lit(1)).alias("n_shapes"))
    rec_keys = rec.groupBy("k").agg(F.count(F.lit(1)).alias("n_records"))
    keys = rec_keys.join(shape_keys, "k", "full")
    n_rec = F.coalesce("n_records", F.lit(0))
    n_shp = F.coalesce("n_shapes", F.lit(0))
    return keys.agg(
        F.sum(n_rec).cast("bigint").alias("records"),
        F.sum(F.when(n_shp > 0, n_rec).otherwise(0)).cast("bigint").alias("matched_records"),
        F.sum(F.when(n_shp == 0, n_rec).otherwise(0)).cast("bigint").alias("unmatched_records"),
        F.count_if((n_shp == 0) & (n_rec > 0) & F.col("k").isNotNull()).alias("unmatched_handles"),
        F.sum(n_shp).cast("bigint").alias("shapes"),
        F.sum(F.when(n_rec == 0, n_shp).otherwise(0)).cast("bigint").alias("orphan_shapes"),
        F.count_if((n_shp >= 2) & F.col("k").isNotNull()).alias("multi_shape_handles"))


def vacancy_counts(land: DataFrame) -> DataFrame:
    return land.groupBy("vacantland").agg(F.count(F.lit(1)).alias("record_count")) \
        .select("vacantland", vacancy_flag(F.col("vacantland")).alias("vacant_flag"),
                "record_count")
