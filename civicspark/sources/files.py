"""Readers for plain landed files: typed CSV dimensions, JSON record pages
and GeoJSON layers, plus helpers for drifting column names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the area demographics CSV and the names the jobs use.
DEMOGRAPHICS_CSV_SCHEMA = ("NHD_NAME string, income double, housing_cost_burden_ratio double, "
                           "flood_zone_pct double")
DEMOGRAPHICS_RENAMES = {"NHD_NAME": "neighborhood", "income": "median_income",
                        "housing_cost_burden_ratio": "housing_cost_burden"}
# Weather API record fields (any may be absent from a page).
WEATHER_RECORD_SCHEMA = ("STATION string, DATE string, TMAX string, TMIN string, PRCP string, "
                         "SNOW string, SNWD string, AWND string")


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed area demographics CSV, renamed to the jobs' columns."""
    df = spark.read.csv(path, header=True, schema=DEMOGRAPHICS_CSV_SCHEMA, mode="PERMISSIVE")
    return df.withColumnsRenamed(DEMOGRAPHICS_RENAMES)


def read_weather_pages(spark: SparkSession, path: str) -> DataFrame:
    """Paged weather API responses (JSON arrays of records) as observation rows.

    The schema is declared, so a page missing a measure yields nulls rather
    than a different inferred schema; the page file is the fetch source.
    """
    df = spark.read.schema(WEATHER_RECORD_SCHEMA).option("multiLine", "true").json(path)
    return df.select(F.col("STATION").alias("station"), F.col("DATE").alias("obs_date"),
                     *[F.col(c).alias(c.lower()) for c in ["TMAX", "TMIN", "PRCP", "SNOW",
                                                            "SNWD", "AWND"]],
                     F.col("_metadata.file_modification_time").alias("fetched_at"))


def read_geojson(spark: SparkSession, path: str, properties: str) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollections, geometry as
    polygons -> rings -> struct(x, y); a null geometry stays null.

    ``properties`` is the DDL of the property fields to keep.
    """
    coords = "array<array<array<array<double>>>>"
    # Coordinates nest by geometry type, so they are first kept as text.
    schema = (f"type string, features array<struct<type: string, properties: struct<{properties}>, "
              f"geometry: struct<type: string, coordinates: string>>>")
    raw = spark.read.schema(schema).option("multiLine", "true").json(path)
    feats = raw.select(F.explode("features").alias("f"))
    found = F.col("f.geometry.coordinates")
    polygons = F.from_json(F.when(F.col("f.geometry.type") == "Polygon", F.concat(F.lit("["), found, F.lit("]")))
                           .otherwise(found), coords)
    geom = F.transform(polygons, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    return feats.select("f.properties.*", geom.alias("geometry"))


def detect_column(df: DataFrame, candidates: list[str]) -> str | None:
    """The first candidate name present in the schema (case-insensitive)."""
    present = {c.lower(): c for c in df.columns}
    for name in candidates:
        if name.lower() in present:
            return present[name.lower()]
    return None


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append batches by column name; columns missing from a batch are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
