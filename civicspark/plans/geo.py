"""Boundary, tract and flood layers: projection, areas and overlays.

All measurement happens in UTM zone 15N (EPSG:26915) metres; published
layers are in geographic WGS84 (EPSG:4326), NAD83 taken as WGS84.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.functions.geometry import GEOGRAPHIC, PROJECTIONS, col, polygon_area, project_geometry
from civicspark.operators.overlay import overlap_areas
from civicspark.sources.sinks import write_geojson
from civicspark.sources.tables import read_table

UTM = "EPSG:26915"
WGS84_CODE = "EPSG:4326"
# Grid cell for candidate search, in metres: about the size of a neighborhood.
OVERLAY_CELL_M = 2000.0
# Overlaps below this share of the smaller side are treated as touching.
TOUCH_TOLERANCE = 1e-9


def project_by_crs_sql(geom: str, crs: str, target: str) -> str:
    """SQL projecting a geometry column whose coordinate system is given per row."""
    groups: dict[object, list[str]] = {}
    for code, proj in PROJECTIONS.items():
        groups.setdefault(proj, []).append(code)
    groups["geographic"] = sorted(GEOGRAPHIC)
    branches = []
    for codes in groups.values():
        listed = ", ".join(f"'{c}'" for c in codes)
        branches.append(f"WHEN {crs} IN ({listed}) THEN {project_geometry(geom, codes[0], target)}")
    return (f"CASE {' '.join(branches)} "
            f"ELSE raise_error(concat('unsupported coordinate system ', {crs})) END")


def project_by_crs(geom: str, crs: str, target: str):
    """Project a geometry column whose coordinate system is given per row."""
    return col(project_by_crs_sql(geom, crs, target))


def residential_areas(areas: DataFrame) -> DataFrame:
    return areas.filter(F.col("area_kind") == R.RESIDENTIAL)


def boundary_layer(areas: DataFrame) -> DataFrame:
    """Residential neighborhoods in WGS84, ids and names renamed for publishing."""
    return residential_areas(areas).select(
        F.col("area_id").alias("neighborhood_id"), F.col("area_name").alias("neighborhood_name"),
        project_by_crs("boundary", "crs", WGS84_CODE).alias("geometry"),
        F.lit(WGS84_CODE).alias("crs"))


def fallback_boundary_layer(areas: DataFrame) -> DataFrame:
    """Ids and names with a typed null geometry, for when shapes cannot be read."""
    return residential_areas(areas).select(
        F.col("area_id").alias("neighborhood_id"), F.col("area_name").alias("neighborhood_name"),
        F.lit(None).cast("array<array<array<struct<x:double,y:double>>>>").alias("geometry"),
        F.lit(WGS84_CODE).alias("crs"))


def publish_boundary_layer(areas: DataFrame, path: str) -> DataFrame:
    """Write the boundary layer as GeoJSON.

    Areas without a usable boundary column are published by id and name with
    null geometry; an error while writing fails the job.
    """
    try:
        layer = boundary_layer(areas)
    except AnalysisException:
        layer = fallback_boundary_layer(areas)
    write_geojson(layer, path, ["neighborhood_id", "neighborhood_name"], "geometry")
    return layer


def flood_layer(flood_zones: DataFrame) -> DataFrame:
    return flood_zones.select(
        "fld_ar_id", "fld_zone", "zone_subty", "sfha_tf",
        project_by_crs("geometry", "crs", WGS84_CODE).alias("geometry"),
        F.lit(WGS84_CODE).alias("crs"))


def area_sizes(areas: DataFrame) -> DataFrame:
    """Planar area in the layer's own units and in UTM square metres."""
    return areas.select(
        "area_id", "area_name",
        col(polygon_area("boundary")).alias("area_sqft"),
        col(polygon_area(project_by_crs_sql("boundary", "crs", UTM))).alias("area_m2"))


def study_tracts(tracts: DataFrame, counties: tuple[str, ...] = R.STUDY_COUNTIES) -> DataFrame:
    return tracts.filter(F.col("countyfp").isin(*counties))


def tract_area_overlay(tracts: DataFrame, areas: DataFrame) -> DataFrame:
    """Tract x neighborhood overlaps with the share of the tract's area."""
    t = study_tracts(tracts).select("geoid", "countyfp",
                                    project_by_crs("geometry", "crs", UTM).alias("g"))
    t = t.withColumn("tract_area_m2", col(polygon_area("g")))
    a = residential_areas(areas).select(
        F.col("area_id").alias("neighborhood_id"), F.col("area_name").alias("neighborhood_name"),
        project_by_crs("boundary", "crs", UTM).alias("g"))
    ov = overlap_areas(t, a, ["geoid"], ["neighborhood_id"], "g", "g", OVERLAY_CELL_M)
    ov = ov.select(F.col("l_geoid").alias("geoid"), F.col("r_neighborhood_id").alias("neighborhood_id"),
                   F.col("intersect_area").alias("intersect_area_m2"))
    out = (ov.join(t.select("geoid", "countyfp", "tract_area_m2"), "geoid")
           .join(a.select("neighborhood_id", "neighborhood_name"), "neighborhood_id")
           .filter(F.col("intersect_area_m2") > F.col("tract_area_m2") * TOUCH_TOLERANCE))
    return out.select("geoid", "countyfp", "neighborhood_id", "neighborhood_name",
                      "tract_area_m2", "intersect_area_m2",
                      (F.col("intersect_area_m2") / F.col("tract_area_m2")).alias("area_weight"))


def flood_coverage(flood_zones: DataFrame, areas: DataFrame) -> DataFrame:
    """Summed hazard overlap over each residential area's own area.

    Hazard polygons are not dissolved, so overlapping zones count twice and
    the share can exceed 1; an untouched area gets null.
    """
    a = residential_areas(areas).select(
        F.col("area_id").alias("neighborhood_id"), F.col("area_name").alias("neighborhood_name"),
        project_by_crs("boundary", "crs", UTM).alias("g"))
    a = a.withColumn("area_m2", col(polygon_area("g")))
    z = flood_zones.select("fld_ar_id", project_by_crs("geometry", "crs", UTM).alias("g"))
    ov = overlap_areas(a, z, ["neighborhood_id"], ["fld_ar_id"], "g", "g", OVERLAY_CELL_M)
    covered = ov.groupBy(F.col("l_neighborhood_id").alias("neighborhood_id")) \
        .agg(F.sum("intersect_area").alias("covered_m2"))
    return (a.select("neighborhood_id", "neighborhood_name", "area_m2")
            .join(covered, "neighborhood_id", "left")
            .select("neighborhood_id", "neighborhood_name",
                    (F.col("covered_m2") / F.col("area_m2")).alias("flood_zone_pct")))


def area_demographics(overlay: DataFrame, tract_vals: DataFrame, flood: DataFrame) -> DataFrame:
    """Area-weighted tract income and rent burden per neighborhood.

    Pieces with a missing value keep their weight in the denominator, so an
    area without any value gets 0; the census marker enters as a number.
    """
    pieces = overlay.join(tract_vals.select("geoid", "median_income", "rent_burden"),
                          "geoid", "left")
    w = F.col("area_weight")
    agg = pieces.groupBy("neighborhood_id", "neighborhood_name").agg(
        F.coalesce(F.sum(F.col("median_income") * w), F.lit(0.0)).alias("inc_num"),
        F.coalesce(F.sum(F.col("rent_burden") * w), F.lit(0.0)).alias("burden_num"),
        F.sum(w).alias("den"))
    return (agg.join(flood.select("neighborhood_id", "flood_zone_pct"), "neighborhood_id", "left")
            .select(F.col("neighborhood_name").alias("neighborhood"),
                    F.try_divide("inc_num", "den").alias("median_income"),
                    F.try_divide("burden_num", "den").alias("housing_cost_burden"),
                    "flood_zone_pct"))


def tract_weighted_income(overlay: DataFrame, tract_vals: DataFrame) -> DataFrame:
    """Weighted income over pieces with a valid (positive) income only."""
    pieces = overlay.join(tract_vals.select("geoid", "median_income"), "geoid") \
        .filter(F.col("median_income") > 0)
    w = F.col("area_weight")
    return (pieces.groupBy("neighborhood_name")
            .agg(F.round(F.sum(F.col("median_income") * w) / F.sum(w), 0)
                 .alias("median_income_weighted"),
                 F.count(F.lit(1)).alias("tract_count"))
            .withColumnRenamed("neighborhood_name", "neighborhood"))


def overlay_weight_check(overlay: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Distribution of per-tract weight sums; sums above 1 are faults."""
    sums = overlay.groupBy("geoid").agg(F.sum("area_weight").alias("s"))
    s = F.col("s")
    return sums.agg(
        F.count(F.lit(1)).alias("tracts"), F.avg(s).alias("mean_sum"),
        F.stddev_samp(s).alias("std_sum"), F.min(s).alias("min_sum"),
        F.percentile(s, F.lit(0.25)).alias("p25_sum"),
        F.percentile(s, F.lit(0.5)).alias("median_sum"),
        F.percentile(s, F.lit(0.75)).alias("p75_sum"),
        F.max(s).alias("max_sum"),
        F.count_if(s > 1.0 + tolerance).alias("over_one"))


def area_metrics_layer(boundaries: DataFrame, demographics: DataFrame) -> DataFrame:
    """Demographics joined back onto the published boundaries, for mapping."""
    j = boundaries.join(demographics, boundaries["neighborhood_name"] == demographics["neighborhood"])
    return j.select("neighborhood_id", "neighborhood_name", "median_income",
                    "housing_cost_burden", "flood_zone_pct", "geometry")


def published_layer_check(name: str, published: DataFrame, expected_rows: int) -> DataFrame:
    """One row on a layer read back: its features, shapes and coordinate bounds.

    It passes when no feature or geometry is missing and all vertices are
    valid degrees.
    """
    shape, points = F.col("geometry"), F.flatten(F.flatten("geometry"))
    lon, lat = points.getField("x"), points.getField("y")
    total = lambda count: F.coalesce(F.sum(F.when(shape.isNotNull(), count)), F.lit(0)).cast("bigint")
    found = published.agg(
        F.count(F.lit(1)).alias("features"), F.count_if(shape.isNull()).alias("null_geometries"),
        total(F.size(shape)).alias("polygons"), total(F.size(points)).alias("vertices"),
        F.min(F.array_min(lon)).alias("min_lon"), F.min(F.array_min(lat)).alias("min_lat"),
        F.max(F.array_max(lon)).alias("max_lon"), F.max(F.array_max(lat)).alias("max_lat"))
    valid = (F.col("min_lon") >= -180) & (F.col("max_lon") <= 180) & (F.col("min_lat") >= -90) & (F.col("max_lat") <= 90)
    passed = (F.col("features") == expected_rows) & (F.col("null_geometries") == 0) & F.coalesce(valid, F.lit(True))
    return found.select(F.lit(name).alias("layer"), "*", passed.alias("passed"))


# Jobs over a folder of landed tables -------------------------------------------------


def _areas(spark, base_dir):
    return read_table(spark, base_dir, "areas")


def load_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    return tract_area_overlay(read_table(spark, base_dir, "tracts"), _areas(spark, base_dir))


def load_flood_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return flood_coverage(read_table(spark, base_dir, "flood_zones"), _areas(spark, base_dir))


def area_population(overlay: DataFrame, population: DataFrame, areas: DataFrame) -> DataFrame:
    """Residents of each residential neighborhood, by area-weighted tracts.

    Only the newest vintage counts; negative markers are missing, and a
    neighborhood none of whose tracts has a value gets null.
    """
    newest = population.agg(F.max("vintage").alias("vintage"))
    known = (population.join(newest, "vintage").filter(F.col("population") >= 0)
             .groupBy("geoid").agg(F.max("population").alias("residents")))
    shares = overlay.join(known, "geoid").groupBy("neighborhood_name").agg(
        F.sum(F.col("residents") * F.col("area_weight")).alias("population"))
    names = residential_areas(areas).select(F.col("area_name").alias("neighborhood_name")).distinct()
    return names.join(shares, "neighborhood_name", "left").select(
        F.col("neighborhood_name").alias("neighborhood"), "population")


def load_area_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicspark.plans.census import tract_values
    return area_demographics(load_overlay(spark, base_dir),
                             tract_values(read_table(spark, base_dir, "census_payloads")),
                             load_flood_coverage(spark, base_dir))
