"""Jobs over the polygon layers and census payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.jobs.common import out_path, table
from civicspark.plans import geo as P
from civicspark.plans.census import census_tract_values as _census_tract_values
from civicspark.plans.census import tract_values
from civicspark.session import run_folder
from civicspark.sources.files import read_geojson
from civicspark.sources.sinks import write_geojson, write_snapshot
from civicspark.sources.tables import read_parquet


def census_tract_values(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median income and rent-burden share per study-county tract."""
    return _census_tract_values(spark, base_dir, out_dir)


def boundary_layer(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Residential boundaries in WGS84, also written as a GeoJSON collection."""
    areas = table(spark, base_dir, "areas")
    return P.publish_boundary_layer(areas, out_path(spark, out_dir, "geojson/neighborhoods"))


def flood_layer(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flood hazard polygons in WGS84, also written as a GeoJSON collection."""
    layer = P.flood_layer(table(spark, base_dir, "flood_zones"))
    write_geojson(layer, out_path(spark, out_dir, "geojson/flood_zones"),
                  ["fld_ar_id", "fld_zone", "zone_subty", "sfha_tf"], "geometry")
    return layer


def published_layer_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish both map layers, read the files back and check what they hold."""
    root = out_dir or run_folder(spark, "published_layers")
    boundaries, zones = boundary_layer(spark, base_dir, root), flood_layer(spark, base_dir, root)
    return P.published_layer_check(
        "boundary_layer", read_geojson(spark, f"{root}/geojson/neighborhoods", "neighborhood_id int"),
        boundaries.count()).unionByName(P.published_layer_check(
            "flood_layer", read_geojson(spark, f"{root}/geojson/flood_zones", "fld_ar_id string"), zones.count()))


def area_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.area_sizes(table(spark, base_dir, "areas"))


def tract_area_overlay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tract x neighborhood overlay with area weights; the clipped pieces are
    written as GeoJSON in WGS84."""
    from civicspark.operators.clip import overlay_pieces
    overlay = P.load_overlay(spark, base_dir)
    path = out_path(spark, out_dir, "overlay/tract_neighborhood")
    write_snapshot(overlay, path + "/table")
    saved = read_parquet(spark, path + "/table")
    pieces = overlay_pieces(spark, table(spark, base_dir, "tracts"), table(spark, base_dir, "areas"),
                            saved)
    layer = saved.join(pieces.select("geoid", "neighborhood_id", "geometry"),
                       ["geoid", "neighborhood_id"], "left")
    write_geojson(layer, path + "/geojson", ["geoid", "countyfp", "neighborhood_id",
                                             "neighborhood_name", "tract_area_m2",
                                             "intersect_area_m2", "area_weight"], "geometry")
    return saved


def overlay_clip_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clipped intersection polygon (WGS84) of every overlapping pair."""
    from civicspark.operators.clip import overlay_pieces
    return overlay_pieces(spark, table(spark, base_dir, "tracts"), table(spark, base_dir, "areas"))


def flood_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.load_flood_coverage(spark, base_dir)


def area_demographics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area-weighted demographics per neighborhood, written as a snapshot."""
    path = out_path(spark, out_dir, "area_demographics")
    write_snapshot(P.load_area_demographics(spark, base_dir), path)
    return read_parquet(spark, path)


def tract_weighted_income(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.tract_weighted_income(P.load_overlay(spark, base_dir),
                                   tract_values(table(spark, base_dir, "census_payloads")))


def area_metrics_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.area_metrics_layer(P.boundary_layer(table(spark, base_dir, "areas")),
                                P.load_area_demographics(spark, base_dir))


def overlay_weight_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.overlay_weight_check(P.load_overlay(spark, base_dir))


def census_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    vals = tract_values(table(spark, base_dir, "census_payloads"))
    return vals.select(F.array_join(F.array_sort(F.collect_set("countyfp")), ",").alias("c"))


def build_area_population(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.area_population(P.load_overlay(spark, base_dir), table(spark, base_dir, "tract_population"),
                             table(spark, base_dir, "areas"))


def area_population(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Residents of each residential neighborhood, written as a snapshot."""
    path = out_path(spark, out_dir, "area_population")
    write_snapshot(build_area_population(spark, base_dir), path)
    return read_parquet(spark, path)
