"""What published tables hold after late, broken and repeated inputs, on rows the tests invent."""

import os

import pytest
from pyspark.sql import functions as F

from civicspark.jobs import geo, streams
from civicspark.operators.overlay import overlap_areas
from civicspark.plans import incident_files as P
from civicspark.plans.geo import area_population
from civicspark.plans.incidents import incident_rates
from civicspark.sources.files import read_geojson
from civicspark.sources.incident_files import read_file
from civicspark.sources.tables import read_table
from civicspark.streaming import incident_files as stream

SHAPE = "id int, g array<array<array<struct<x:double,y:double>>>>"


def ring(*points):
    return [[[*points, points[0]]]]


def test_polygons_apart_with_overlapping_boxes_give_no_row(spark):
    x, y = 743210.123, 4281234.567
    left = ring((x, y), (x, y + 913.7), (x + 911.3, y + 913.7))
    right = ring((x + 20.9, y), (x + 911.3, y + 892.1), (x + 911.3, y))
    layers = [spark.createDataFrame([(1, g)], SHAPE) for g in (left, right)]
    assert overlap_areas(*layers, ["id"], ["id"], "g", "g", 2000.0).count() == 0
    assert overlap_areas(layers[0], layers[0], ["id"], ["id"], "g", "g", 2000.0).count() == 1


def test_files_landed_later_are_read(spark, workdir):
    for n in (1, 2):
        spark.range(1).write.mode("append").parquet(f"{workdir}/events.parquet")
        assert read_table(spark, workdir, "events").count() == n


def landed(spark, files):
    return spark.createDataFrame([(i, "raw/city/2024/03/January2024.csv", f"2024-02-0{i} 00:00:00", body.encode())
                                  for i, body in files], "file_id long, path string, landed_at string, content binary") \
        .withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def test_long_fields_are_read_and_broken_files_reported():
    status, rows = read_file(("IncidentNum,Offense\n1," + "x" * 200_000 + "\n").encode())
    assert status == "ok" and len(rows) == 1
    assert read_file(b"<html><p>Service unavailable</p></html>")[0] == "unreadable"


def test_month_landed_again_without_rows_is_emptied(spark, workdir):
    header = ",".join(["incident_id", "neighborhood"])
    for i, body in ((1, f"{header}\n1,A\n2,B\n"), (2, f"{header}\n")):
        stream.process_batch(spark, landed(spark, [(i, body)]), i, workdir)
        assert stream.read_result(spark, workdir).count() == (2 if i == 1 else 0)
    with pytest.raises(P.NoMonthLoaded):
        P.ingest_files(spark, landed(spark, [(2, f"{header}\n")]), f"{workdir}/t", f"{workdir}/s", "now")


def test_streams_with_like_named_folders_keep_their_own_progress(spark):
    assert streams._folders(spark, "job", "/a/out")[1] != streams._folders(spark, "job", "/b/out")[1]


def test_single_polygons_of_geojson_keep_their_shape(spark, workdir):
    os.makedirs(f"{workdir}/layer")
    with open(f"{workdir}/layer/a.json", "w") as f:
        f.write('{"type":"FeatureCollection","features":[{"type":"Feature","properties":{"id":1},"geometry":'
                '{"type":"Polygon","coordinates":[[[0,0],[0,1],[1,1],[0,0]]]}},{"type":"Feature","properties":{"id":2},"geometry":null}]}')
    shapes = {r.id: r.geometry for r in read_geojson(spark, f"{workdir}/layer", "id int").collect()}
    assert len(shapes[1][0][0]) == 4 and shapes[2] is None


def test_population_and_rates(spark):
    overlay = spark.createDataFrame([("t1", "A", 0.5), ("t1", "B", 0.25), ("t2", "A", 1.0), ("t3", "C", 1.0)],
                                    "geoid string, neighborhood_name string, area_weight double")
    people = spark.createDataFrame([("t1", 2024, 1000), ("t2", 2024, -666666666), ("t2", 2023, 70), ("t3", 2024, None)],
                                   "geoid string, vintage int, population long")
    areas = spark.createDataFrame([(n, "residential") for n in "ABCD"] + [("P", "park")], "area_name string, area_kind string")
    population = area_population(overlay, people, areas)
    assert {r.neighborhood: r.population for r in population.collect()} == {"A": 500.0, "B": 250.0, "C": None, "D": None}
    counts = spark.createDataFrame([("A", 2024, 1, 3), ("A", 2024, 1, 2), (None, 2024, 1, 4)],
                                   "neighborhood string, year int, month int, total_incidents long")
    rates = {r.neighborhood: (r.total_incidents, r.crime_rate_per_1000) for r in incident_rates(counts, population).collect()}
    assert rates == {"A": (5, 10.0), None: (4, None)}


def test_areas_without_flood_overlap_are_null(spark, sf001):
    coverage = geo.flood_coverage(spark, sf001)
    assert coverage.filter("flood_zone_pct < 1e-9").count() == 0
