import json
import os

from pyspark.sql import functions as F

from civicspark.plans import geo as G
from civicspark.sources import files as S
from civicspark.sources.sinks import write_geojson


def test_geojson_round_trip(spark, tiny, workdir):
    layer = G.boundary_layer(spark.read.parquet(f"{tiny}/areas.parquet"))
    path = workdir + "/layer"
    write_geojson(layer, path, ["neighborhood_id", "neighborhood_name"], "geometry", shards=3)
    back = S.read_geojson(spark, path, "neighborhood_id int, neighborhood_name string")
    assert back.count() == layer.count()
    a = layer.select("neighborhood_id", "neighborhood_name", "geometry")
    assert a.exceptAll(back.select(*a.columns)).count() == 0


def test_geojson_text_is_a_feature_collection(spark, workdir):
    df = spark.createDataFrame([(1, "A", None)], "id int, name string, "
                               "g array<array<array<struct<x:double,y:double>>>>")
    write_geojson(df, workdir + "/g", ["id", "name"], "g")
    text = "".join(open(os.path.join(workdir, "g", f)).read()
                   for f in os.listdir(workdir + "/g") if f.startswith("part-"))
    doc = json.loads(text)
    assert doc["type"] == "FeatureCollection"
    assert doc["features"][0]["geometry"] is None
    assert doc["features"][0]["properties"] == {"id": 1, "name": "A"}


def test_demographics_csv(spark, workdir):
    path = workdir + "/demo.csv"
    with open(path, "w") as fh:
        fh.write("NHD_NAME,income,housing_cost_burden_ratio,flood_zone_pct\n"
                 "Area A,50000.5,0.31,0.97\nArea B,-239141706.2,,1.0\n")
    rows = S.read_demographics_csv(spark, path).orderBy("neighborhood").collect()
    assert rows[0].neighborhood == "Area A" and rows[0].median_income == 50000.5
    assert rows[1].housing_cost_burden is None and rows[1].median_income < 0


def test_detect_and_union(spark):
    a = spark.createDataFrame([(1, "x")], "OBJECTID int, NHD_NAME string")
    b = spark.createDataFrame([("y",)], "NHD_NAME string")
    assert S.detect_column(a, ["NHD_NUM", "NBRHD", "ID", "NUM", "OBJECTID"]) == "OBJECTID"
    assert S.detect_column(b, ["NHD_NUM", "ID"]) is None
    u = S.union_batches([a, b])
    assert u.count() == 2 and u.filter(F.col("OBJECTID").isNull()).count() == 1
