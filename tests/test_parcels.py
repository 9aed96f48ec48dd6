
from civicspark.plans import parcels as P

AREAS = [(16, "Area 16", "residential"), (21, "Area 21", "residential"),
         (35, "Area 35", "residential"), (38, "Area 38", "residential"),
         (80, "A Park", "park")]


def parcels(spark):
    # Made-up land records for the test; money in thousands.
    k = 1000.0
    rows = [("p1", "21", "Y", 45 * k, 135 * k), ("p2", "21.0", "N", 78 * k, 234 * k),
            ("p3", " 21", "N", 52 * k, 156 * k), ("p4", "21", "y", 30 * k, 90 * k),
            ("p5", "35", "Y", 0.0, 0.0), ("p6", "35", "N", 1200 * k, 400 * k),
            ("p7", "38", "N", 95 * k, 285 * k), ("p8", "38", "N", 110 * k, 330 * k),
            ("p9", "38", "Y", 0.0, 0.0), ("p10", "16", "Y", 15 * k, 45 * k),
            ("p11", "16", "Y", 12 * k, 36 * k), ("p12", "16", "N", 38 * k, 114 * k),
            ("p13", "99", "N", 50 * k, 150 * k), ("p14", "80", "YES", 1.0, 1.0),
            ("p15", None, None, None, None), ("p16", "junk", "Y", 5.0, 5.0)]
    return spark.createDataFrame(rows, "parcel_id string, neighborhood string, is_vacant string, "
                                       "assessed_value double, appraised_value double")


def test_parcel_rollup(spark):
    areas = spark.createDataFrame(AREAS, "area_id int, area_name string, area_kind string")
    got = {r.neighborhood_id: r for r in P.parcel_features(parcels(spark), areas).collect()}
    assert set(got) == {16, 21, 35, 38}
    a21 = got[21]
    assert (a21.total_parcels, a21.vacant_parcels, a21.occupied_parcels, a21.vacancy_rate) == \
        (4, 2, 2, 0.5)
    assert a21.avg_assessed_value == 51250.0 and a21.avg_appraised_value == 153750.0
    assert a21.total_assessed_value == 205000.0
    assert got[16].vacancy_rate == 0.6667 and got[16].avg_assessed_value == 21666.67
    assert got[35].avg_assessed_value == 1200000.0 and got[35].total_assessed_value == 1200000.0
    assert got[38].vacancy_rate == 0.3333 and got[38].avg_appraised_value == 307500.0


def test_code_lookup_unknowns(spark):
    areas = spark.createDataFrame(AREAS, "area_id int, area_name string, area_kind string")
    land = spark.createDataFrame([(v,) for v in ["21", "21.0", " 21", "0", "99", "80", "nan",
                                                 "", None, "x"]], "nbrhd string")
    got = {r.nbrhd: r for r in P.parcel_code_lookup(land, areas).collect()}
    assert got["21.0"].neighborhood_name == "Area 21" and got[" 21"].code == 21
    for raw in ["0", "99", "80", "nan", "", None, "x"]:
        assert got[raw].neighborhood_name == "Unknown"


def test_parcel_table_requires_fields(spark):
    land = spark.createDataFrame([("h",)], "handle string")
    cen = spark.createDataFrame([], "handle string, latitude double, longitude double")
    try:
        P.parcel_table(land, cen, "src", "t")
    except ValueError as e:
        assert "siteaddr" in str(e)
    else:
        raise AssertionError("missing fields must reject the run")


def test_parcel_table_join_fans_out(spark):
    land = spark.createDataFrame(
        [(" h1 ", "1 A ST", "21", " 3", float("nan"), 10.0, "Y", "x", "y", 1, 1.0),
         ("h2", "2 B ST", "nan", "", 1.0, 2.0, "N", "x", "y", 1, 1.0)],
        "handle string, siteaddr string, nbrhd string, ward string, asmtland double, "
        "asmttotal double, vacantland string, landuse string, zoning string, yearbuilt int, "
        "lotfrontage double")
    cen = spark.createDataFrame([("h1", 38.6, -90.2), ("h1 ", 38.7, -90.3), ("h2", 0.0, -90.1)],
                                "handle string, latitude double, longitude double")
    rows = P.parcel_table(land, cen, "src", "t").orderBy("latitude").collect()
    h1 = [r for r in rows if r.parcel_id == "h1"]
    assert len(h1) == 2 and h1[0].appraised_value is None and h1[0].ward == "3"
    h2 = [r for r in rows if r.parcel_id == "h2"][0]
    assert h2.latitude is None and h2.neighborhood is None and h2.ward is None


def test_parcel_ingest_reconciles(spark, tiny, workdir):
    from civicspark.jobs import parcels as J
    table = J.parcel_ingest(spark, tiny, workdir)
    report = spark.read.parquet(workdir + "/parcels_reconcile").first()
    assert report.matches and report.rows_written == table.count()
    assert table.columns == P.PARCEL_COLUMNS
