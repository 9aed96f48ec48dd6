import pytest
from pyspark.sql import functions as F

from civicspark.plans import incidents as P

SCHEMA = ("incident_id string, occurred_date string, neighborhood string, ucr_category string, "
          "year int, month int, is_unfounded string, is_crime string")
RULES = [("offense_class", "Robbery", "violent"), ("offense_class", "Robbery", "violent"),
         ("offense_class", "Arson", "property"),
         ("offense_class", "Drug/Narcotic Violations", "drug"),
         ("area_spelling", "Area Bee", "Area B")]


@pytest.fixture()
def rules(spark):
    return spark.createDataFrame(RULES, "rule string, code string, value string")


@pytest.fixture()
def incidents(spark):
    # Made-up incident rows for the test.
    rows = [
        ("1", "2024-01-15", "Area A", "Robbery", 2024, 1, None, None),
        ("2", "2024-01-16", "Area A", "Arson", 2024, 1, None, None),
        ("3", "2024-01-17", "Area A", "Drug/Narcotic Violations", 2024, 1, None, None),
        ("4", "2024-01-18", "Area A", "Disorderly Conduct", 2024, 1, None, None),
        ("5", "2024-01-19", "Area A", "Robbery", 2024, 1, "1", None),
        ("6", "2024-01-20", "Area A", "Robbery", 2024, 1, None, "0"),
        ("7", "8/20/2024 12:00:00 AM", "Area B", "Robbery", 2024, 8, None, None),
        ("8", "8/21/2024 12:00:00 AM", "Area B", "Arson", 2024, 8, None, None),
        ("9", None, "Area B", "Robbery", 2024, 1, None, None),
        ("10", "01/05/2024", "Area C", "Robbery", 2024, 1, None, None),
        # Odd rows: a repeated row, a null id, a null area and a spelling variant.
        ("10", "01/05/2024", "Area C", "Robbery", 2024, 1, None, None),
        (None, "2024-01-05", "Area C", "ROBBERY ", 2024, 1, "0", "1"),
        ("11", "2024-01-05", None, None, 2024, 1, "Y", "N"),
        ("12", "2024-01-05", "Area Bee", "Robbery", 2024, 1, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_area_month_counts(incidents, rules):
    got = {(r.neighborhood, r.year, r.month): r for r in
           P.area_month_counts(incidents, rules).collect()}
    a = got[("Area A", 2024, 1)]
    assert (a.total_incidents, a.violent_count, a.property_count, a.drug_count,
            a.other_count, a.violent_crime_pct) == (4, 1, 1, 1, 1, 0.25)
    b8 = got[("Area B", 2024, 8)]
    assert (b8.total_incidents, b8.violent_count, b8.violent_crime_pct) == (2, 1, 0.5)
    c = got[("Area C", 2024, 1)]
    # Repeats count each time; a null id is not counted in the total but is in its class.
    assert (c.total_incidents, c.violent_count, c.other_count) == (2, 2, 1)
    assert c.violent_crime_pct == 1.0
    assert got[(None, 2024, 1)].other_count == 1
    for r in got.values():
        assert r.violent_count + r.property_count + r.drug_count + r.other_count >= r.total_incidents


def test_standardize_and_disjoint_taxonomy(incidents, rules):
    std = P.standardize(incidents, rules).collect()
    by_id = {r.incident_id: r for r in std}
    assert by_id["7"].occurred_date_iso == "2024-08-20" and by_id["7"].day_of_week == 3
    assert by_id["9"].occurred_date_iso is None and by_id["9"].day_of_week is None
    assert by_id["4"].crime_class == "other"
    assert by_id[None].crime_class == "other"
    assert len(std) == incidents.count()


def test_features_fix_names_after_grouping(spark, incidents, rules):
    counts = P.area_month_counts(incidents, rules)
    demo = spark.createDataFrame([("Area B", 50000.0, 0.3, 0.1)],
                                 "neighborhood string, median_income double, "
                                 "housing_cost_burden double, flood_zone_pct double")
    feats = P.incident_features(counts, rules, demo)
    assert feats.columns == P.FEATURE_COLUMNS
    rows = feats.filter((F.col("neighborhood") == "Area B") & (F.col("month") == 1)).collect()
    assert len(rows) == 2  # "Area Bee" fixed to "Area B" after grouping
    assert all(r.median_income == 50000.0 for r in rows)
    assert all(r.crime_rate_per_1000 is None and r.population is None for r in feats.collect())
    unenriched = P.incident_features(counts, rules, None)
    assert unenriched.count() == counts.count()
    pop = spark.createDataFrame([("Area A", 2000)], "neighborhood string, population int")
    rated = P.incident_features(counts, rules, None, pop)
    a = rated.filter((F.col("neighborhood") == "Area A") & (F.col("month") == 1)).first()
    assert a.population == 2000 and a.crime_rate_per_1000 == 2.0


def test_period_filter_prunes_partitions(spark, incidents, workdir):
    path = workdir + "/inc"
    incidents.write.partitionBy("year", "month").parquet(path)
    df = P.incidents_in_period(spark.read.parquet(path), (2024, 2), (2024, 8))
    assert {r.month for r in df.collect()} == {8}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan.replace(" ", "")


def test_latest_versions(spark):
    schema = "incident_id string, ucr_category string, is_supplemented string, " \
             "_source string, _ingested_at string, year int, month int"
    rows = [("1", "Robbery", "N", "a", "t1", 2024, 1),
            ("1", "Robbery", "N", "a", "t1", 2024, 1),  # exact repeat
            ("1", "Aggravated Assault", "Y", "b", "t2", 2024, 3),
            ("2", "Arson", None, "a", "t1", 2024, 1),
            (None, "Arson", None, "a", "t1", 2024, 1)]
    got = {r.incident_id: r for r in P.latest_versions(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"1", "2"}
    assert got["1"].ucr_category == "Aggravated Assault" and got["1"].versions == 3
    assert got["2"].versions == 1


def test_density(spark, rules):
    counts = spark.createDataFrame([("Area B", 2024, 1, 3), ("Area Bee", 2024, 1, 1),
                                    ("Nowhere", 2024, 1, 5)],
                                   "neighborhood string, year int, month int, total_incidents long")
    sizes = spark.createDataFrame([("Area B", 2e6)], "area_name string, area_m2 double")
    rows = P.incident_density(counts, rules, sizes).collect()
    assert len(rows) == 1 and rows[0].total_incidents == 4 and rows[0].incidents_per_km2 == 2.0


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    from civicspark.jobs import incidents as J
    base = J.area_month_counts(spark, sf001)
    inc = spark.read.parquet(f"{sf001}/incidents.parquet").repartition(13, "incident_id")
    rules = spark.read.parquet(f"{sf001}/rule_codes.parquet").repartition(3)
    other = P.area_month_counts(inc, rules)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
