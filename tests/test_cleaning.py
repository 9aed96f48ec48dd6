from pyspark.sql import functions as F

from civicspark.functions.cleaning import (clean_key, integral_code, parse_incident_date,
                                           to_number, vacancy_flag)


def test_incident_dates(spark):
    cases = [("2024-01-15", "2024-01-15", 2), ("01/15/2024", "2024-01-15", 2),
             ("8/20/2024 12:00:00 AM", "2024-08-20", 3), (None, None, None),
             ("1/5/2024", None, None), ("2024-02-30", None, None),
             ("2024-01-15 10:00:00", None, None), ("8/20/2024 1:00:00 PM", None, None),
             (" 2024-01-15", None, None), ("12/31/2024 11:59:59 PM", "2024-12-31", 3)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    d = parse_incident_date(F.col("s"))
    got = df.select("s", F.date_format(d, "yyyy-MM-dd").alias("iso"),
                    F.dayofweek(d).alias("dow")).collect()
    assert [(r.s, r.iso, r.dow) for r in got] == cases


def test_numbers_and_codes(spark):
    df = spark.createDataFrame([(v,) for v in
                                ["21", "21.0", " 21", "0", "nan", "", None, "junk", "T", "2.5",
                                 "-3", "1e2"]], "s string")
    got = df.select(to_number(F.col("s")).alias("n"), integral_code(F.col("s")).alias("c"),
                    clean_key(F.col("s")).alias("k")).collect()
    assert [r.n for r in got] == [21.0, 21.0, 21.0, 0.0, None, None, None, None, None, 2.5,
                                  -3.0, 100.0]
    assert [r.c for r in got] == [21, 21, 21, 0, None, None, None, None, None, None, -3, 100]
    assert [r.k for r in got] == ["21", "21.0", "21", "0", None, None, None, "junk", "T", "2.5",
                                  "-3", "1e2"]


def test_vacancy_flag_follows_code_not_comments(spark):
    df = spark.createDataFrame([(v,) for v in ["Y", "y", "YES", "N", "n", "", None]], "v string")
    assert [r.f for r in df.select(vacancy_flag(F.col("v")).alias("f")).collect()] == \
        [1, 1, 0, 0, 0, 0, 0]
