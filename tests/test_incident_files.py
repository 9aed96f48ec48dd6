from datetime import datetime, timezone

from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.plans import incident_files as P
from civicspark.sources import incident_files as S
from civicspark.streaming import incident_files as IS

# Made-up incident files for the test: drifting headers, BOM, CRLF, Latin-1 bytes.
JAN = (b"\xef\xbb\xbfComplaint,Date Occurred,Neighborhood,XCoord,YCoord,UCR Type,Crime Against,"
       b"Unknown Extra\r\n"
       b"24-1,2024-01-05,Area A,-90.25,38.61,,Robbery,z\r\n"
       b'24-2,2024-01-06,"Area, B",,,Arson,Robbery,z\r\n')
FEB = (b"IncidentNum,INCIDENT_DATE, Neighborhood Name ,Offense\n"
       b"24-3,02/01/2024,Caf\xe9 Row,\"THEFT \"\"BIG\"\"\"\n")
FEB_HEADER_ONLY = b"IncidentNum,INCIDENT_DATE\n"


def files(spark, rows):
    return spark.createDataFrame(
        [(i + 1, p, datetime(2024, 2, d, tzinfo=timezone.utc), bytearray(c))
         for i, (p, d, c) in enumerate(rows)],
        "file_id bigint, path string, landed_at timestamp, content binary")


def test_conform_and_report(spark, workdir):
    df = files(spark, [("raw/s/2024/03/January2024.csv", 1, JAN),
                       ("raw/s/2024/03/February2024.csv", 2, FEB_HEADER_ONLY),
                       ("raw/s/2024/03/February2024.csv", 3, FEB),
                       ("raw/s/2024/03/March2024.csv", 4, b""),
                       ("raw/s/2024/03/March2024 (1).csv", 5, b"<html>503</html>")])
    report = P.ingest_files(spark, df, workdir + "/t", workdir + "/stage", "2024-03-01T00:00:00Z")
    status = {r.path: r.status for r in report.collect()}
    assert status["raw/s/2024/03/January2024.csv"] == "ok"
    assert status["raw/s/2024/03/March2024.csv"] == "empty"
    assert status["raw/s/2024/03/March2024 (1).csv"] == "unreadable"
    rows = {r.incident_id: r for r in spark.read.parquet(workdir + "/t").collect()}
    assert set(rows) == {"24-1", "24-2", "24-3"}
    assert rows["24-1"].ucr_category == "Robbery" and rows["24-1"].longitude == -90.25
    assert rows["24-2"].ucr_category == "Arson" and rows["24-2"].neighborhood == "Area, B"
    assert rows["24-2"].latitude is None
    assert rows["24-3"].neighborhood == "Caf� Row"
    assert rows["24-3"].crime_description == 'THEFT "BIG"'
    assert (rows["24-3"].year, rows["24-3"].month) == (2024, 2)
    assert rows["24-3"]._source == "raw/s/2024/03/February2024.csv"


def test_rerun_replaces_only_its_months(spark, workdir):
    jan = files(spark, [("raw/s/2024/03/January2024.csv", 1, JAN)])
    feb = files(spark, [("raw/s/2024/03/February2024.csv", 3, FEB)])
    P.ingest_files(spark, jan, workdir + "/t", workdir + "/s1", "t1")
    P.ingest_files(spark, feb, workdir + "/t", workdir + "/s2", "t2")
    P.ingest_files(spark, feb, workdir + "/t", workdir + "/s3", "t3")
    got = spark.read.parquet(workdir + "/t")
    assert got.count() == 3
    assert got.filter("month = 2").select("_ingested_at").first()[0] == "t3"


def test_header_map(spark):
    df = files(spark, [("raw/s/2024/03/January2024.csv", 1, JAN),
                       ("raw/s/2024/03/January2024.csv", 2, JAN)])
    got = {r.raw_header: r for r in P.header_map(spark, df).collect()}
    assert got["Complaint"].canonical == "incident_id" and got["Complaint"].files == 2
    assert got["Unknown Extra"].canonical is None and got["Unknown Extra"].normalized == "unknownextra"


def test_alias_table_is_total():
    assert set(S.ALIAS_TO_FIELD.values()) == set(R.INCIDENT_FIELDS)
    assert S.normalize_header(" Flag-Crime ") == "flagcrime"


def test_stream_replaces_relanded_path(spark, workdir):
    df = files(spark, [("raw/s/2024/03/January2024.csv", 1, JAN),
                       ("raw/s/2024/03/February2024.csv", 2, FEB_HEADER_ONLY),
                       ("raw/s/2024/03/February2024.csv", 3, FEB)])
    src = workdir + "/src"
    for fid in (1, 2, 3):
        df.filter(F.col("file_id") == fid).coalesce(1).write.mode("append").parquet(src)
    out, ckpt = workdir + "/out", workdir + "/ckpt"
    IS.start(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    IS.start(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = IS.read_result(spark, out).drop("_ingested_at")
    P.ingest_files(spark, df, workdir + "/b", workdir + "/bs", "t")
    batch = spark.read.parquet(workdir + "/b").select(*R.INCIDENT_COLUMNS).drop("_ingested_at")
    assert streamed.count() == 3
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_ingest_job_keeps_file_report(spark, tiny, workdir):
    from civicspark.jobs import incident_files as J
    rows = J.incident_file_ingest(spark, tiny, workdir)
    report = spark.read.parquet(workdir + "/file_report")
    assert report.filter("status = 'ok'").agg(F.sum("data_rows")).first()[0] == rows.count()
    assert report.filter("status != 'ok'").count() >= 1
