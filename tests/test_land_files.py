"""Assessor files built byte by byte for the tests."""

import io
import struct
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civicspark.plans import land_files as plans
from civicspark.sources import land_files

SQUARE = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]
HOLE = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]
APART = [(9.0, 9.0), (9.0, 10.0), (10.0, 10.0), (9.0, 9.0)]


def dbf(fields, records):
    """A dBASE table of text fields (name, width); a record's first value is its deletion mark."""
    head = struct.pack("<BBBBIHH20x", 3, 125, 5, 2, len(records), 33 + 32 * len(fields), 1 + sum(w for _, w in fields))
    head += b"".join(name.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([width]) + bytes(15) for name, width in fields) + b"\r"
    return head + b"".join(mark.encode() + b"".join(v.encode("latin-1").ljust(w)[:w] for v, (_, w) in zip(values, fields, strict=True))
                           for mark, *values in records) + b"\x1a"


def shapefile(shapes, handles, folder=""):
    """A zipped polygon shapefile; None is a null shape, and a handle may be a whole record with its mark."""
    body, index = b"", b""
    for i, rings in enumerate(shapes):
        if rings is None:
            record = struct.pack("<i", 0)
        else:
            starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
            points = [c for ring in rings for point in ring for c in point]
            record = struct.pack(f"<i4dii{len(starts)}i{len(points)}d", 5, 0, 0, 9, 9, len(rings), len(points) // 2, *starts, *points)
        index += struct.pack(">ii", 50 + len(body) // 2, len(record) // 2)
        body += struct.pack(">ii", i + 1, len(record) // 2) + record
    head = lambda content: struct.pack(">i20xi", 9994, 50 + len(content) // 2) + struct.pack("<ii64x", 1000, 5)
    records = [h if isinstance(h, tuple) else (" ", "7", h) for h in handles]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, content in (("shp", head(body) + body), ("shx", head(index) + index), ("dbf", dbf([("OBJECTID", 3), ("HANDLE", 6)], records))):
            archive.writestr(f"{folder}Parcels.{part}", content)
    return out.getvalue()


WIDE = [("WARD", 2), ("HANDLE", 5), ("LOTSIZE", 4), ("SITEADDR", 10), ("NBRHD", 3), ("ASMTTOTAL", 8), ("VACANTLAND", 1), ("ASMTLAND", 8)]
RECORDS = [(" ", "1", "A1", "9", " Allée 4", "21", " 1500.50", "Y", "********"), ("*", "1", "gone", "", "", "", "", "", ""),
           (" ", "", "A1", "", "", "", "", "", "-3"), (" ", "2", "B", "", "x", "0", "1e3", "n", "NaN")]


def landed(spark, contents):
    rows = [(i, path, datetime(2025, 5, day), content) for i, (path, day, content) in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp, content binary")


@pytest.mark.parametrize("piece", [8192, 1, 3])
def test_records_are_cut_out_by_offset(spark, monkeypatch, piece):
    monkeypatch.setattr(land_files, "RECORDS_PER_PIECE", piece)
    files = landed(spark, [("w/LandRecords.dbf", 1, dbf(WIDE, RECORDS)), ("v/LandRecords.dbf", 1, dbf(WIDE[::-1], []))])
    rows = plans.land_records(files, plans.file_report(files)).orderBy("record_no").collect()
    assert [tuple(r) for r in rows] == [(0, 1, "A1", "Allée 4", "21", "1", None, 1500.5, "Y"), (0, 3, "A1", None, None, None, -3.0, None, None),
                                        (0, 4, "B", "x", "0", "2", None, 1000.0, "n")]


def test_land_records_run_no_python(spark):
    files = landed(spark, [("w/LandRecords.dbf", 1, dbf(WIDE, RECORDS))])
    rows = land_files.table_records(land_files.table_layout(files, land_files.LAND_FIELDS), land_files.LAND_FIELDS)
    assert "Python" not in rows._jdf.queryExecution().toString()
    assert "InArrow" not in rows._jdf.queryExecution().toString()


@pytest.mark.parametrize("batch", [200_000, 1])
def test_rings_become_polygons_with_holes(spark, monkeypatch, batch):
    monkeypatch.setattr(land_files, "VERTICES_PER_BATCH", batch)
    files = landed(spark, [("w/Parcels.zip", 1, shapefile([[SQUARE, HOLE, APART], None, [APART], [SQUARE]],
                                                          ["A", "B", ("*", "1", "C"), ""], folder="in/"))])
    rows = plans.parcel_shapes(files, plans.file_report(files)).orderBy("record_no").collect()
    plain = lambda shape: shape and [[[tuple(p) for p in ring] for ring in polygon] for polygon in shape]
    assert [(r.record_no, r.handle, plain(r["shape"])) for r in rows] == [
        (1, "A", [[SQUARE, HOLE], [APART]]), (2, "B", None), (4, None, [[SQUARE]])]


def test_the_latest_readable_file_of_each_path_counts(spark):
    table, shapes = dbf(WIDE, RECORDS), shapefile([[SQUARE]], ["A"])
    empty = io.BytesIO()
    with zipfile.ZipFile(empty, "w") as archive:
        archive.writestr("readme.txt", "nothing here")
    damaged = bytearray(shapes)
    damaged[60] ^= 255
    files = landed(spark, [
        ("a.dbf", 1, table), ("a.dbf", 2, table), ("a.dbf", 2, table), ("a.dbf", 3, table[:-40]), ("b.dbf", 1, b"<html>403</html>"),
        ("c.dbf", 1, dbf(WIDE[:4], [])), ("d.dbf", 1, b""), ("e.zip", 1, shapes), ("e.zip", 2, shapes[:90]), ("e.zip", 3, b"<html>"),
        ("f.zip", 1, empty.getvalue()), ("g.zip", 1, bytes(damaged)), ("h.txt", 1, b"x")])
    report = {r.file_id: (r.reason, r.counts) for r in plans.file_report(files).collect()}
    assert {i for i, (_, counts) in report.items() if counts} == {2, 7}
    assert {i: reason for i, (reason, _) in report.items() if reason} == {
        3: "cut short", 4: "not a dBASE table", 5: "lacks NBRHD, ASMTLAND, ASMTTOTAL, VACANTLAND", 6: "not a dBASE table",
        8: "cut short", 9: "not a ZIP archive", 10: "no shapefile", 11: "cut short", 12: "neither a table nor an archive"}
    assert plans.land_records(files, plans.file_report(files)).select(F.collect_set("file_id")).first()[0] == [2]
