"""Assessor files as landed: dBASE tables of land records and zipped parcel shapefiles.

A dBASE table is a header and records of one width, so records are cut out by their
offset with DataFrame expressions, and ranges of records of one file go to different
tasks.  Archives can't be split: a Python helper opens one at a time and finds its
polygons by the shapefile's record index.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.session import ship_package

LAND_FIELDS = ["HANDLE", "SITEADDR", "NBRHD", "WARD", "ASMTLAND", "ASMTTOTAL", "VACANTLAND"]
NUMBERS = ["asmtland", "asmttotal"]
#: Records that are cut out of a file together, and vertices that leave the archive reader together.
RECORDS_PER_PIECE, VERTICES_PER_BATCH = 8192, 200_000

_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_SHAPE = pa.list_(pa.list_(pa.list_(_POINT)))
SHAPE_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _unsigned(content: Column, start: int, size: int) -> Column:
    """A little-endian unsigned number of ``size`` bytes; ``start`` counts from 1."""
    digits = F.hex(F.substring(content, start, size))
    return F.conv(F.concat(*[F.substring(digits, 2 * i + 1, 2) for i in reversed(range(size))]), 16, 10).cast("bigint")


def _latin(content: Column) -> Column:
    return F.decode(content, "ISO-8859-1")


def table_layout(files: DataFrame, wanted: list[str]) -> DataFrame:
    """Read each dBASE header: records, widths, where the wanted fields stand, and why a file can't be read.

    Adds ``records``, ``header_bytes``, ``record_bytes``, ``at`` (start and length of
    each wanted field in a record) and ``reason``, null for a readable file.
    """
    kind = F.hex(F.substring("content", 1, 1)).isin("03", "83") & (F.octet_length("content") > 32)
    head = files.select("*", kind.alias("is_table")).select(
        "*", *[F.when(F.col("is_table"), _unsigned(F.col("content"), start, size)).alias(name)
               for name, start, size in (("records", 5, 4), ("header_bytes", 9, 2), ("record_bytes", 11, 2))])
    descriptor = lambda i: F.substring(F.col("content"), (33 + 32 * i).cast("int"), F.lit(32))
    fields = F.transform(F.sequence(F.lit(0), F.floor((F.greatest("header_bytes", F.lit(65)) - 33) / 32) - 1), lambda i: F.struct(
        F.split_part(_latin(F.substring(descriptor(i), 1, 11)), F.lit("\0"), F.lit(1)).alias("name"),
        _unsigned(descriptor(i), 17, 1).alias("length")))
    named = head.withColumn("fields", fields)
    place = lambda name: F.array_position(F.transform("fields", lambda f: f["name"]), name).cast("int")
    before = lambda name: F.aggregate(F.slice("fields", 1, F.greatest(place(name) - 1, F.lit(0))), F.lit(2).cast("bigint"),
                                      lambda total, f: total + f["length"])
    at = F.struct(*[F.struct(before(name).cast("int").alias("start"), F.get("fields", place(name) - 1)["length"].cast("int").alias("length"))
                    .alias(name.lower()) for name in wanted])
    missing = F.filter(F.array(*map(F.lit, wanted)), lambda name: ~F.array_contains(F.transform("fields", lambda f: f["name"]), name))
    reason = (F.when(~F.col("is_table"), "not a dBASE table")
              .when(F.octet_length("content") < F.col("header_bytes") + F.col("records") * F.col("record_bytes"), "cut short")
              .when(F.size(missing) > 0, F.concat(F.lit("lacks "), F.array_join(missing, ", "))))
    return named.select(*files.columns, "records", "header_bytes", "record_bytes", at.alias("at"), reason.alias("reason"))


def table_records(layout: DataFrame, wanted: list[str]) -> DataFrame:
    """Records of readable dBASE files that aren't marked deleted: ``file_id``, ``record_no`` and the wanted fields as text.

    Blanks around a value are removed, and an empty value is null.
    """
    width, step = F.col("record_bytes"), F.lit(RECORDS_PER_PIECE)
    piece = lambda first: F.struct(first.alias("first"), F.substring(
        F.col("content"), (F.col("header_bytes") + first * width + 1).cast("int"),
        (F.least(step, F.col("records") - first) * width).cast("int")).alias("bytes"))
    pieces = layout.where("reason is null and records > 0").select(
        "file_id", "record_bytes", "at", F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("records") - 1, step.cast("bigint")), piece)).alias("piece"))
    spread = pieces.select("file_id", "record_bytes", "at", "piece.*").repartition("file_id", "first")
    cut = F.transform(F.sequence(F.lit(0), (F.octet_length("bytes") / width).cast("int") - 1),
                      lambda i: F.substring(F.col("bytes"), (i * width + 1).cast("int"), width.cast("int")))
    rows = spread.select("file_id", "first", "at", F.posexplode(cut).alias("i", "record"))
    value = lambda name: F.nullif(F.trim(_latin(F.substring(F.col("record"), F.col(f"at.{name}.start"), F.col(f"at.{name}.length")))), F.lit(""))
    return rows.where(F.hex(F.substring("record", 1, 1)) != "2A").select(
        "file_id", (F.col("first") + F.col("i") + 1).alias("record_no"), *[value(name.lower()).alias(name.lower()) for name in wanted])


def as_number(text: Column) -> Column:
    """The number that a numeric field holds; null if it overflowed (``****``) or isn't one."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.cast("double"))


class _Unreadable(Exception):
    """Why an archive can't be read."""


def open_shapefile(payload: bytes | None) -> tuple[bytes, bytes, bytes]:
    """The shapes, their index and their attribute table of the archive's one shapefile, all checked for length."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
        names = {name.lower(): name for name in archive.namelist()}
        stem = next((name[:-4] for name in names if name.endswith(".shp")), None)
        if stem is None or not {f"{stem}.shx", f"{stem}.dbf"} <= set(names):
            raise _Unreadable("no shapefile")
        shapes, index, table = (archive.read(names[f"{stem}.{part}"]) for part in ("shp", "shx", "dbf"))
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
        cut = (payload or b"").startswith(b"PK")
        raise _Unreadable("cut short" if cut else "not a ZIP archive") from error
    if len(table) < 33 or table[0] not in (0x03, 0x83) or shapes[:4] != index[:4] or shapes[:4] != b"\0\0\x27\x0a":
        raise _Unreadable("no shapefile")
    records, head, width = struct.unpack("<IHH", table[4:12])
    if (len(shapes) < 2 * struct.unpack(">i", shapes[24:28])[0] or len(table) < head + records * width
            or (len(index) - 100) // 8 != records):
        raise _Unreadable("cut short")
    return shapes, index, table


def handle_place(table: bytes) -> tuple[int, int]:
    """Start and end of the HANDLE field in a record."""
    start = 1
    for i in range(32, struct.unpack("<H", table[8:10])[0] - 32, 32):
        if table[i:i + 11].split(b"\0")[0] == b"HANDLE":
            return start, start + table[i + 16]
        start += table[i + 16]
    raise _Unreadable("lacks HANDLE")


def polygons(record: bytes) -> list[np.ndarray] | None:
    """Polygons of a shape record as lists of rings; a clockwise ring opens one, others are its holes."""
    if struct.unpack("<i", record[:4])[0] == 0:
        return None
    n_rings, n_points = struct.unpack("<ii", record[36:44])
    starts = [*np.frombuffer(record, "<i4", n_rings, 44), n_points]
    points = np.frombuffer(record, "<f8", 2 * n_points, 44 + 4 * n_rings).reshape(-1, 2)
    found: list[list[np.ndarray]] = []
    for a, b in zip(starts, starts[1:], strict=False):
        x, y = (points[a:b] - points[a]).T
        is_hole = np.dot(x[:-1], y[1:]) > np.dot(x[1:], y[:-1])
        if is_hole and found:
            found[-1].append(points[a:b])
        else:
            found.append([points[a:b]])
    return found


def _shape_column(shapes: list[list[list[np.ndarray]] | None]) -> pa.Array:
    """Nested lists without a Python object for each vertex."""
    offsets = lambda sizes: pa.array(np.cumsum([0, *sizes]), pa.int32())
    rings = [ring for shape in shapes for polygon in shape or [] for ring in polygon]
    points = np.concatenate([np.zeros((0, 2)), *rings])
    flat = pa.StructArray.from_arrays([pa.array(points[:, 0]), pa.array(points[:, 1])], fields=list(_POINT))
    by_ring = pa.ListArray.from_arrays(offsets(map(len, rings)), flat)
    by_polygon = pa.ListArray.from_arrays(offsets(len(polygon) for shape in shapes for polygon in shape or []), by_ring)
    return pa.ListArray.from_arrays(offsets(len(shape or []) for shape in shapes), by_polygon,
                                    mask=pa.array([shape is None for shape in shapes])).cast(_SHAPE)


def _archive_reasons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reason(payload: pa.Scalar) -> str | None:
        try:
            handle_place(open_shapefile(payload.as_py())[2])
        except _Unreadable as error:
            return str(error)

    for batch in batches:
        yield pa.record_batch([batch.column("file_id"), pa.array(map(reason, batch.column("content")), pa.string())], ["file_id", "reason"])


def _archive_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        ids, numbers, handles, shapes = zip(*rows, strict=True)
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(handles, pa.string()),
                                _shape_column(shapes)], ["file_id", "record_no", "handle", "shape"])

    for batch in batches:
        for file_id, payload in zip(batch.column("file_id"), batch.column("content"), strict=True):
            shapes, index, table = open_shapefile(payload.as_py())
            (_, head, width), (start, end) = struct.unpack("<IHH", table[4:12]), handle_place(table)
            rows, held = [], 0
            for i, (offset, words) in enumerate(np.frombuffer(index, ">i4", offset=100).reshape(-1, 2).tolist()):
                record = table[head + i * width:head + (i + 1) * width]
                if record[:1] == b"*":
                    continue
                body = shapes[2 * offset + 8:2 * (offset + words) + 8]
                rows.append((file_id.as_py(), i + 1, record[start:end].decode("latin-1").strip(" ") or None, polygons(body)))
                held += len(body) // 16
                if held >= VERTICES_PER_BATCH:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)


def archive_reasons(files: DataFrame) -> DataFrame:
    """Why each archive's shapefile can't be read: ``file_id`` and ``reason``, null for a readable one."""
    ship_package(files.sparkSession)
    return files.select("file_id", "content").mapInArrow(_archive_reasons, "file_id bigint, reason string")


def archive_shapes(files: DataFrame) -> DataFrame:
    """Shapes of readable archives whose record isn't marked deleted: ``file_id``, ``record_no``, ``handle``, ``shape``.

    Rings and vertices stay in file order and in the file's own coordinates.
    """
    ship_package(files.sparkSession)
    return files.select("file_id", "content").mapInArrow(
        _archive_rows, f"file_id bigint, record_no bigint, handle string, shape {SHAPE_TYPE}")
