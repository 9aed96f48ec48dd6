"""Landed incident CSV files (one binary blob per file) to canonical rows.

Headers drift between files: names differ, order differs, some files carry
two columns for one field and unknown extras.  Spark's CSV reader assigns
columns by position, so each file is decoded on its own: Spark picks the
latest landing of every path and spreads the files over tasks, and a small
Python helper decodes one file (UTF-8 with replacement, BOM removed, CSV
quoting, LF or CRLF) and maps its header through the alias table.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.functions.cleaning import to_number
from civicspark.session import ship_package

# Fields may be of any length.
csv.field_size_limit(2**31 - 1)

_NOT_NAME = re.compile(r"[^a-z0-9_]")
ALIAS_TO_FIELD = {alias: field for field, aliases in R.INCIDENT_HEADER_ALIASES.items()
                  for alias in aliases}

ROWS_PER_BATCH = 5000
FILE_OK, FILE_EMPTY, FILE_HEADER_ONLY, FILE_UNREADABLE = "ok", "empty", "header_only", "unreadable"

_PARSED = pa.schema([("file_id", pa.int64()), ("kind", pa.string()), ("status", pa.string()),
                     ("data_rows", pa.int64())]
                    + [(f, pa.string()) for f in R.INCIDENT_FIELDS])
_HEADERS = pa.schema([("file_id", pa.int64()), ("raw_header", pa.string())])
_PARSED_DDL = "file_id bigint, kind string, status string, data_rows bigint, " + ", ".join(
    f"{f} string" for f in R.INCIDENT_FIELDS)
_HEADERS_DDL = "file_id bigint, raw_header string"


def normalize_header(raw: str) -> str:
    """Lowercase and drop every character outside [a-z0-9_]."""
    return _NOT_NAME.sub("", raw.lower())


def decode_text(content: bytes | None) -> str:
    text = (content or b"").decode("utf-8", errors="replace")
    return text[1:] if text.startswith("﻿") else text


def read_records(content: bytes | None) -> list[list[str]]:
    """CSV records of one file; blank lines are not records."""
    return [r for r in csv.reader(io.StringIO(decode_text(content), newline="")) if r]


def conform_file(records: list[list[str]]) -> tuple[str, list[list[str | None]]]:
    """Map one file's records onto the canonical fields.

    When two columns map to one field, the leftmost non-empty value wins;
    empty fields are null.  Returns the file status and its rows.
    """
    if not records:
        return FILE_EMPTY, []
    positions: dict[str, list[int]] = {}
    for i, name in enumerate(records[0]):
        field = ALIAS_TO_FIELD.get(normalize_header(name))
        if field is not None:
            positions.setdefault(field, []).append(i)
    data = records[1:]
    if not positions:
        return FILE_UNREADABLE, []
    if not data:
        return FILE_HEADER_ONLY, []
    rows = []
    for rec in data:
        out: list[str | None] = []
        for field in R.INCIDENT_FIELDS:
            value = None
            for i in positions.get(field, ()):
                if i < len(rec) and rec[i] != "":
                    value = rec[i]
                    break
            out.append(value)
        rows.append(out)
    return FILE_OK, rows


def read_file(content: bytes | None) -> tuple[str, list[list[str | None]]]:
    """Status and rows of one file; one that is not CSV is unreadable."""
    try:
        return conform_file(read_records(content))
    except csv.Error:
        return FILE_UNREADABLE, []


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each file in batches of bounded length, then its status."""
    def made(fid: int, kind: str, status: str | None, count: int | None, rows: list) -> pa.RecordBatch:
        fields = list(zip(*rows)) if rows else [()] * len(R.INCIDENT_FIELDS)
        head = [[value] * len(rows) for value in (fid, kind, status, count)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip([*head, *fields], _PARSED)], schema=_PARSED)

    for batch in batches:
        for fid, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
            status, rows = read_file(content.as_py())
            for start in range(0, len(rows), ROWS_PER_BATCH):
                yield made(fid, "row", None, None, rows[start:start + ROWS_PER_BATCH])
            yield made(fid, "file", status, len(rows), [[None] * len(R.INCIDENT_FIELDS)])


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, names = [], []
        for fid, content in zip(batch.column("file_id").to_pylist(),
                                batch.column("content").to_pylist()):
            # Only the bytes up to the first line break are decoded.
            raw = content or b""
            end = raw.find(b"\n")
            first = decode_text(raw if end < 0 else raw[:end]).rstrip("\r")
            for rec in csv.reader([first]):
                for name in dict.fromkeys(rec):
                    ids.append(fid)
                    names.append(name)
        yield pa.RecordBatch.from_pydict({"file_id": ids, "raw_header": names}, schema=_HEADERS)


def data_month(path: Column) -> tuple[Column, Column]:
    """(year, month) from a file name ending in ``<MonthName><yyyy>.csv``."""
    pattern = r"(" + "|".join(R.MONTH_NAMES) + r")([0-9]{4})\.csv$"
    name = F.regexp_extract(path, pattern, 1)
    year = F.regexp_extract(path, pattern, 2)
    month = F.array_position(F.array(*[F.lit(m) for m in R.MONTH_NAMES]), name)
    return (F.when(year != "", year.cast("int")),
            F.when(month > 0, month.cast("int")))


def latest_landings(files: DataFrame) -> DataFrame:
    """Only the latest landing of every path (ties go to the larger file id).

    The choice is made on the narrow (path, landed_at, file_id) columns; the
    blobs are then kept by a semi-join on the chosen ids.
    """
    chosen = files.groupBy("path").agg(
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    return files.join(chosen.select("file_id"), "file_id", "left_semi")


def parse_incident_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Decoded rows and per-file status of the latest landing of every path.

    ``kind`` is ``row`` for a data row and ``file`` for one status row per
    file (``ok``, ``empty``, ``header_only`` or ``unreadable``).
    """
    ship_package(spark)
    latest = latest_landings(files)
    year, month = data_month(F.col("path"))
    meta = latest.select("file_id", "path", year.alias("year"), month.alias("month"))
    parsed = latest.select("file_id", "content").mapInArrow(_parse_batches, _PARSED_DDL)
    return parsed.join(meta, "file_id")


def canonical_rows(parsed: DataFrame, ingested_at: str) -> DataFrame:
    """Canonical incident columns from parsed rows of files with a data month."""
    rows = parsed.filter((F.col("kind") == "row") & F.col("year").isNotNull()
                         & F.col("month").isNotNull())
    cols = [to_number(F.col(f)).alias(f) if f in R.INCIDENT_DOUBLE_FIELDS else F.col(f)
            for f in R.INCIDENT_FIELDS]
    return rows.select(*cols, F.col("path").alias("_source"),
                       F.lit(ingested_at).alias("_ingested_at"), "year", "month")


def file_report(parsed: DataFrame) -> DataFrame:
    """One row per decoded file: status, data month and rows yielded."""
    return parsed.filter(F.col("kind") == "file").select(
        "file_id", "path", "year", "month",
        F.when(F.col("year").isNull() & (F.col("status") == FILE_OK), F.lit("no_month"))
        .otherwise(F.col("status")).alias("status"), "data_rows")


def raw_headers(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(file_id, raw_header) for the first line of every non-empty file."""
    ship_package(spark)
    nonempty = files.filter(F.length("content") > 0).select("file_id", "content")
    return nonempty.mapInArrow(_header_batches, _HEADERS_DDL)


def alias_map() -> Column:
    """The header alias table as a map literal (normalized name -> field)."""
    return F.create_map(*[x for alias, field in ALIAS_TO_FIELD.items()
                          for x in (F.lit(alias), F.lit(field))])
