"""Clipped intersection geometry of overlapping polygon pairs.

Spark finds the overlapping pairs (see ``overlay``) and spreads them over
tasks; each pair is clipped independently by a small numpy helper that cuts
both polygons into vertical slabs at every vertex and edge crossing.  Inside
a slab no edges cross, so each polygon's cross-section is a set of
intervals between edges, and their intersections are trapezoids.  The
result is a multipolygon of trapezoids covering exactly the shared region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import ship_package

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"
_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_OUT_SCHEMA = pa.schema([("geoid", pa.string()), ("neighborhood_id", pa.int32()),
                         ("g", pa.list_(pa.list_(pa.list_(_VERTEX))))])


def _edge_array(geom) -> np.ndarray:
    rows = []
    for poly in geom if geom is not None else []:
        for ring in poly if poly is not None else []:
            pts = [(float(p["x"]), float(p["y"])) for p in ring]
            if len(pts) < 2:
                continue
            if pts[0] != pts[-1]:
                pts.append(pts[0])
            for (x1, y1), (x2, y2) in zip(pts[:-1], pts[1:]):
                if x1 != x2:
                    rows.append((x1, y1, x2, y2) if x1 < x2 else (x2, y2, x1, y1))
    return np.array(rows, dtype=float).reshape(-1, 4)


def _y_at(e: np.ndarray, x: float) -> np.ndarray:
    return e[:, 1] + (e[:, 3] - e[:, 1]) * (x - e[:, 0]) / (e[:, 2] - e[:, 0])


def _crossings(a: np.ndarray, b: np.ndarray, lo: float, hi: float) -> np.ndarray:
    if len(a) == 0 or len(b) == 0:
        return np.empty(0)
    ax1, ay1, ax2, ay2 = (a[:, i][:, None] for i in range(4))
    bx1, by1, bx2, by2 = (b[:, i][None, :] for i in range(4))
    x0 = np.maximum(ax1, bx1)
    x1 = np.minimum(ax2, bx2)
    sa = (ay2 - ay1) / (ax2 - ax1)
    sb = (by2 - by1) / (bx2 - bx1)
    with np.errstate(divide="ignore", invalid="ignore"):
        d0 = (ay1 + sa * (x0 - ax1)) - (by1 + sb * (x0 - bx1))
        d1 = (ay1 + sa * (x1 - ax1)) - (by1 + sb * (x1 - bx1))
        t = d0 / (d0 - d1)
        xc = x0 + t * (x1 - x0)
    ok = (x0 < x1) & (d0 * d1 < 0)
    xs = xc[ok]
    return xs[(xs > lo) & (xs < hi)]


def _intervals(e: np.ndarray, xm: float) -> list[tuple[int, int]]:
    order = np.argsort(_y_at(e, xm))
    return [(order[i], order[i + 1]) for i in range(0, len(order) - 1, 2)]


def clip_pair(ga, gb) -> list:
    """Intersection of two geometries as a list of trapezoid polygons."""
    a, b = _edge_array(ga), _edge_array(gb)
    if len(a) == 0 or len(b) == 0:
        return []
    lo = max(a[:, 0].min(), b[:, 0].min())
    hi = min(a[:, 2].max(), b[:, 2].max())
    if not lo < hi:
        return []
    xs = np.concatenate([a[:, 0], a[:, 2], b[:, 0], b[:, 2], _crossings(a, b, lo, hi), [lo, hi]])
    xs = np.unique(xs[(xs >= lo) & (xs <= hi)])
    out = []
    for x0, x1 in zip(xs[:-1], xs[1:]):
        xm = 0.5 * (x0 + x1)
        ea = a[(a[:, 0] <= x0) & (a[:, 2] >= x1)]
        eb = b[(b[:, 0] <= x0) & (b[:, 2] >= x1)]
        if len(ea) < 2 or len(eb) < 2:
            continue
        ya_m, yb_m = _y_at(ea, xm), _y_at(eb, xm)
        for ia, ja in _intervals(ea, xm):
            for ib, jb in _intervals(eb, xm):
                low = (ea, ia) if ya_m[ia] >= yb_m[ib] else (eb, ib)
                top = (ea, ja) if ya_m[ja] <= yb_m[jb] else (eb, jb)
                if _y_at(top[0][top[1]:top[1] + 1], xm)[0] <= _y_at(low[0][low[1]:low[1] + 1], xm)[0]:
                    continue
                lo0 = _y_at(low[0][low[1]:low[1] + 1], x0)[0]
                lo1 = _y_at(low[0][low[1]:low[1] + 1], x1)[0]
                hi0 = _y_at(top[0][top[1]:top[1] + 1], x0)[0]
                hi1 = _y_at(top[0][top[1]:top[1] + 1], x1)[0]
                ring = [(x0, lo0), (x1, lo1), (x1, hi1), (x0, hi0), (x0, lo0)]
                out.append([[{"x": float(x), "y": float(y)} for x, y in ring]])
    return out


def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clip every pair of an Arrow batch (nested geometries stay Python lists)."""
    for batch in batches:
        rows = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [{"geoid": r["geoid"], "neighborhood_id": r["neighborhood_id"],
              "g": clip_pair(r["l_g"], r["r_g"])} for r in rows], schema=_OUT_SCHEMA)


def overlay_pieces(spark: SparkSession, tracts: DataFrame, areas: DataFrame,
                   pairs: DataFrame | None = None) -> DataFrame:
    """Clipped tract x neighborhood pieces, in WGS84, one row per overlap.

    ``pairs`` (geoid, neighborhood_id) are the overlapping pairs, usually a
    written overlay table; without it they are computed here.
    """
    from civicspark.plans.geo import UTM, WGS84_CODE, project_by_crs, residential_areas, study_tracts
    from civicspark.functions.geometry import col, project_geometry
    from civicspark.plans.geo import tract_area_overlay
    ship_package(spark)
    if pairs is None:
        pairs = tract_area_overlay(tracts, areas)
    pairs = pairs.select("geoid", "neighborhood_id")
    t = study_tracts(tracts).select("geoid", project_by_crs("geometry", "crs", UTM).alias("l_g"))
    a = residential_areas(areas).select(F.col("area_id").alias("neighborhood_id"),
                                        project_by_crs("boundary", "crs", UTM).alias("r_g"))
    work = pairs.join(t, "geoid").join(a, "neighborhood_id").select(
        "geoid", "neighborhood_id", "l_g", "r_g")
    clipped = work.mapInArrow(clip_batches,
                               f"geoid string, neighborhood_id int, g {GEOMETRY_TYPE}")
    return clipped.select("geoid", "neighborhood_id",
                          col(project_geometry("g", UTM, WGS84_CODE)).alias("geometry"))
