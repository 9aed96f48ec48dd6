"""Polygon overlay: which polygons of two layers overlap, and by how much.

Candidate pairs come from a grid-cell equi-join on bounding boxes (no
Cartesian product); each pair is kept only in the cell that holds the
lower-left corner of the two boxes' overlap, so no de-duplication shuffle is
needed.  The overlap area is exact: with both polygons oriented (outer
rings counter-clockwise, holes clockwise), the indicator of a polygon along
a vertical line is a signed sum of steps at its edges, which gives

    area(A and B) = -1/2 * sum over edge pairs (a, b) of
                    s_a * s_b * integral of |y_a(x) - y_b(x)| dx

over the shared x-range of the two edges, where ``s`` is the direction of
an edge along x.  Each term is closed-form, so the whole computation is a
join and a grouped sum.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.functions.geometry import bounding_box, col, edges, orient


def _cells(prefix: str, cell: float):
    bx = F.col(f"{prefix}box")
    xs = F.sequence(F.floor(bx["minx"] / cell), F.floor(bx["maxx"] / cell))
    ys = F.sequence(F.floor(bx["miny"] / cell), F.floor(bx["maxy"] / cell))
    return F.explode(F.flatten(F.transform(xs, lambda cx: F.transform(
        ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))))))


def _prepare(df: DataFrame, keys: list[str], geom: str, prefix: str) -> DataFrame:
    return df.select(*[F.col(k).alias(prefix + k) for k in keys],
                     col(orient(geom)).alias(prefix + "g")) \
        .filter(F.col(prefix + "g").isNotNull() & (F.size(prefix + "g") > 0)) \
        .withColumn(prefix + "box", col(bounding_box(prefix + "g")))


def candidate_pairs(left: DataFrame, right: DataFrame, lkeys: list[str], rkeys: list[str],
                    cell: float) -> DataFrame:
    """Pairs of prepared polygons whose bounding boxes overlap."""
    lc = left.select(*lkeys, "l_box", _cells("l_", cell).alias("c"))
    rc = right.select(*rkeys, "r_box", _cells("r_", cell).alias("c"))
    lb, rb = F.col("l_box"), F.col("r_box")
    lo_x = F.greatest(lb["minx"], rb["minx"])
    lo_y = F.greatest(lb["miny"], rb["miny"])
    joined = lc.join(rc, ["c"])
    return joined.filter(
        (lo_x < F.least(lb["maxx"], rb["maxx"])) & (lo_y < F.least(lb["maxy"], rb["maxy"]))
        & (F.col("c")["cx"] == F.floor(lo_x / cell)) & (F.col("c")["cy"] == F.floor(lo_y / cell))
    ).select(*lkeys, *rkeys)


def _edge_rows(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    e = F.col("e")
    left_to_right = e["x1"] < e["x2"]
    return (df.select(*keys, F.explode(col(edges(prefix + "g"))).alias("e"))
            .filter(e["x1"] != e["x2"])
            .select(*keys,
                    F.when(left_to_right, 1.0).otherwise(-1.0).alias(prefix + "s"),
                    F.least(e["x1"], e["x2"]).alias(prefix + "xlo"),
                    F.greatest(e["x1"], e["x2"]).alias(prefix + "xhi"),
                    F.when(left_to_right, e["y1"]).otherwise(e["y2"]).alias(prefix + "ylo"),
                    F.when(left_to_right, e["y2"]).otherwise(e["y1"]).alias(prefix + "yhi")))


def _slabbed(edge_rows: DataFrame, prefix: str, slab: float) -> DataFrame:
    """Each edge once per x-slab its x-range touches."""
    lo, hi = F.floor(F.col(prefix + "xlo") / slab), F.floor(F.col(prefix + "xhi") / slab)
    return edge_rows.withColumn("slab", F.explode(F.sequence(lo, hi)))


def _y_at(prefix: str, x):
    xlo, xhi = F.col(prefix + "xlo"), F.col(prefix + "xhi")
    ylo, yhi = F.col(prefix + "ylo"), F.col(prefix + "yhi")
    return ylo + (yhi - ylo) * ((x - xlo) / (xhi - xlo))


# Share of the summed terms below which an overlap is rounding residue.
ROUNDING = 1e-9


def overlap_areas(left: DataFrame, right: DataFrame, left_keys: list[str],
                  right_keys: list[str], left_geom: str, right_geom: str,
                  cell: float, min_area: float = 0.0, slab: float | None = None) -> DataFrame:
    """Exact intersection area of every overlapping pair of two layers.

    Geometries must be in one planar coordinate system.  Returns the key
    columns of both sides (renamed ``l_<key>`` / ``r_<key>``) and
    ``intersect_area``; pairs whose overlap is not above ``min_area`` (those
    that only touch, for example) give no row.  ``slab`` is the width of the
    x-slabs edges are joined on (default a quarter cell), which keeps the
    work per pair near the number of edges that actually share x-ranges
    rather than the product of both edge counts.
    """
    lk = ["l_" + k for k in left_keys]
    rk = ["r_" + k for k in right_keys]
    # Each side feeds both the cell join and the edge join; persisting the
    # oriented polygons evaluates the geometry expressions once per side.
    lp = _prepare(left, left_keys, left_geom, "l_").persist(StorageLevel.MEMORY_AND_DISK)
    rp = _prepare(right, right_keys, right_geom, "r_").persist(StorageLevel.MEMORY_AND_DISK)
    pairs = candidate_pairs(lp, rp, lk, rk, cell)
    slab = slab or cell / 4.0
    le = _slabbed(_edge_rows(lp, lk, "l_"), "l_", slab)
    re = _slabbed(_edge_rows(rp, rk, "r_"), "r_", slab)
    lo = F.greatest(F.col("l_xlo"), F.col("r_xlo"))
    hi = F.least(F.col("l_xhi"), F.col("r_xhi"))
    # Edges meet only within a shared x-slab; a pair of edges is kept in the
    # slab holding the left end of their shared x-range, once.
    terms = pairs.join(le, lk).join(re, [*rk, "slab"]) \
        .filter((lo < hi) & (F.col("slab") == F.floor(lo / slab)))
    u = _y_at("l_", lo) - _y_at("r_", lo)
    v = _y_at("l_", hi) - _y_at("r_", hi)
    w = hi - lo
    integral = F.when(u * v >= 0, w * F.abs(u + v) / 2.0) \
        .otherwise(w * (u * u + v * v) / (2.0 * (F.abs(u) + F.abs(v))))
    contrib = F.col("l_s") * F.col("r_s") * integral
    areas = terms.groupBy(*lk, *rk).agg((F.sum(contrib) * -0.5).alias("intersect_area"),
                                        F.sum(F.abs(contrib)).alias("summed"))
    # Terms of polygons apart cancel up to rounding; what is left is no overlap.
    overlapping = F.col("intersect_area") > F.greatest(F.lit(min_area), F.col("summed") * ROUNDING)
    return areas.filter(overlapping).drop("summed")
