import math

from hypothesis import given, settings
from hypothesis import strategies as st

from civicspark.functions import geometry as G
from civicspark.operators.clip import clip_pair
from civicspark.operators.overlay import overlap_areas

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts + (pts[0],)]


def test_forward_matches_snyder_worked_example(spark):
    # Snyder (1987), Transverse Mercator on Clarke 1866: 40.5 N, 73.5 W about 75 W.
    tm = G.TransverseMercator("example", G.CLARKE1866, 0.0, -75.0, 0.9996, 0.0, 0.0)
    r = spark.range(1).select(G.col(tm.forward_point("-73.5D", "40.5D")).alias("p")).first().p
    assert abs(r.x - 127106.5) < 0.1 and abs(r.y - 4484124.4) < 0.1


def test_round_trips(spark):
    pts = spark.createDataFrame([(-90.3, 38.6), (-89.9, 39.1), (-91.2, 38.2), (-93.0, 45.0)],
                                "lon double, lat double")
    for proj in (G.MISSOURI_EAST_NAD83_FT, G.MISSOURI_EAST_NAD27_FT, G.UTM15N_NAD83):
        p = G.col(proj.forward_point("lon", "lat"))
        back = pts.select("lon", "lat", p.alias("p")) \
            .select("lon", "lat", G.col(proj.inverse_point("p.x", "p.y")).alias("b"))
        for r in back.collect():
            assert abs(r.b.x - r.lon) < 1e-9 and abs(r.b.y - r.lat) < 1e-9


def test_state_plane_origin_and_datum_shift(spark):
    # The projection origin maps to the false easting on the central meridian.
    o = G.col(G.MISSOURI_EAST_NAD83_FT.forward_point("-90.5D", G.num(35.0 + 50.0 / 60.0)))
    r = spark.range(1).select(o.alias("o")).first().o
    assert abs(r.x * G.US_SURVEY_FOOT - 250000.0) < 1e-6 and abs(r.y) < 1e-6
    s = G.col(G.shift_datum("-90.2D", "38.6D", G.CLARKE1866, G.WGS84, G.NAD27_TO_WGS84_SHIFT))
    w = spark.range(1).select(s.alias("w")).first().w
    # NAD27 to WGS84 moves points near St. Louis by a few metres, mostly north.
    dn = (w.y - 38.6) * 111000.0
    de = (w.x + 90.2) * 111000.0 * math.cos(math.radians(38.6))
    assert 1.0 < math.hypot(dn, de) < 30.0


def test_area_centroid_with_hole_and_winding(spark):
    cw_outer = [{"x": x, "y": y} for x, y in [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0),
                                             (0.0, 0.0)]]
    hole = ring((1, 1), (2, 1), (2, 2), (1, 2))
    df = spark.createDataFrame([([[cw_outer, hole]],), ([[ring((0, 0), (2, 0), (2, 2), (0, 2))],
                                                        [ring((10, 0), (12, 0), (12, 2), (10, 2))]],)],
                               f"g {GEOM}")
    rows = df.select(G.col(G.polygon_area("g")).alias("a"),
                     G.col(G.polygon_centroid("g")).alias("c")).collect()
    assert rows[0].a == 15.0
    assert abs(rows[0].c.x - (16 * 2 - 1.5) / 15) < 1e-12
    assert rows[1].a == 8.0
    assert abs(rows[1].c.x - 6.0) < 1e-12 and abs(rows[1].c.y - 1.0) < 1e-12


def overlaps(spark, left, right, cell=1.5):
    schema = f"id int, g {GEOM}"
    lf = spark.createDataFrame(left, schema)
    rf = spark.createDataFrame(right, schema)
    return {(r.l_id, r.r_id): r.intersect_area for r in
            overlap_areas(lf, rf, ["id"], ["id"], "g", "g", cell, 1e-12).collect()}


def test_overlap_closed_forms(spark):
    l_shape = [[ring((0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4))]]
    holed = [[ring((0, 0), (0, 4), (4, 4), (4, 0)), ring((1, 1), (3, 1), (3, 3), (1, 3))]]
    unit = [[ring((0, 0), (1, 0), (1, 1), (0, 1))]]
    got = overlaps(spark, [(1, l_shape), (2, holed), (3, unit)],
                   [(10, [[ring((1, 1), (3, 1), (3, 3), (1, 3))]]),
                    (20, [[ring((0, 0), (4, 0), (0, 4))]]),
                    (30, [[ring((1, 0), (2, 0), (2, 1), (1, 1))]])])
    assert abs(got[(1, 10)] - 3.0) < 1e-12
    assert abs(got[(2, 20)] - 6.0) < 1e-12
    assert (3, 30) not in got  # shares only an edge
    assert (2, 10) not in got  # the square is the hole


def test_overlay_plan_has_no_cartesian_product(spark):
    schema = f"id int, g {GEOM}"
    lf = spark.createDataFrame([(1, [[ring((0, 0), (1, 0), (1, 1))]])], schema)
    df = overlap_areas(lf, lf, ["id"], ["id"], "g", "g", 1.0)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


coords = st.integers(min_value=-20, max_value=20)


@settings(max_examples=15, deadline=None)
@given(st.tuples(coords, coords, st.integers(1, 15), st.integers(1, 15)),
       st.tuples(coords, coords, st.integers(1, 15), st.integers(1, 15)),
       st.sampled_from([0.7, 3.0, 50.0]))
def test_overlap_symmetric_bounded_and_cell_independent(spark, a, b, cell):
    def rect(x, y, w, h):
        return [[ring((x, y), (x + w, y), (x + w, y + h), (x, y + h))]]
    ga, gb = rect(*a), rect(*b)
    ab = overlaps(spark, [(1, ga)], [(2, gb)], cell).get((1, 2), 0.0)
    ba = overlaps(spark, [(2, gb)], [(1, ga)], cell).get((2, 1), 0.0)
    ix = max(0, min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0]))
    iy = max(0, min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1]))
    assert abs(ab - ix * iy) < 1e-9 and abs(ba - ab) < 1e-9
    assert ab <= min(a[2] * a[3], b[2] * b[3]) + 1e-9


def test_tiling_weights_sum_to_one(spark):
    big = [(1, [[ring((0, 0), (6, 0), (6, 6), (0, 6))]])]
    tiles = [(10 + i * 3 + j, [[ring((2 * i, 2 * j), (2 * i + 2, 2 * j), (2 * i + 2, 2 * j + 2),
                                     (2 * i, 2 * j + 2))]]) for i in range(3) for j in range(3)]
    got = overlaps(spark, big, tiles)
    assert len(got) == 9 and abs(sum(got.values()) / 36.0 - 1.0) < 1e-12


def test_clip_area_matches_overlap():
    l_shape = [[ring((0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4))]]
    tri = [[ring((0, 0), (4, 0), (0, 4))]]
    pieces = clip_pair(l_shape, tri)

    def area(poly):
        pts = [(p["x"], p["y"]) for p in poly[0]]
        return 0.5 * abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(pts, pts[1:])))
    assert abs(sum(area(p) for p in pieces) - 8.0) < 1e-12
    assert clip_pair(l_shape, [[ring((5, 5), (6, 5), (6, 6))]]) == []
