"""Geometry as Spark SQL expressions.

A geometry is ``array<array<array<struct<x:double,y:double>>>>``: polygons,
then rings (the first is the outer ring, the rest are holes), then
vertices.  Everything here is built from Spark's higher-order functions and
math built-ins, so projection, area and centroid run inside the JVM.

Expressions are generated as SQL text and turned into one Column by a single
``F.expr`` call: building them node by node through the Python API costs a
gateway round trip per node, which for a projection series is thousands of
calls.  Functions take SQL text (a column name or an expression) and return
SQL text; ``col`` wraps the final text as a Column.

Projections use the Krueger series for the Transverse Mercator (order n^6,
as given by Karney, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 85, 2011), accurate to well under a millimetre
within a few thousand kilometres of the central meridian.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
import itertools
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT = 1200.0 / 3937.0  # metres per US survey foot


@dataclass(frozen=True)
class Ellipsoid:
    name: str
    a: float
    inv_f: float

    @property
    def f(self) -> float:
        return 1.0 / self.inv_f

    @property
    def e2(self) -> float:
        return self.f * (2.0 - self.f)

    @property
    def b(self) -> float:
        return self.a * (1.0 - self.f)


GRS80 = Ellipsoid("GRS80", 6378137.0, 298.257222101)
WGS84 = Ellipsoid("WGS84", 6378137.0, 298.257223563)
# Clarke 1866 is defined by a = 6378206.4 m and b = 6356583.8 m.
CLARKE1866 = Ellipsoid("Clarke 1866", 6378206.4, 6378206.4 / (6378206.4 - 6356583.8))


_names = itertools.count()


def _var(prefix: str = "v") -> str:
    return f"{prefix}_{next(_names)}"


def num(value: float) -> str:
    """A double literal."""
    return f"({float(value)!r}D)"


def col(sql: str) -> Column:
    """The SQL text as a Column."""
    return F.expr(sql)


def let(value: str, body) -> str:
    """Evaluate ``value`` once and pass its name to ``body`` (a one-element
    transform).  Spark expressions have no local variables; without this
    every reuse of an intermediate copies its whole expression tree."""
    v = _var()
    return f"element_at(transform(array({value}), {v} -> {body(v)}), 1)"


def point(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


@dataclass(frozen=True)
class TransverseMercator:
    """A Transverse Mercator projection; ``unit`` is metres per map unit."""

    name: str
    ellipsoid: Ellipsoid
    lat0: float
    lon0: float
    k0: float
    false_easting_m: float
    false_northing_m: float
    unit: float = 1.0

    @cached_property
    def _n(self) -> float:
        f = self.ellipsoid.f
        return f / (2.0 - f)

    @cached_property
    def _rect_radius(self) -> float:
        n = self._n
        return self.ellipsoid.a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0 + n**6 / 256.0)

    @cached_property
    def _alpha(self) -> list[float]:
        n = self._n
        return [
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288
            + 7891 * n**6 / 37800,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630
            - 1983433 * n**6 / 1935360,
            61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
            49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
            34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
            212378941 * n**6 / 319334400,
        ]

    @cached_property
    def _beta(self) -> list[float]:
        n = self._n
        return [
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360 - 81 * n**5 / 512
            + 96199 * n**6 / 604800,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440 + 46 * n**5 / 105
            - 1118711 * n**6 / 3870720,
            17 * n**3 / 480 - 37 * n**4 / 840 - 209 * n**5 / 4480 + 5569 * n**6 / 90720,
            4397 * n**4 / 161280 - 11 * n**5 / 504 - 830251 * n**6 / 7257600,
            4583 * n**5 / 161280 - 108847 * n**6 / 3991680,
            20648693 * n**6 / 638668800,
        ]

    @cached_property
    def _delta(self) -> list[float]:
        # Conformal latitude -> geodetic latitude.
        n = self._n
        return [
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45 + 26 * n**5 / 45
            - 2854 * n**6 / 675,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45 + 2704 * n**5 / 315
            + 2323 * n**6 / 945,
            56 * n**3 / 15 - 136 * n**4 / 35 - 1262 * n**5 / 105 + 73814 * n**6 / 2835,
            4279 * n**4 / 630 - 332 * n**5 / 35 - 399572 * n**6 / 14175,
            4174 * n**5 / 315 - 144838 * n**6 / 6237,
            601676 * n**6 / 22275,
        ]

    @cached_property
    def _origin_arc(self) -> float:
        """Rectifying-radius-scaled meridian arc to the latitude of origin."""
        e = math.sqrt(self.ellipsoid.e2)
        s = math.sin(math.radians(self.lat0))
        t = math.sinh(math.atanh(s) - e * math.atanh(e * s))
        xi = math.atan(t)
        xi += sum(a * math.sin(2 * (j + 1) * xi) for j, a in enumerate(self._alpha))
        return self._rect_radius * xi

    def forward_point(self, lon: str, lat: str) -> str:
        """SQL for degrees (longitude, latitude) to a projected struct(x, y)."""
        e = num(math.sqrt(self.ellipsoid.e2))
        k0a = num(self.k0 * self._rect_radius)

        def conformal(v: str) -> str:
            sp = f"sin(radians({v}.lat))"
            t = f"sinh(atanh({sp}) - {e} * atanh({e} * {sp}))"
            return f"named_struct('t', {t}, 'lam', radians({v}.lon - {num(self.lon0)}))"

        def gauss(v: str) -> str:
            return (f"named_struct('xi', atan2({v}.t, cos({v}.lam)), "
                    f"'eta', atanh(sin({v}.lam) / sqrt(1D + {v}.t * {v}.t)))")

        def kruger(v: str) -> str:
            xi = " + ".join([f"{v}.xi"] + [
                f"{num(a)} * sin({2 * j}D * {v}.xi) * cosh({2 * j}D * {v}.eta)"
                for j, a in enumerate(self._alpha, start=1)])
            eta = " + ".join([f"{v}.eta"] + [
                f"{num(a)} * cos({2 * j}D * {v}.xi) * sinh({2 * j}D * {v}.eta)"
                for j, a in enumerate(self._alpha, start=1)])
            x = f"({num(self.false_easting_m)} + {k0a} * ({eta})) / {num(self.unit)}"
            y = (f"({num(self.false_northing_m - self.k0 * self._origin_arc)} + {k0a} * ({xi}))"
                 f" / {num(self.unit)}")
            return point(x, y)

        start = f"named_struct('lon', CAST({lon} AS DOUBLE), 'lat', CAST({lat} AS DOUBLE))"
        return let(let(let(start, conformal), gauss), kruger)

    def inverse_point(self, x: str, y: str) -> str:
        """SQL for projected (x, y) to a struct(x = longitude, y = latitude)."""
        k0a = num(self.k0 * self._rect_radius)
        arc0 = num(self.false_northing_m - self.k0 * self._origin_arc)
        unit = num(self.unit)

        def gauss(v: str) -> str:
            return (f"named_struct('xi', ({v}.north * {unit} - {arc0}) / {k0a}, "
                    f"'eta', ({v}.east * {unit} - {num(self.false_easting_m)}) / {k0a})")

        def unkruger(v: str) -> str:
            xi = " - ".join([f"{v}.xi"] + [
                f"{num(b)} * sin({2 * j}D * {v}.xi) * cosh({2 * j}D * {v}.eta)"
                for j, b in enumerate(self._beta, start=1)])
            eta = " - ".join([f"{v}.eta"] + [
                f"{num(b)} * cos({2 * j}D * {v}.xi) * sinh({2 * j}D * {v}.eta)"
                for j, b in enumerate(self._beta, start=1)])
            return f"named_struct('xi', {xi}, 'eta', {eta})"

        def conformal(v: str) -> str:
            return (f"named_struct('chi', asin(sin({v}.xi) / cosh({v}.eta)), "
                    f"'lam', atan2(sinh({v}.eta), cos({v}.xi)))")

        def geodetic(v: str) -> str:
            phi = " + ".join([f"{v}.chi"] + [f"{num(d)} * sin({2 * j}D * {v}.chi)"
                                             for j, d in enumerate(self._delta, start=1)])
            return point(f"degrees({v}.lam) + {num(self.lon0)}", f"degrees({phi})")

        start = f"named_struct('east', CAST({x} AS DOUBLE), 'north', CAST({y} AS DOUBLE))"
        return let(let(let(let(start, gauss), unkruger), conformal), geodetic)


# NAD83 / Missouri East (US feet): GRS80, origin 35 deg 50' N, 90 deg 30' W.
MISSOURI_EAST_NAD83_FT = TransverseMercator(
    "NAD83 / Missouri East (ftUS)", GRS80, 35.0 + 50.0 / 60.0, -90.5, 1.0 - 1.0 / 15000.0,
    250000.0, 0.0, US_SURVEY_FOOT)
# NAD27 / Missouri East (US feet): Clarke 1866, false easting 500,000 ftUS.
MISSOURI_EAST_NAD27_FT = TransverseMercator(
    "NAD27 / Missouri East", CLARKE1866, 35.0 + 50.0 / 60.0, -90.5, 1.0 - 1.0 / 15000.0,
    500000.0 * US_SURVEY_FOOT, 0.0, US_SURVEY_FOOT)
# NAD83 / UTM zone 15N (EPSG:26915).
UTM15N_NAD83 = TransverseMercator(
    "NAD83 / UTM zone 15N", GRS80, 0.0, -93.0, 0.9996, 500000.0, 0.0, 1.0)

# Coordinate systems by the codes found in layer ``crs`` columns.
# NAD27 layers also need a datum shift, so they are converted explicitly
# (see ``shift_datum``) rather than through this table.
PROJECTIONS = {
    "ESRI:102696": MISSOURI_EAST_NAD83_FT,
    "EPSG:102696": MISSOURI_EAST_NAD83_FT,
    "EPSG:26915": UTM15N_NAD83,
}
GEOGRAPHIC = {"EPSG:4269", "EPSG:4326", "OGC:CRS84"}

# NAD27 (CONUS mean) to WGS84 geocentric shift in metres, about 5 m accurate.
NAD27_TO_WGS84_SHIFT = (-8.0, 160.0, 176.0)


def shift_datum(lon: str, lat: str, source: Ellipsoid, target: Ellipsoid,
                shift: tuple[float, float, float]) -> str:
    """SQL for a three-parameter datum shift through geocentric coordinates
    (h = 0), inverted with Bowring's formula; gives struct(x = lon, y = lat)."""
    a, b, e2 = target.a, target.b, target.e2
    ep2 = (a * a - b * b) / (b * b)

    def geocentric(v: str) -> str:
        phi, lam = f"radians({v}.y)", f"radians({v}.x)"
        n_rad = f"{num(source.a)} / sqrt(1D - {num(source.e2)} * sin({phi}) * sin({phi}))"
        return (f"named_struct('gx', {n_rad} * cos({phi}) * cos({lam}) + {num(shift[0])}, "
                f"'gy', {n_rad} * cos({phi}) * sin({lam}) + {num(shift[1])}, "
                f"'gz', {n_rad} * {num(1.0 - source.e2)} * sin({phi}) + {num(shift[2])})")

    def with_theta(v: str) -> str:
        p = f"sqrt({v}.gx * {v}.gx + {v}.gy * {v}.gy)"
        return (f"named_struct('gx', {v}.gx, 'gy', {v}.gy, 'gz', {v}.gz, 'p', {p}, "
                f"'theta', atan2({v}.gz * {num(a)}, {p} * {num(b)}))")

    def geodetic(v: str) -> str:
        st, ct = f"sin({v}.theta)", f"cos({v}.theta)"
        phi = (f"atan2({v}.gz + {num(ep2 * b)} * {st} * {st} * {st}, "
               f"{v}.p - {num(e2 * a)} * {ct} * {ct} * {ct})")
        return point(f"degrees(atan2({v}.gy, {v}.gx))", f"degrees({phi})")

    start = point(f"CAST({lon} AS DOUBLE)", f"CAST({lat} AS DOUBLE)")
    return let(let(let(start, geocentric), with_theta), geodetic)


def map_vertices(geom: str, fn) -> str:
    """Apply ``fn(vertex_sql) -> struct<x,y> sql`` to every vertex."""
    p, r, q = _var("poly"), _var("ring"), _var("pt")
    return f"transform({geom}, {p} -> transform({p}, {r} -> transform({r}, {q} -> {fn(q)})))"


def project_geometry(geom: str, source: str, target: str) -> str:
    """SQL converting every vertex between two coordinate systems.

    ``source`` and ``target`` are CRS codes; geographic NAD83 is taken as
    WGS84.  An unknown code raises, rather than silently passing vertices
    through.
    """
    if source == target or (source in GEOGRAPHIC and target in GEOGRAPHIC):
        return geom
    for code in (source, target):
        if code not in GEOGRAPHIC and code not in PROJECTIONS:
            raise ValueError(f"unsupported coordinate system {code}")

    def convert(q: str) -> str:
        ll = q if source in GEOGRAPHIC else PROJECTIONS[source].inverse_point(f"{q}.x", f"{q}.y")
        if target in GEOGRAPHIC:
            return ll
        return let(ll, lambda v: PROJECTIONS[target].forward_point(f"{v}.x", f"{v}.y"))

    return map_vertices(geom, convert)


def _next_vertices(ring: str) -> str:
    """The ring rotated by one vertex, pairing each vertex with its successor."""
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def _ring_moments(ring: str, ox: str, oy: str) -> str:
    """Signed area and first moments of one ring about the origin (ox, oy)."""
    p, q, acc, t = _var("p"), _var("q"), _var("acc"), _var("t")
    cross = f"({p}.x - {ox}) * ({q}.y - {oy}) - ({q}.x - {ox}) * ({p}.y - {oy})"
    terms = (f"zip_with({ring}, {_next_vertices(ring)}, ({p}, {q}) -> named_struct("
             f"'c', {cross}, 'sx', {p}.x + {q}.x - 2D * {ox}, 'sy', {p}.y + {q}.y - 2D * {oy}))")
    zero = "named_struct('a', 0D, 'mx', 0D, 'my', 0D)"
    merge = (f"named_struct('a', {acc}.a + {t}.c / 2D, 'mx', {acc}.mx + {t}.sx * {t}.c / 6D, "
             f"'my', {acc}.my + {t}.sy * {t}.c / 6D)")
    return f"aggregate({terms}, {zero}, ({acc}, {t}) -> {merge})"


def ring_signed_area(ring: str) -> str:
    """Shoelace area of one ring, positive when counter-clockwise."""
    first = f"try_element_at({ring}, 1)"
    return f"{_ring_moments(ring, f'{first}.x', f'{first}.y')}.a"


def _sum(arr: str) -> str:
    a, b = _var("a"), _var("b")
    return f"aggregate({arr}, 0D, ({a}, {b}) -> {a} + {b})"


def polygon_area(geom: str) -> str:
    """Planar area: outer rings add, holes subtract, whatever the winding."""
    p, r, i = _var("poly"), _var("ring"), _var("i")
    per_poly = (f"transform({geom}, {p} -> "
                + _sum(f"transform({p}, ({r}, {i}) -> abs({ring_signed_area(r)}) "
                       f"* IF({i} = 0, 1D, -1D))") + ")")
    return _sum(per_poly)


def polygon_centroid(geom: str) -> str:
    """Area-weighted centroid struct(x, y) with holes subtracted."""
    def body(g: str) -> str:
        first = f"try_element_at(try_element_at(try_element_at({g}, 1), 1), 1)"
        ox, oy = f"{first}.x", f"{first}.y"
        p, r, i, acc, m = _var("poly"), _var("ring"), _var("i"), _var("acc"), _var("m")
        rings = (f"flatten(transform({g}, {p} -> transform({p}, ({r}, {i}) -> named_struct("
                 f"'m', {_ring_moments(r, ox, oy)}, 'role', IF({i} = 0, 1D, -1D)))))")
        f = f"{m}.role * signum({m}.m.a)"
        merge = (f"named_struct('a', {acc}.a + {f} * {m}.m.a, 'mx', {acc}.mx + {f} * {m}.m.mx, "
                 f"'my', {acc}.my + {f} * {m}.m.my)")
        tot = f"aggregate({rings}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), ({acc}, {m}) -> {merge})"
        return let(tot, lambda s: f"IF({s}.a != 0D, "
                   + point(f"{ox} + {s}.mx / {s}.a", f"{oy} + {s}.my / {s}.a") + ", NULL)")
    return let(geom, body)


def orient(geom: str) -> str:
    """Outer rings counter-clockwise and holes clockwise."""
    p, r, i = _var("poly"), _var("ring"), _var("i")
    return (f"transform({geom}, {p} -> transform({p}, ({r}, {i}) -> "
            f"IF(({ring_signed_area(r)} >= 0D) = ({i} = 0), {r}, reverse({r}))))")


def bounding_box(geom: str) -> str:
    """struct(minx, miny, maxx, maxy) over every vertex."""
    def body(vs: str) -> str:
        a, b = _var("p"), _var("p")
        xs, ys = f"transform({vs}, {a} -> {a}.x)", f"transform({vs}, {b} -> {b}.y)"
        return (f"named_struct('minx', array_min({xs}), 'miny', array_min({ys}), "
                f"'maxx', array_max({xs}), 'maxy', array_max({ys}))")
    return let(f"flatten(flatten({geom}))", body)


def edges(geom: str) -> str:
    """All ring edges as an array of struct(x1, y1, x2, y2)."""
    po, r, p, q = _var("poly"), _var("ring"), _var("p"), _var("q")
    pairs = (f"zip_with({r}, {_next_vertices(r)}, ({p}, {q}) -> named_struct("
             f"'x1', {p}.x, 'y1', {p}.y, 'x2', {q}.x, 'y2', {q}.y))")
    return f"flatten(flatten(transform({geom}, {po} -> transform({po}, {r} -> {pairs}))))"


def geojson_geometry(geom: str) -> str:
    """A GeoJSON MultiPolygon struct (null for a null geometry)."""
    po, r, q = _var("poly"), _var("ring"), _var("pt")
    coords = (f"transform({geom}, {po} -> transform({po}, {r} -> "
              f"transform({r}, {q} -> array({q}.x, {q}.y))))")
    return (f"IF({geom} IS NULL, NULL, named_struct('type', 'MultiPolygon', "
            f"'coordinates', {coords}))")
