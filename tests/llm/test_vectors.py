"""Hard negatives and vector codes against plain versions, on vectors the tests invent."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector string"


def invented(n, width, seed, spread=0.2):
    """Vectors around a few centres, with ties and equal rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    rows = [(i, (centres[rng.integers(5)] + spread * rng.normal(size=width)).round(1).tolist(), int(rng.integers(3))) for i in range(n)]
    return rows + [(n + i, *rows[i][1:]) for i in range(10)]


ODD = [(9001, None, 1), (9002, [1.0, None] * 4, 1), (9003, [1.0, math.nan] * 4, 1), (9004, [1.0, -math.inf] * 4, 1),
       (9006, [], 1), (None, [0.5] * 8, 1), (9008, [0.5] * 8, None), (9010, [0.0] * 8, 0)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA)


def usable(rows):
    return [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]


def plain_negatives(rows):
    known = [r for r in usable(rows) if r[0] is not None and r[2] is not None]
    out = set()
    for anchor, a, own in (r for r in known if r[0] % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, label) for i, v, label in known)
        same = [(p, -s) for s, p, label in scored if label == own and p != anchor][:5]
        for positive, high in same:
            fits = [(i, -s) for s, i, label in scored if label != own and 80 * high <= -100 * s <= 100 * high][:5]
            out |= {(anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("sizes", [(8192, 8192), (37, 6)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", sizes[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", sizes[1])
    monkeypatch.setattr(hard_negatives, "FIRST_READ", 2)
    rows = invented(300, 8, 3) + ODD
    found = hard_negatives.hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows)
    assert len(found) == len({tuple(r) for r in found}) > 100


def test_the_search_stops_before_the_lists_end():
    vectors = np.random.default_rng(2).normal(size=(5000, 2)).round(3) * 1000
    met = []

    class Watched(np.ndarray):
        def __matmul__(self, other):
            met.append(len(self))
            return np.asarray(self) @ other

    lists = hard_negatives.SortedLists(vectors)
    lists.vectors = vectors.view(Watched)
    anchor = np.array([300.0, -200.0])
    (rows, _), = lists.best(anchor, np.ones(5000, bool), [(-(1 << 62), 1 << 62)], 5)
    assert rows.tolist() == np.argsort(-(vectors @ anchor), kind="stable")[:5].tolist()
    assert sum(met) < 1000


def test_vectors_of_an_empty_table_and_repeated_ids(spark):
    empty = frame(spark, ODD[:5])
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    assert vector_codes.vector_codes(empty).count() == 0
    rows = [(0, [1.0, 1.0], 1), (0, [9.0, 9.0], 2), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 2), (2, [1.0, 0.5], 2)]
    found = hard_negatives.hard_negatives(frame(spark, rows), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 98304, 98304)]


def plain_codes(rows, parts, entries):
    known = sorted(usable(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(known[0][1]) // parts
    cut = lambda v, p: tuple(v[p * width:(p + 1) * width])
    far = lambda a, b: sum((x - y)**2 for x, y in zip(a, b, strict=True))
    books = [[cut(v, p) for _, v, _ in known[:entries]] for p in range(parts)]
    nearest = lambda: [[min((far(cut(v, p), c), j) for j, c in enumerate(books[p])) for p in range(parts)] for _, v, _ in known]
    for _ in range(2):
        chosen = nearest()
        books = [[tuple(sum(x) // len(x) for x in zip(*own, strict=True)) if (own := [cut(r[1], p) for r, c in zip(known, chosen, strict=True) if c[p][1] == j])
                  else books[p][j] for j in range(len(books[p]))] for p in range(parts)]
    final, by_label = nearest(), {}
    for (_, _, label), c in zip(known, final, strict=True):
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in c)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(str((i, "".join(f"{j:02x}" for _, j in c), sum(d for d, _ in c), by_label[label], digest))
                  for (i, _, label), c in zip(known, final, strict=True))


@pytest.mark.parametrize(("parts", "entries"), [(4, 16), (2, 1), (8, 200)])
def test_vector_codes_equal_plain_rounds(spark, parts, entries):
    rows = invented(150, 8, 4, spread=0.6) + ODD
    found = vector_codes.vector_codes(frame(spark, rows), parts=parts, entries=entries).collect()
    assert sorted(str(tuple(r)) for r in found) == plain_codes(rows, parts, entries)


def test_bounds_spare_comparisons_without_changing_codes():
    rng = np.random.default_rng(6)
    points = np.floor(rng.normal(size=(2000, 4)) * 100)
    books = [points[:32]]
    codes, bounds, stamps = np.zeros(2000, np.uint8), np.full(2000, -1.0), np.zeros(2000, np.uint8)
    compared = []
    for _ in range(8):
        nearest, n = vector_codes.assign(points, books, codes, bounds, stamps)
        every = ((points[:, None] - books[-1])**2).sum(2)
        assert (codes == every.argmin(1)).all()
        assert (nearest == every.min(1)).all()
        compared.append(n)
        books.append(np.array([np.floor(points[codes == j].mean(0)) for j in range(32)]))
    assert compared[0] == 2000
    assert compared[-1] < 1500
