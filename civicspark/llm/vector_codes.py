"""Vector codes from one codebook per part, with exact assignment by norm-of-sum bounds.

Each round assigns every part of a vector to its nearest codebook entry and then
moves the entries.  A part that was compared with all entries keeps a lower bound on
its distance to the others, stamped with the round.  As all rounds' codebooks are
kept, a later round knows how far each entry lies from where it stood at the stamp:
the norm of its summed steps, which is never above the sum of their norms.  Only parts
whose own entry is not nearer than the bound less that distance are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.tables import settled, sized
from civicspark.session import ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Share by which a bound must win, far above the rounding of square roots.
_MARGIN = 1e-9
_STATE = "codes binary, bounds array<double>, stamps binary, error bigint"


def part_edges(width: int, parts: int) -> np.ndarray:
    """Where each of the parts begins, and the end; they differ by one component at most."""
    return np.arange(parts + 1) * width // parts


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact for whole numbers below 2**53."""
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)


def assign(points: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray,
           stamps: np.ndarray) -> tuple[np.ndarray, int]:
    """Move each point to its nearest entry of the last codebook, ties to the first.

    ``codes``, ``bounds`` and ``stamps`` are renewed in place; a bound below 0 marks a
    point without one.  Returns squared distances and how many points were compared
    with all entries.
    """
    now = history[-1]
    nearest = ((points - now[codes])**2).sum(1)
    if len(now) == 1:
        return nearest, 0
    moved = np.array([np.sqrt(((now - then)**2).sum(1)) for then in history])
    order = np.argsort(moved, axis=1)
    most, second = (np.take_along_axis(moved, order[:, -i:][:, :1], axis=1)[:, 0] for i in (1, 2))
    farthest = np.where(order[stamps, -1] == codes, second[stamps], most[stamps])
    open_ = np.flatnonzero((bounds < 0) | (np.sqrt(nearest) >= (bounds - farthest) * (1 - _MARGIN) - _MARGIN))
    if len(open_):
        found = _distances(points[open_], now)
        codes[open_] = found.argmin(1)
        nearest[open_] = found.min(1)
        found[np.arange(len(open_)), codes[open_]] = np.inf
        bounds[open_], stamps[open_] = np.sqrt(found.min(1)), len(history) - 1
    return nearest, len(open_)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)


def _assigned(batches: Iterator[pa.RecordBatch], history: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Codes, bounds, stamps and total error of each row under the last round's codebooks."""
    parts = len(history[-1])
    for batch in batches:
        n, vectors = batch.num_rows, _vectors(batch)
        if not n:
            continue
        edges = part_edges(vectors.shape[1], parts)
        if len(history) == 1:
            codes, bounds, stamps = np.zeros((n, parts), np.uint8), np.full((n, parts), -1.0), np.zeros((n, parts), np.uint8)
        else:
            codes, stamps = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(n, parts).copy()
                             for c in ("codes", "stamps"))
            bounds = batch.column("bounds").flatten().to_numpy().reshape(n, parts).copy()
        error = np.zeros(n)
        for p in range(parts):
            error += assign(vectors[:, edges[p]:edges[p + 1]], [books[p] for books in history],
                            codes[:, p], bounds[:, p], stamps[:, p])[0]
        state = [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(list(bounds), pa.list_(pa.float64())),
                 pa.array([row.tobytes() for row in stamps], pa.binary()), pa.array(error.astype(np.int64))]
        yield pa.record_batch([batch.column("id"), batch.column("label"), batch.column("vector"), *state],
                              ["id", "label", "vector", "codes", "bounds", "stamps", "error"])


def _sums(batches: Iterator[pa.RecordBatch], parts: int, entries: int) -> Iterator[pa.RecordBatch]:
    """One task's component sums and count of the points of each part and entry."""
    total, count = None, np.zeros((parts, entries), np.int64)
    for batch in batches:
        vectors = _vectors(batch).astype(np.int64)
        edges = part_edges(vectors.shape[1], parts)
        codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
        total = np.zeros((entries, vectors.shape[1]), np.int64) if total is None else total
        for p in range(parts):
            np.add.at(total[:, edges[p]:edges[p + 1]], codes[:, p], vectors[:, edges[p]:edges[p + 1]])
            count[p] += np.bincount(codes[:, p], minlength=entries)
    if total is not None:
        part, entry = np.nonzero(count)
        yield pa.record_batch([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
                               pa.array([total[e, edges[p]:edges[p + 1]] for p, e in zip(part, entry, strict=True)], pa.list_(pa.int64()))],
                              ["part", "entry", "n", "total"])


def _moved(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each used entry at the floor of its points' mean."""
    partial_sums = state.select("vector", "codes").mapInArrow(partial(_sums, parts=len(books), entries=len(books[0])),
                                                              "part int, entry int, n bigint, total array<bigint>")
    sums = partial_sums.select("part", "entry", "n", F.posexplode("total").alias("place", "x")).groupBy("part", "entry", "place").agg(
        F.sum("x").alias("x"), F.sum("n").alias("n"))
    moved = [book.copy() for book in books]
    for row in sums.collect():
        moved[row.part][row.entry, row.place] = row.x // row.n
    return moved


def vector_codes(rows: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = 256) -> DataFrame:
    """Compress vectors to one codebook index per part.

    Each component x counts as floor(``scale`` * x).  A part's codebook starts as that
    part of the ``entries`` rows of smallest id.  Each round assigns all parts to their
    nearest entries, ties to the first, and moves each used entry to the floor of its
    points' mean.  At the end all parts are assigned once more.

    Returns the id, ``code`` (two hex digits a part), ``error`` (squared distance),
    ``label_error`` (errors summed over the rows of a label, null being one label) and
    ``codebooks_sha256``, one row per usable row.  Rows whose vector is null, empty or
    holds a null or non-finite component are left out, and so are those whose length is
    not that of the row of smallest id.  Rows without id are coded, and start a codebook
    only after all others; repeated ids are rows of their own.  Fewer rows than entries
    make smaller codebooks, an empty table gives no rows, and other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    spark = rows.sparkSession
    ship_package(spark)
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = settled(rows.where((F.size(vector_col) > 0) & usable).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(wide, lambda x: F.floor(x * scale)).alias("vector")))
    by_id = [F.col("id").asc_nulls_last(), "vector"]
    first = points.orderBy(*by_id).select("vector").first()
    width = len(first.vector) if first else parts
    points = points.where(F.size("vector") == width)
    start = np.array([r.vector for r in points.orderBy(*by_id).select("vector").limit(entries).collect()], np.float64).reshape(-1, width)
    edges = part_edges(width, parts)
    history = [[start[:, a:b] for a, b in zip(edges, edges[1:], strict=False)]]

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    schema = f"id {kinds['id']}, label {kinds['label']}, vector array<bigint>, {_STATE}"
    state = settled(points.mapInArrow(partial(_assigned, history=history), schema))
    for _ in range(rounds):
        history = [*history, _moved(state, history[-1])]
        state = settled(state.mapInArrow(partial(_assigned, history=history), schema))

    final = ",".join(str(int(x)) for book in history[-1] for entry in book for x in entry)
    by_label = settled(state.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return state.join(sized(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(final.encode()).hexdigest()).alias("codebooks_sha256"))
