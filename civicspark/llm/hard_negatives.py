"""Hard negatives by Fagin's threshold algorithm.

Rows are dealt into blocks, and each block keeps one list of its rows for every
dimension, sorted by component.  An anchor reads each list from the end that its
own sign favours, and scores every allowed row it meets by its whole vector.  A row
not met so far can't score above the anchor's product with the components that the
lists have come to.  Once that threshold is below the k-th score of every window, no
row is left that could enter, and the search of the block ends.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicspark.llm.tables import settled
from civicspark.session import ship_package

#: Rows that share sorted lists, and anchors that search them in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 8192
#: Entries first read from each list; each further step doubles what was read.
FIRST_READ = 32
_FAR = 1 << 62


class SortedLists:
    """Rows in order of their ids, with one sorted list of them for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.lists, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Up to ``k`` allowed rows and their scores for each window (lowest, highest) of scores.

        Higher scores come first, ties by the earlier row.
        """
        n, up, down = len(self.vectors), np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        low, high = np.array(windows, anchor.dtype).T
        rows, scores, met, read = np.zeros(0, np.int64), np.zeros(0, anchor.dtype), ~allowed, 0
        while read < n:
            until = min(max(2 * read, FIRST_READ), n)
            reached = np.zeros(n, bool)
            reached[self.lists[n - until:n - read, up]] = True
            reached[self.lists[read:until, down]] = True
            new = np.flatnonzero(reached & ~met)
            met |= reached
            rows, scores = np.append(rows, new), np.append(scores, self.vectors[new] @ anchor)
            order = np.lexsort((rows, -scores))
            rows, scores, read = rows[order], scores[order], until
            threshold = self.values[n - read, up] @ anchor[up] + self.values[read - 1, down] @ anchor[down]
            kth = np.append(scores, np.full(k, -_FAR))[np.searchsorted(-scores, -high) + k - 1]
            if (threshold < np.maximum(kth, low)).all():
                break
        first, end = np.searchsorted(-scores, -high), np.searchsorted(-scores, -low, side="right")
        return [(rows[a:min(a + k, b)], scores[a:min(a + k, b)].astype(np.int64)) for a, b in zip(first, end, strict=True)]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of one array, shorter ones filled up with 0."""
    vectors = column.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _found(values: list[tuple]) -> pa.Table:
    columns = zip(*values, strict=True) if values else [()] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "of", "of_score", "found", "score"])


def _by_id(table: pa.Table, width: int) -> tuple[pa.Table, np.ndarray]:
    """Rows in order of id with their vectors; of rows that share an id, the smallest label and vector."""
    vectors, ids, labels = _matrix(table["vector"], width), table["id"].to_numpy(), table["label"].to_numpy()
    order = np.lexsort((*vectors.T[::-1], labels, ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    order = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
    return table.take(pa.array(order)), vectors[order]


def _search(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """Best rows of one block for each anchor and window, of the anchor's own label or of all others."""
    if not len(rows) or not len(anchors):
        return _found([])
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, anchors))
    (rows, vectors), (anchors, queries) = _by_id(rows, width), _by_id(anchors, width)
    exact = width * float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) < 2**53
    lists = SortedLists(vectors.astype(np.float64 if exact else np.int64))
    ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
    for query, anchor in zip(queries.astype(lists.vectors.dtype), anchors.select(["id", "label", "windows"]).to_pylist(), strict=True):
        windows = anchor["windows"]
        same = labels == anchor["label"]
        allowed = ~same if windows else same & (ids != anchor["id"])
        limits = [(w["low"], w["high"]) for w in windows or [{"low": -_FAR, "high": _FAR}]]
        for (at, scores), window in zip(lists.best(query, allowed, limits, k), windows or [{"of": None}], strict=True):
            found += [(anchor["id"], window["of"], window.get("high"), i, s) for i, s in zip(ids[at].tolist(), scores.tolist(), strict=True)]
    return _found(found)


def _first(rows: DataFrame, anchors: DataFrame, k: int, blocks: tuple[int, int]) -> DataFrame:
    """The first ``k`` rows of all blocks for each anchor and window, with their rank."""
    across = lambda df, own, other: df.select("*", F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("across"),
                                              F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias("own"))
    # The two sides come from one table; columns of one name would be taken for the same column.
    named = [F.col(c).alias(f"anchor_{c}") for c in ("id", "label", "vector", "windows", "own", "across")]
    search = lambda left, right: _search(left, right.rename_columns([c.removeprefix("anchor_") for c in right.column_names]), k)
    found = (across(rows, blocks[0], blocks[1]).groupBy("own", "across")
             .cogroup(across(anchors, blocks[1], blocks[0]).select(*named).groupBy("anchor_across", "anchor_own"))
             .applyInArrow(search, "anchor bigint, of bigint, of_score bigint, found bigint, score bigint"))
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 5,
                   min_percent: int = 80, scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    Each component x counts as floor(``scale`` * x), and a score is the inner product
    with the anchor.  An anchor's positives are its best other rows of the same label.
    For each of them, the best rows of other labels are returned that score at most as
    much and at least ``min_percent`` percent of it; equal scores are in order of id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id or label, and those whose
    vector is null, empty or holds a null or non-finite component, take no part.  Of rows
    that share an id, the one of smallest label and vector does.  Shorter vectors are
    filled up with 0.  Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(rows.sparkSession)
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = settled(rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & usable).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.transform(wide, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    n, n_anchors = known.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(n_anchors / BLOCK_ANCHORS))
    rows, anchors = known.drop("is_anchor"), known.where("is_anchor").drop("is_anchor")

    window = "array<struct<of:bigint,low:bigint,high:bigint>>"
    nearest = _first(rows, anchors.withColumn("windows", F.lit(None).cast(window)), positives, blocks)
    low = F.ceil(F.col("score") * min_percent / 100)
    windows = nearest.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct(F.col("found").alias("of"), low.alias("low"), F.col("score").alias("high"))).alias("windows"))
    found = _first(rows, settled(anchors.join(windows, "id")), negatives, blocks)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
                        F.col("of_score").alias("positive_score"), F.col("score").alias("negative_score"))
