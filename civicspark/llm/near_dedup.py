"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of half keys, each made of a few minimum hashes, are
combined pairwise into table keys: ``n`` half keys on either side give ``n * n``
keys for ``2 * n`` half keys' worth of hashing.  Documents that share a key are
candidates; every link is confirmed on the full shingle sets.

1. Equal shingle sets collapse into one node, whatever their number.
2. Half keys that no other node holds are left out before halves are combined.
   Nodes that agree in the smallest half key of either side, or in the largest, go
   by one of them from then on, so that many near copies have few keys.  Nodes that share a key
   are tied to the smallest node of that key, never to each other, and the ties'
   components are families that hold all candidates.
3. Families are compared in blocks of bounded size.  Within a block, a parity
   sketch rules pairs out without error, pairs already joined are skipped, and
   what is left is counted exactly.
4. The confirmed links' components are the result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.components import connected_components
from civicspark.llm.tables import settled, sized
from civicspark.llm.text import mix, shingle_set
from civicspark.session import ship_package

HASHES_PER_HALF = 3
#: Chance that a pair right at the threshold shares no key.
MISSED = 1e-5
#: Documents and shingles that one block of a family may hold.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 2_000_000
#: Shingles hashed together, so that their products stay in the processor's cache.
SHINGLES_AT_ONCE = 1024
_SKETCH_BITS = 2048


def half_keys_needed(similarity: float) -> int:
    """Half keys per side so that a pair at the threshold is rarely missed."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - min(similarity, 0.999) ** HASHES_PER_HALF))


@cache
def _factors(count: int) -> np.ndarray:
    """One odd multiplier for each minimum hash, as a column."""
    return np.random.default_rng(7).integers(1, 2**63, (2 * count * HASHES_PER_HALF, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def half_keys(shingles: np.ndarray, count: int) -> np.ndarray:
    """``2 * count`` half keys: the left collection, then the right one."""
    factors = _factors(count)
    least = np.min([(shingles[i:i + SHINGLES_AT_ONCE] * factors).min(axis=1) for i in range(0, len(shingles), SHINGLES_AT_ONCE)], axis=0)
    keys = np.arange(2 * count, dtype=np.uint64)
    for column in least.reshape(2 * count, HASHES_PER_HALF).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch], size: int, count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1).cast(pa.binary()):
            found = shingle_set(text.as_py(), size)
            keys = half_keys(found, count) if len(found) else None
            rows.append((len(found), _digest(found) if len(found) else None,
                         keys[:count] if len(found) else None, keys[count:] if len(found) else None))
        n, node, left, right = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(node, pa.binary()),
                               pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64()))],
                              ["id", "n_shingles", "node", "left", "right"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace the text by its shingle set where it is the node's own text."""
    for batch in batches:
        sets = [shingle_set(text.as_py(), size) for text in batch.column("text").cast(pa.binary())]
        own = [_digest(s) == node.as_py() for s, node in zip(sets, batch.column("node"), strict=True)]
        kept = batch.drop_columns(["text"]).append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
        yield kept.filter(pa.array(own, pa.bool_()))


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Confirmed links that connect all sets that links connect at all.

    A pair is linked if 100 * intersection >= percent * union.  Each element in
    just one of two sets flips one bit of the XOR of their parity sketches, so a
    pair with more set bits than its largest allowed difference can't be linked.
    """
    sizes = np.array([len(s) for s in sets])
    sketch = np.zeros((len(sets), _SKETCH_BITS // 8), np.uint8)
    for row, s in zip(sketch, sets, strict=True):
        row[:] = np.packbits(np.bincount((s >> np.uint64(20)).astype(np.int64) % _SKETCH_BITS,
                                         minlength=_SKETCH_BITS).astype(np.uint8) & 1)
    sketch = sketch.view(np.uint64)
    group, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        both = sizes[i] + sizes[i + 1:]
        differ = np.bitwise_count(sketch[i + 1:] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        allowed = both * (100 - percent) // (100 + percent)
        for j in np.flatnonzero((differ <= allowed) & (group[i + 1:] != group[i])) + i + 1:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    group[group == group[j]] = group[i]
                    found.append((i, int(j)))
    return found


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that belong to one pair of blocks."""
    def linked(rows: dict[bytes, bytes]) -> pa.RecordBatch:
        nodes = list(rows)
        pairs = links([np.frombuffer(rows[x], np.uint64) for x in nodes], percent)
        return pa.record_batch([pa.array([nodes[i] for i, _ in pairs], pa.binary()),
                                pa.array([nodes[j] for _, j in pairs], pa.binary())], ["u", "v"])

    current, rows = None, {}
    for batch in batches:
        for task, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("task", "node", "shingles")), strict=True):
            if task != current:
                if len(rows) > 1:
                    yield linked(rows)
                current, rows = task, {}
            rows[node] = shingles
    if len(rows) > 1:
        yield linked(rows)


def _shared_halves(codes: DataFrame) -> DataFrame:
    """The half keys of each code that others hold too; a code without such keys on both sides has no candidates."""
    halves = codes.select("code", F.explode("left").alias("half"), F.lit(True).alias("is_left")).unionByName(
        codes.select("code", F.explode("right").alias("half"), F.lit(False).alias("is_left")))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    side = lambda is_left: F.collect_list(F.when(F.col("is_left") == is_left, F.col("half")))
    found = halves.join(shared, "half").groupBy("code").agg(side(True).alias("left"), side(False).alias("right"))
    return found.where((F.size("left") > 0) & (F.size("right") > 0))


def _keys(halves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Table keys (u, key) of the codes that stand for others, and the pairs (u, v) of codes and what stands for them."""
    named, ties = halves.withColumn("as", F.col("code")), []
    for pick in (F.array_min, F.array_max):
        named = named.withColumn("picked", F.xxhash64(pick("left"), pick("right")))
        alike = named.groupBy("picked").agg(F.min("as").alias("first"), F.max("as").alias("last")).where("first < last")
        named = named.join(sized(settled(alike.drop("last"))), "picked", "left").withColumn("first", F.coalesce("first", "as"))
        ties.append(named.select(F.col("as").alias("u"), F.col("first").alias("v")))
        named = named.select("left", "right", F.col("first").alias("as"))
    keys = settled(named.select("as", "right", F.explode("left").alias("a")).select("as", "a", F.explode("right").alias("b"))
                   .select(F.col("as").alias("u"), F.xxhash64("a", "b").alias("key")).distinct())
    return keys, ties


def _ties(halves: DataFrame) -> DataFrame:
    """Pairs (u, v) of codes that connect all codes with a common key, given their half keys."""
    keys, ties = _keys(halves)
    first = keys.groupBy("key").agg(F.min("u").alias("v"), F.count("*").alias("n")).where("n > 1")
    return reduce(DataFrame.unionByName, ties, keys.join(first, "key").select("u", "v")).where("u <> v").distinct()


def _families(nodes: DataFrame) -> DataFrame:
    """Nodes that share keys, directly or through others, with the family's block count.

    Nodes go by a 64-bit code here; should two have one code, their families merge.
    """
    coded = nodes.withColumn("code", F.xxhash64("node"))
    ties = _ties(settled(_shared_halves(coded)))
    members = connected_components(ties).join(coded.select(F.col("code").alias("node"), F.col("node").alias("of"), "id", "n_shingles"), "node")
    members = members.drop("node").withColumnRenamed("of", "node")
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    return members.join(blocks, "component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates for each document.

    Returns one row per input row: the id, ``n_shingles`` (size of its set of
    distinct shingles, A-Z read as a-z), ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether that is its own id).

    A text of fewer words than a shingle is one shingle.  Null and wordless texts
    have none, link with nothing and stay.  Rows without an id link with nothing:
    their component is null and they stay.  Repeated rows are linked, and all rows
    with the smallest id count as kept.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    count = half_keys_needed(percent / 100)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = settled(texts.mapInArrow(
        partial(_signatures, size=shingle_words, count=count),
        f"id {id_type}, n_shingles bigint, node binary, left array<bigint>, right array<bigint>"))
    nodes = settled(signed.where("id is not null and node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("left").alias("left"), F.first("right").alias("right")))

    members = settled(_families(nodes))
    own = texts.join(sized(members.select("node", "component", "blocks", "id")), "id").drop("id")
    sets = own.mapInArrow(partial(_sets, size=shingle_words),
                          "node binary, component bigint, blocks bigint, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tasks = (sets.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("node", "shingles", F.concat_ws(
                 "/", "component", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    confirmed = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(
        partial(_compare, percent=percent), "u binary, v binary")

    grouped = connected_components(confirmed).join(nodes.select("node", "id"), "node")
    smallest = grouped.groupBy("component").agg(F.min("id").alias("smallest"))
    merged = grouped.join(smallest, "component").select("node", "smallest")
    labels = nodes.select("node", "id").join(merged, "node", "left").select(
        "node", F.coalesce("smallest", "id").alias("component_id"))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return signed.select("id", "n_shingles", "node").join(labels, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == component)).alias("kept"))
