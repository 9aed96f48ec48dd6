"""Sharding by extendible hashing.

A shard is a prefix of the row's hash bits.  Where a shard holds more bytes than
allowed, it splits on the next bit, and only it does.  Sizes are summed once for
many fine cells, from which all levels of the directory follow, so the rows are
not read again for each split.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.tables import settled, sized

MAX_SHARD_BYTES = 64 << 20
#: Bits by which the cells are finer than evenly filled shards.
SPARE_BITS = 5


def _bits(address: Column, start: int, count: int) -> Column:
    """``count`` bits of a 64-bit address as text, from the highest after ``start``."""
    padded = F.lpad(F.bin(address), 64, "0")
    return F.substring(padded, start + 1, count)


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard whose texts take at most ``max_bytes`` in UTF-8.

    Returns one row per input row: the id, ``text_bytes``, ``shard`` (the hash
    bits that its rows share; empty if one shard holds all) and ``shard_bytes``.
    Only a shard of a single row can be larger.  Null texts take no bytes.  Rows
    equal in id and text have one hash; should they overfill a shard, they split
    by a number that each row gets, and their shard's name has a dot.
    """
    rows = settled(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("text_bytes"),
        F.xxhash64(id_col, text_col).alias("address"), F.xxhash64(F.monotonically_increasing_id()).alias("own")))
    total = rows.agg(F.sum("text_bytes")).first()[0] or 0
    step = min(40, max(0, math.ceil(math.log2(total / max_bytes + 1))) + SPARE_BITS)
    left, depth, done = rows.withColumn("prefix", F.lit("")), 0, []
    while True:
        step = min(step, 64 - depth)
        cells = settled(left.withColumn("cell", _bits(F.col("address"), depth, step)).groupBy("prefix", "cell").agg(
            F.sum("text_bytes").alias("bytes"), F.count("*").alias("rows")))
        levels = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(step))).alias("level")).withColumn(
            "part", F.expr("substring(cell, 1, level)"))
        sizes = levels.groupBy("prefix", "level", "part").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("n"))
        fitting = sizes.where((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1))
        placed = settled(levels.join(fitting, ["prefix", "level", "part"]).groupBy("prefix", "cell").agg(
            F.min(F.struct("level", "part", "shard_bytes")).alias("best")))
        addressed = left.withColumn("cell", _bits(F.col("address"), depth, step))
        done.append(addressed.join(sized(placed), ["prefix", "cell"]).select(
            "id", "text_bytes", F.concat("prefix", "best.part").alias("shard"), "best.shard_bytes"))
        over = settled(cells.join(placed, ["prefix", "cell"], "left_anti").select("prefix", "cell"))
        if over.isEmpty():
            return reduce(DataFrame.unionByName, done).withColumnRenamed("id", id_col)
        depth, step = depth + step, 8
        left = addressed.join(sized(over), ["prefix", "cell"]).withColumn("prefix", F.concat("prefix", "cell")).drop("cell")
        if depth >= 64:
            left, depth = left.withColumn("address", F.col("own")).withColumn("prefix", F.concat("prefix", F.lit("."))), 0
        left = settled(left)
