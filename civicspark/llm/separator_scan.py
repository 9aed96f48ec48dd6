"""Document lengths from flat token files by a scan for separators.

The files have no index: only an end-of-document id tells documents apart.  Each
block is searched at once with array operations.  A prefix scan over the blocks'
counts numbers the documents through each file, and the parts of documents that
cross block borders meet under their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicspark.llm.tables import settled
from civicspark.session import ship_package

#: Blocks that one window sorts; sums of such stretches are scanned above them.
STRETCH = 4096


def _scanned(batches: Iterator[pa.RecordBatch], separator: int, dtype: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [x.as_py() or b"" for x in batch.column("tokens")]
        for file, block, data in zip(batch.column("file"), batch.column("block"), blocks, strict=True):
            if len(data) % np.dtype(dtype).itemsize:
                raise ValueError(f"block {block} of token file {file} ends inside an id")
        ids = [np.frombuffer(data, dtype) for data in blocks]
        yield pa.record_batch([batch.column("file"), batch.column("block"), pa.array([len(x) for x in ids], pa.int64()),
                               pa.array([np.flatnonzero(x == separator) for x in ids], pa.list_(pa.int64()))],
                              ["file", "block", "n_ids", "ends"])


def _with_totals_before(blocks: DataFrame) -> DataFrame:
    """Add ids and separators before each block of its file, in two levels."""
    sums = [F.sum("n_ids").alias("ids"), F.sum(F.size("ends")).alias("documents")]
    before = lambda order: (Window.partitionBy(*order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1))
    placed = blocks.withColumn("stretch", F.floor(F.col("block") / STRETCH))
    above = before(["file", "stretch"])
    stretches = placed.groupBy("file", "stretch").agg(*sums).select(
        "file", "stretch", F.coalesce(F.sum("ids").over(above), F.lit(0)).alias("ids"),
        F.coalesce(F.sum("documents").over(above), F.lit(0)).alias("documents"))
    within = before(["file", "stretch", "block"])
    return placed.join(stretches, ["file", "stretch"]).select(
        "file", "n_ids", "ends", (F.col("ids") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("ids"),
        (F.col("documents") + F.coalesce(F.sum(F.size("ends")).over(within), F.lit(0))).alias("documents"))


def document_lengths(blocks: DataFrame, separator: int, id_bytes: int = 4) -> DataFrame:
    """Length of every document in token files given as blocks.

    ``blocks`` has ``file``, ``block`` (its order in the file) and ``tokens``, the
    block's bytes: little-endian unsigned ids of ``id_bytes`` bytes, of any number.
    Returns ``file``, ``document`` (counted from 0), ``start`` (its first id's place
    in the file) and ``n_tokens``, without the separator.

    Two separators in a row enclose an empty document.  Ids after the last separator
    are one more document.  Null blocks are empty, and other columns are ignored.
    """
    ship_package(blocks.sparkSession)
    scanned = settled(blocks.select(F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"), F.col("block").cast("bigint").alias("block"), "tokens").mapInArrow(
        partial(_scanned, separator=separator, dtype=f"<u{id_bytes}"), "file string, block bigint, n_ids bigint, ends array<bigint>"))
    # Part k of a block runs from after its separator k - 1 to separator k or the block's end.
    parts = _with_totals_before(scanned).select(
        "file", "ids", "documents", "n_ids", "ends", F.posexplode(F.concat("ends", F.array("n_ids"))).alias("k", "end"))
    start = F.when(F.col("k") == 0, F.lit(0)).otherwise(F.get("ends", F.col("k") - 1) + 1)
    return (parts.select("file", (F.col("documents") + F.col("k")).alias("document"), (F.col("ids") + start).alias("start"),
                         (F.col("end") - start).alias("n"), (F.col("k") < F.size("ends")).alias("ended"))
            .groupBy("file", "document").agg(F.min("start").alias("start"), F.sum("n").alias("n_tokens"), F.max("ended").alias("ended"))
            .where("ended or n_tokens > 0").drop("ended"))
