"""Intermediate results on shared storage, and joins that check sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.session import checkpoint_root

#: Rows of a few numbers that may be broadcast: some tens of megabytes.
BROADCAST_ROWS = 1_000_000
#: Rows of a few numbers that make a partition worth its files and task.
PARTITION_ROWS = 100_000


def settled(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and continue from there.

    Lineage ends here, so a lost executor costs a read, not a recomputation.
    """
    context = df.sparkSession.sparkContext
    folder = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def sized(narrow: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a settled table of narrow rows for broadcast if its count allows it.

    Above the bound the planner is told to shuffle and merge instead.
    """
    rows = narrow.count() if rows is None else rows
    return F.broadcast(narrow) if rows <= BROADCAST_ROWS else narrow.hint("merge")


def gathered(narrow: DataFrame, rows: int) -> DataFrame:
    """A settled table of narrow rows in no more partitions than its count needs.

    Each partition costs files in every shuffle that follows.
    """
    return narrow.coalesce(max(1, math.ceil(rows / PARTITION_ROWS)))
