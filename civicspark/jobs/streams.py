"""Streaming jobs, run until every landed row has been consumed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from civicspark.session import checkpoint_root, run_folder
from civicspark.sources.tables import table_path
from civicspark.streaming import incident_files as IS
from civicspark.streaming import transit as TS


def _folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or run_folder(spark, job)
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return root, f"{checkpoint_root(spark)}/streams/{job}/{name}"


def incident_file_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed incident files into the month-partitioned table."""
    root, ckpt = _folders(spark, "incident_file_stream", out_dir)
    q = IS.start(spark, table_path(base_dir, "incident_files"), root, ckpt)
    q.awaitTermination()
    return IS.read_result(spark, root)


def transit_feed_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream fetched transit archives through the hash gate."""
    root, ckpt = _folders(spark, "transit_feed_stream", out_dir)
    q = TS.start(spark, table_path(base_dir, "transit_feeds"), root, ckpt)
    q.awaitTermination()
    return TS.read_decisions(spark, root)
