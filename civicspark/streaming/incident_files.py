"""Continuous ingest of incident files as they land.

Each micro-batch first lands its raw file rows in a batch-keyed landing
table (replayed batches overwrite their own partition, so a restart cannot
duplicate them), then rebuilds only the month partitions the batch touches
from the latest landing of every path landed so far.  The final table is
therefore the batch ingest over everything consumed: a path landed again
replaces the rows of its earlier landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.session import utc_now_iso
from civicspark.sources import incident_files as S
from civicspark.sources.sinks import replace_partitions, without_placeholders, write_snapshot
from civicspark.sources.tables import read_parquet, stream_source

FILE_SCHEMA = "file_id bigint, path string, landed_at timestamp, content binary"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    ingested_at = utc_now_iso()
    landing = f"{out_dir}/landing"
    y, m = S.data_month(F.col("path"))
    # Raw rows land by data month and batch: a replayed batch overwrites only
    # its own partitions, and later batches read only the months they touch.
    (batch.withColumn("year", y).withColumn("month", m).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "batch_id").parquet(landing))
    # The months one batch touches are a handful of values; as literals they
    # prune the landing partitions at planning time.
    touched = [(r.year, r.month) for r in
               batch.select(y.alias("year"), m.alias("month")).dropna().distinct().collect()]
    if not touched:
        return
    in_touched = None
    for year, month in touched:
        cond = (F.col("year") == year) & (F.col("month") == month)
        in_touched = cond if in_touched is None else in_touched | cond
    # Files of the touched months, from all batches so far (partition pruned).
    candidates = read_parquet(spark, landing).filter(in_touched) \
        .drop("year", "month", "batch_id")
    staging = f"{out_dir}/staging/batch-{batch_id}"
    write_snapshot(S.parse_incident_files(spark, candidates), staging)
    rows = S.canonical_rows(read_parquet(spark, staging), ingested_at)
    covered = spark.createDataFrame(touched, "year int, month int")
    replace_partitions(rows, f"{out_dir}/incidents", ["year", "month"], covered)


def start(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over a folder (or file) of landed incident-file Parquet.

    Rows are handed to each batch in ``landed_at`` order; progress lives in
    ``checkpoint`` so a restarted query resumes after the last committed
    batch.
    """
    reader = spark.readStream.schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = stream_source(spark, reader, source_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch.orderBy("landed_at", "file_id"), batch_id, out_dir)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return without_placeholders(read_parquet(spark, f"{out_dir}/incidents").select(*R.INCIDENT_COLUMNS))
