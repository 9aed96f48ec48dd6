"""The hash-gated transit ingest as a stream of fetched archives.

Each micro-batch runs the batch ingest against the folder's ledger and
decision log: payloads already decided are skipped, and the last committed
hash per feed is read from the ledger, so stopping and restarting from the
checkpoint neither repeats nor loses a decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.plans import transit as P
from civicspark.session import utc_now_iso
from civicspark.sources.tables import read_parquet, stream_source

FEED_SCHEMA = "payload_id bigint, feed_name string, fetched_at timestamp, payload binary"


def start(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feeds = stream_source(spark, reader, source_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        P.ingest_payloads(spark, batch, out_dir, utc_now_iso())

    writer = feeds.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_parquet(spark, f"{out_dir}/decisions").select(*P.DECISION_COLUMNS)
