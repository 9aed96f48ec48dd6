"""Writing published tables: snapshots, partitioned tables and GeoJSON."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from civicspark.functions.geometry import col, geojson_geometry
from civicspark.sources.tables import path_exists


#: Features in one GeoJSON collection, which one task builds as a single text.
FEATURES_PER_FILE = 5_000


def write_snapshot(df: DataFrame, path: str) -> str:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_snapshot_counted(df: DataFrame, path: str) -> int:
    """Replace a whole table and return the rows written.

    The count is observed during the write job itself, so reconciling it
    with the table read back costs no extra pass over the input.
    """
    observed = Observation("rows_written")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(observed.get["rows"])


def write_partitioned(df: DataFrame, path: str, keys: list[str]) -> str:
    """Replace a whole table, laid out in one directory per partition value.

    Rows are rebalanced on the partition keys first: each task writes few
    files per partition value, and AQE splits a partition value that holds a
    large share of the rows over several tasks instead of one.
    """
    (df.hint("rebalance", *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path))
    return path


def replace_partitions(df: DataFrame, path: str, keys: list[str],
                       covered: DataFrame | None = None) -> str:
    """Replace only the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite makes a rerun of the same month (or ingest
    date) idempotent.  It can't empty a partition, so an earlier one that
    ``covered`` lists but ``df`` has no rows for gets a single row of nulls,
    which ``without_placeholders`` leaves out on reading.
    """
    if covered is not None and path_exists(df.sparkSession, path):
        present = df.sparkSession.read.schema(df.select(*keys).schema).parquet(path).distinct()
        empty = (covered.select(*keys).distinct().join(present, keys, "left_semi")
                 .join(df.select(*keys).distinct(), keys, "left_anti"))
        df = df.unionByName(empty, allowMissingColumns=True)
    (df.hint("rebalance", *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))
    return path


def without_placeholders(df: DataFrame) -> DataFrame:
    """Rows of a table with provenance; partitions emptied later hold one without."""
    return df.filter(F.col("_source").isNotNull())


def feature_json(properties: list[str], geometry: str) -> Column:
    """One GeoJSON Feature as JSON text."""
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in properties]).alias("properties"),
        col(geojson_geometry(geometry)).alias("geometry")), {"ignoreNullFields": "false"})


def write_geojson(df: DataFrame, path: str, properties: list[str], geometry: str,
                  shards: int | None = None) -> str:
    """Write a layer as GeoJSON FeatureCollections, one file per shard.

    Features are hash-spread over ``shards`` shards; each shard's features
    are concatenated into a single collection text, which must fit in one
    task.  By default the number of shards grows with the layer's rows.
    """
    if shards is None:
        shards = max(1, math.ceil(df.count() / FEATURES_PER_FILE))
    features = df.select(feature_json(properties, geometry).alias("f"))
    shard = F.pmod(F.xxhash64("f"), F.lit(shards)) if shards > 1 else F.lit(0)
    collections = (features.groupBy(shard.alias("shard"))
                   .agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                 F.array_join(F.collect_list("f"), ","),
                                 F.lit("]}")).alias("value")))
    if shards > 1:
        # One directory per shard, so every file holds exactly one collection.
        collections.write.mode("overwrite").partitionBy("shard").text(path)
    else:
        collections.select("value").write.mode("overwrite").text(path)
    return path
