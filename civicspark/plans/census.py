"""Census ACS payloads: landing and parsing into tract values.

A payload body is a JSON array of string arrays whose first row names the
columns (county responses may be concatenated, so the header can repeat).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.functions.cleaning import to_number, utc_date
from civicspark.sources.sinks import replace_partitions
from civicspark.sources.tables import read_parquet, read_table


def land_payloads(payloads: DataFrame, landing_path: str) -> str:
    """Land raw payloads under their UTC fetch date (reruns replace the date)."""
    landed = payloads.withColumn("fetch_date", F.date_format(utc_date(F.col("fetched_at")), "yyyy-MM-dd"))
    return replace_partitions(landed, landing_path, ["fetch_date"])


def _field(header, row, name: str):
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(row, (pos - 1).cast("int")))


def newest_full_payload(payloads: DataFrame) -> DataFrame:
    """The newest full-form payload: greatest vintage, then latest fetch."""
    parsed = payloads.select("payload_id", "vintage", "fetched_at",
                             F.from_json("body", "array<array<string>>").alias("rows"))
    full = parsed.filter(F.array_contains(F.col("rows")[0], R.CENSUS_RENT_BUCKETS[0]))
    newest = full.select(F.max_by("payload_id", F.struct("vintage", "fetched_at"))).scalar()
    return full.filter(F.col("payload_id") == newest)


def tract_values(payloads: DataFrame, counties: tuple[str, ...] = R.STUDY_COUNTIES) -> DataFrame:
    """One row per tract of the study counties: income and rent-burden share.

    Repeated header rows are dropped; the -666666666 marker stays a number,
    so area means include it and the serving layer later drops areas whose
    mean income is not positive.
    """
    chosen = newest_full_payload(payloads)
    rows = chosen.select(F.col("rows")[0].alias("header"),
                         F.posexplode("rows").alias("pos", "row"))
    rows = rows.filter((F.col("pos") > 0) & (F.col("row") != F.col("header")))
    h, r = F.col("header"), F.col("row")
    state, county, tract = _field(h, r, "state"), _field(h, r, "county"), _field(h, r, "tract")
    buckets = [to_number(_field(h, r, b)) for b in R.CENSUS_RENT_BUCKETS]
    burden_num = buckets[0] + buckets[1] + buckets[2] + buckets[3]
    return (rows.filter(county.isin(*counties))
            .select(F.concat(state, county, tract).alias("geoid"),
                    county.alias("countyfp"),
                    to_number(_field(h, r, R.CENSUS_INCOME)).alias("median_income"),
                    F.try_divide(burden_num, to_number(_field(h, r, R.CENSUS_RENT_TOTAL)))
                    .alias("rent_burden")))


def census_tract_values(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw payloads by fetch date, then parse the newest full form."""
    from civicspark.session import run_folder
    landing = (out_dir or run_folder(spark, "census")) + "/raw/census_payloads"
    land_payloads(read_table(spark, base_dir, "census_payloads"), landing)
    landed = read_parquet(spark, landing).drop("fetch_date")
    return tract_values(landed)
