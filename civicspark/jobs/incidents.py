"""Jobs over the landed incident table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.jobs.common import out_path, table
from civicspark.plans import geo as G
from civicspark.plans import incidents as P
from civicspark.plans import location
from civicspark.sources.sinks import write_partitioned, write_snapshot
from civicspark.sources.tables import read_parquet

# The time-range query's window of file months.
PERIOD_START = (2024, 10)
PERIOD_END = (2025, 3)


def incident_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.standardize(table(spark, base_dir, "incidents"), table(spark, base_dir, "rule_codes"))


def area_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.area_month_counts(table(spark, base_dir, "incidents"),
                               table(spark, base_dir, "rule_codes"))


def build_incident_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table as a lazy plan (not written)."""
    rules = table(spark, base_dir, "rule_codes")
    counts = P.area_month_counts(table(spark, base_dir, "incidents"), rules)
    try:
        demographics = G.load_area_demographics(spark, base_dir)
    except AnalysisException as missing:
        # Without the census and boundary tables the counts are still published.
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        demographics = None
    return P.incident_features(counts, rules, demographics)


def incident_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table partitioned by year and month, then a report of
    the demographics join (matched and unmatched rows, unmatched names);
    return the table read back."""
    path = out_path(spark, out_dir, "incident_features")
    write_partitioned(build_incident_features(spark, base_dir), path, ["year", "month"])
    written = read_parquet(spark, path).select(*P.FEATURE_COLUMNS)
    write_snapshot(demographics_join_report(written), path + "_join_report")
    return written


def demographics_join_report(features: DataFrame) -> DataFrame:
    """Matched and unmatched feature rows of the demographics join.

    A matched row always carries a rent-burden mean (area demographics give
    every area with pieces a value), so a null one marks a row without a
    match.
    """
    matched = F.col("housing_cost_burden").isNotNull()
    return features.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(matched).alias("matched_rows"),
        F.count_if(~matched).alias("unmatched_rows"),
        F.count_if(F.col("neighborhood").isNull()).alias("null_name_rows"),
        F.array_sort(F.collect_set(F.when(~matched, F.col("neighborhood"))))
        .alias("unmatched_names"))


def area_name_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.area_name_fixes(table(spark, base_dir, "incidents"),
                             table(spark, base_dir, "rule_codes"), table(spark, base_dir, "areas"))


def incidents_in_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.incidents_in_period(table(spark, base_dir, "incidents"), PERIOD_START, PERIOD_END)


def incident_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest landed version of every incident id, with its version count."""
    return P.latest_versions(table(spark, base_dir, "incidents"))


def incident_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid incidents per square kilometre of each residential area per file month."""
    from civicspark.plans.geo import area_sizes, residential_areas
    rules = table(spark, base_dir, "rule_codes")
    counts = P.area_month_counts(table(spark, base_dir, "incidents"), rules)
    sizes = area_sizes(residential_areas(table(spark, base_dir, "areas")))
    return P.incident_density(counts, rules, sizes)


def incident_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly incidents per 1,000 residents of each neighborhood."""
    from civicspark.jobs.geo import area_population
    rules = table(spark, base_dir, "rule_codes")
    counts = P.area_month_counts(table(spark, base_dir, "incidents"), rules)
    return P.incident_rates(P.fix_area_names(counts, rules), area_population(spark, base_dir))


def daily_incident_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's incidents beside that day's weather; days without weather stay."""
    from civicspark.plans.weather import daily_weather
    valid = P.valid_flags(table(spark, base_dir, "incidents"))
    days = P.daily_incidents(P.standardize(valid, table(spark, base_dir, "rule_codes")))
    return days.join(daily_weather(table(spark, base_dir, "weather_obs")), "date", "left")


def incident_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every incident with the neighborhood it names and the one its coordinates lie in."""
    return location.incident_locations(*(table(spark, base_dir, name) for name in ("incidents", "rule_codes", "areas")))
