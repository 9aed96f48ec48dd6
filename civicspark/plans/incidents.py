"""Police incidents: standardizing, area-month counts and the feature table.

``year`` and ``month`` are the data month of the file an incident arrived
in, not the incident's own date; repeated rows and repeated ids are kept,
as the landed table holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark import rules as R
from civicspark.functions.cleaning import parse_incident_date, rule_lookup, safe_ratio

FEATURE_COLUMNS = ["neighborhood", "year", "month", "total_incidents", "violent_count",
                   "property_count", "drug_count", "other_count", "violent_crime_pct",
                   "crime_rate_per_1000", "population", "median_income",
                   "housing_cost_burden", "flood_zone_pct"]


def with_crime_class(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``crime_class``: the exact-match offense class, else ``other``."""
    classes = rule_lookup(rules, R.RULE_OFFENSE_CLASS).select(
        F.col("code").alias("_code"), F.col("value").alias("_class"))
    joined = incidents.join(classes, incidents["ucr_category"] == classes["_code"], "left")
    return joined.withColumn("crime_class", F.coalesce("_class", F.lit(R.OTHER_CLASS))) \
        .drop("_code", "_class")


def standardize(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Parsed ISO date, day of week (1 = Sunday) and offense class per row."""
    date = parse_incident_date(F.col("occurred_date"))
    out = with_crime_class(incidents, rules)
    return out.select("incident_id", "occurred_date",
                      F.date_format(date, "yyyy-MM-dd").alias("occurred_date_iso"),
                      F.dayofweek(date).alias("day_of_week"),
                      "ucr_category", "crime_class", "neighborhood", "year", "month")


def valid_flags(incidents: DataFrame) -> DataFrame:
    """Drop unfounded rows and rows flagged as not a crime; null flags stay."""
    return incidents.filter(~F.col("is_unfounded").eqNullSafe("1")
                            & ~F.col("is_crime").eqNullSafe("0"))


def area_month_counts(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid incidents per (neighborhood as written, year, month) by class.

    The aggregate is partial per task before the shuffle, so a neighborhood
    holding a large share of rows costs one pre-aggregated row per task.
    """
    classed = with_crime_class(valid_flags(incidents).select(
        "incident_id", "neighborhood", "year", "month", "ucr_category"), rules)
    cls = F.col("crime_class")
    counts = classed.groupBy("neighborhood", "year", "month").agg(
        F.count("incident_id").alias("total_incidents"),
        F.count_if(cls == "violent").alias("violent_count"),
        F.count_if(cls == "property").alias("property_count"),
        F.count_if(cls == "drug").alias("drug_count"),
        F.count_if(cls == R.OTHER_CLASS).alias("other_count"))
    return counts.withColumn(
        "violent_crime_pct",
        F.round(safe_ratio(F.col("violent_count"), F.col("total_incidents")), 4))


def fix_area_names(df: DataFrame, rules: DataFrame, column: str = "neighborhood") -> DataFrame:
    """Replace known misspellings by their canonical area name."""
    fixes = rule_lookup(rules, R.RULE_AREA_SPELLING).select(
        F.col("code").alias("_code"), F.col("value").alias("_fixed"))
    joined = df.join(fixes, df[column] == fixes["_code"], "left")
    return joined.withColumn(column, F.coalesce("_fixed", F.col(column))).drop("_code", "_fixed")


def incident_features(counts: DataFrame, rules: DataFrame,
                      demographics: DataFrame | None,
                      population: DataFrame | None = None) -> DataFrame:
    """Area-month counts with fixed names and area demographics attached.

    Names are fixed after grouping, so two spellings of one area in a month
    stay two rows.  Without demographics the rows are still produced, with
    null demographic columns.  ``population`` (neighborhood, population)
    fills the per-1,000 incident rate; without it both stay typed nulls.
    """
    fixed = fix_area_names(counts, rules)
    if demographics is None:
        enriched = fixed.select("*", F.lit(None).cast("double").alias("median_income"),
                                F.lit(None).cast("double").alias("housing_cost_burden"),
                                F.lit(None).cast("double").alias("flood_zone_pct"))
    else:
        d = demographics.select(F.col("neighborhood").alias("_dn"), "median_income",
                                "housing_cost_burden", "flood_zone_pct")
        enriched = fixed.join(d, fixed["neighborhood"] == d["_dn"], "left").drop("_dn")
    if population is None:
        pop = F.lit(None).cast("int")
        enriched = enriched.withColumn("population", pop)
    else:
        p = population.select(F.col("neighborhood").alias("_pn"),
                              F.col("population").cast("int").alias("population"))
        enriched = enriched.join(p, enriched["neighborhood"] == p["_pn"], "left").drop("_pn")
    rate = F.try_divide(F.col("total_incidents") * 1000.0, F.col("population").cast("double"))
    return enriched.select(
        *[F.col(c) for c in FEATURE_COLUMNS[:9]],
        rate.alias("crime_rate_per_1000"), F.col("population"),
        "median_income", "housing_cost_burden", "flood_zone_pct")


def incident_rates(counts: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents per 1,000 residents for each neighborhood and file month.

    ``counts`` has fixed names; spellings of one area share a row.  The rate is
    null without a population or with none.
    """
    totals = counts.groupBy("neighborhood", "year", "month").agg(F.sum("total_incidents").alias("total_incidents"))
    rate = F.try_divide(F.col("total_incidents") * 1000.0, F.col("population"))
    return totals.join(population, "neighborhood", "left").select(
        "neighborhood", "year", "month", "total_incidents", "population", rate.alias("crime_rate_per_1000"))


def daily_incidents(standardized: DataFrame) -> DataFrame:
    """Incidents by the date they occurred; dates that can't be read are left out."""
    known = standardized.filter(F.col("occurred_date_iso").isNotNull())
    return known.groupBy(F.col("occurred_date_iso").alias("date")).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(F.col("crime_class") == "violent").alias("violent_incidents"),
        F.count_if(F.col("crime_class") == "property").alias("property_incidents"))


def area_name_fixes(incidents: DataFrame, rules: DataFrame, areas: DataFrame) -> DataFrame:
    """Each raw neighborhood spelling, its canonical name and whether it is known."""
    raw = incidents.groupBy(F.col("neighborhood").alias("raw_name")) \
        .agg(F.count(F.lit(1)).alias("incident_rows"))
    fixed = fix_area_names(raw.withColumn("canonical", F.col("raw_name")), rules, "canonical")
    known = areas.filter(F.col("area_kind") == R.RESIDENTIAL) \
        .select(F.col("area_name").alias("_an")).distinct()
    j = fixed.join(known, fixed["canonical"] == known["_an"], "left")
    return j.select("raw_name", "canonical", F.col("_an").isNotNull().alias("known"),
                    "incident_rows")


def incidents_in_period(incidents: DataFrame, start: tuple[int, int],
                        end: tuple[int, int]) -> DataFrame:
    """Rows whose file month lies in [start, end].

    The range is written as comparisons on the year and month columns alone,
    so it prunes month partitions of a partitioned table and is pushed to
    Parquet row-group statistics otherwise.
    """
    y, m = F.col("year"), F.col("month")
    after = (y > start[0]) | ((y == start[0]) & (m >= start[1]))
    before = (y < end[0]) | ((y == end[0]) & (m <= end[1]))
    return incidents.filter(y.between(start[0], end[0]) & after & before)


def latest_versions(incidents: DataFrame) -> DataFrame:
    """One row per incident id: its version from the latest file month.

    Supplements arrive in later files, so the latest (year, month) wins,
    then the later ingest time and source path.  ``max_by`` aggregates
    partially, so an id repeated across many rows is reduced per task before
    the shuffle; rows without an id are not versions of anything and drop.
    """
    cols = [c for c in incidents.columns if c != "incident_id"]
    order = F.struct("year", "month", "_ingested_at", "_source",
                     F.xxhash64(*[F.col(c) for c in cols]).alias("_tie"))
    latest = incidents.filter(F.col("incident_id").isNotNull()).groupBy("incident_id").agg(
        F.max_by(F.struct(*cols), order).alias("v"), F.count(F.lit(1)).alias("versions"))
    return latest.select("incident_id", "v.*", "versions")


def incident_density(counts: DataFrame, rules: DataFrame, sizes: DataFrame) -> DataFrame:
    """Valid incidents per square kilometre of each residential area and month.

    Spelling fixes are applied before grouping here, so each area has one
    row per month; names that match no residential area are left out.
    """
    fixed = fix_area_names(counts, rules).groupBy("neighborhood", "year", "month") \
        .agg(F.sum("total_incidents").alias("total_incidents"))
    s = sizes.select(F.col("area_name").alias("neighborhood"), "area_m2")
    return fixed.join(s, "neighborhood").select(
        "neighborhood", "year", "month", "total_incidents",
        (F.col("area_m2") / 1e6).alias("area_km2"),
        (F.col("total_incidents") / (F.col("area_m2") / 1e6)).alias("incidents_per_km2"))
