"""Scalar column functions: parsing, cleaning, lookups and ratios.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and never raise on dirty input, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal or scientific number; NaN, Infinity and hex are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted incident date texts (whole text must match).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
US_DATETIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def to_number(c: Column, trim: bool = True) -> Column:
    """Text to double; empty, junk, ``T`` (trace) and NaN text give null."""
    t = F.trim(c) if trim else c
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """Double column with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def integral_code(c: Column) -> Column:
    """A code read as a number when it is integral: ``21`` and ``21.0`` give 21."""
    x = to_number(c)
    return F.when((x == F.floor(x)) & (F.abs(x) < 2147483647.0), x.cast("int"))


def clean_key(c: Column) -> Column:
    """Trim a key; empty text and the text ``nan`` become null."""
    t = F.trim(c)
    return F.when((t != "") & (F.lower(t) != "nan"), t)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def parse_incident_date(c: Column) -> Column:
    """The incident date text as a DATE, or null.

    Accepts ``yyyy-MM-dd``, ``MM/dd/yyyy`` and ``M/d/yyyy hh:mm:ss AM|PM``;
    any other text, surrounding blanks and impossible dates give null.
    """
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))
        .when(c.rlike(US_DATETIME_PATTERN),
              F.to_date(F.try_to_timestamp(c, F.lit("M/d/yyyy hh:mm:ss a"))))
    )


def vacancy_flag(c: Column) -> Column:
    """1 when the upper-cased flag is exactly ``Y``, else 0 (null included)."""
    return F.when(F.upper(c) == "Y", F.lit(1)).otherwise(F.lit(0))


def celsius_to_fahrenheit(c: Column) -> Column:
    return c * 9.0 / 5.0 + 32.0


def rule_lookup(rules: DataFrame, rule: str) -> DataFrame:
    """One ``(code, value)`` row per code of one rule.

    Rows equal in rule and code are copies, so grouping removes repeats
    without changing the mapping (and keeps a join against it from fanning
    out).  The table is a small fixed dimension; the planner broadcasts it
    from its measured size.
    """
    return (rules.filter(F.col("rule") == rule)
            .groupBy("code").agg(F.min("value").alias("value")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
