"""Parsing typed cut dates and the offset timestamps of the result feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict day-month-year text: two-digit day and month, four-digit year.
CUT_TEXT_PATTERN = r"^\d{2}-\d{2}-\d{4}$"
# Offset timestamps as the result source sends them, e.g.
# "2019-06-01 11:00:00.0000000 +02:00".
OFFSET_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,7})? ([+-]\d{2}:\d{2})$"

DAY = 86400


def shift_days(ts: Column, days: int) -> Column:
    """Exact 24-hour day offsets, independent of the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * DAY * 1_000_000))


def parse_cut_text(text: Column) -> Column:
    """A ``dd-MM-yyyy`` text as midnight UTC, or null if it is not a real day."""
    day = F.when(text.rlike(CUT_TEXT_PATTERN), F.try_to_date(text, "dd-MM-yyyy"))
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def cut_date_bounds(cuts: DataFrame, lookback_days: int = 365, horizon_days: int = 92,
                    week_days: int = 7) -> DataFrame:
    """Per typed cut: look-back start, horizon end, midnight a week back, label."""
    cut = parse_cut_text(F.col("cut_text"))
    with_cut = cuts.select("cut_id", cut.alias("cut"),
                           F.when(F.col("cut_text").rlike(CUT_TEXT_PATTERN),
                                  F.try_to_date(F.col("cut_text"), "dd-MM-yyyy"))
                           .alias("_day"))
    week_back = F.make_timestamp(
        F.year(F.date_sub("_day", week_days)), F.month(F.date_sub("_day", week_days)),
        F.dayofmonth(F.date_sub("_day", week_days)), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return with_cut.select(
        "cut_id", "cut",
        shift_days(F.col("cut"), -lookback_days).alias("lookback_start"),
        shift_days(F.col("cut"), horizon_days).alias("horizon_end"),
        week_back.alias("week_back"),
        F.date_format("_day", "yyyy-MM-dd").alias("label"))


def parse_offset_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.fffffff +hh:mm`` as a UTC instant; else null.

    Fraction digits beyond microseconds are dropped, not rounded.
    """
    base = F.regexp_extract(text, OFFSET_TIMESTAMP_PATTERN, 1)
    frac = F.regexp_extract(text, OFFSET_TIMESTAMP_PATTERN, 2)
    offset = F.regexp_extract(text, OFFSET_TIMESTAMP_PATTERN, 3)
    micros = F.rpad(F.substring(frac, 2, 6), 6, "0")
    iso = F.concat(F.translate(base, " ", "T"), F.lit("."), micros, offset)
    return F.when(text.rlike(OFFSET_TIMESTAMP_PATTERN),
                  F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))
