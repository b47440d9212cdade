"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they compile into whole-stage
code generation and run on the JVM; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a Java regex class (tabs, no-break and ideographic
# spaces included); ``(?U)`` switches Java's \s to the Unicode definition.
NON_SPACE = r"(?U)\S"
LEADING_SPACE = r"(?U)^\s+"
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def instant(value) -> Column:
    """A UTC instant literal from a date, datetime or ISO text.

    Naive values and text are read as UTC, so the result does not depend on
    the session time zone.
    """
    return F.lit(to_utc(value))


def to_utc(value) -> dt.datetime:
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        value = dt.datetime.fromisoformat(text) if " " in text or ":" in text \
            else dt.datetime.combine(dt.date.fromisoformat(text), dt.time())
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def days_from(value, days: float) -> dt.datetime:
    """``value`` shifted by whole 24-hour days, as a UTC datetime."""
    return to_utc(value) + dt.timedelta(days=days)


def has_text(col: Column | str) -> Column:
    """True when the string holds a character that is not Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(NON_SPACE), F.lit(False))


def strip_leading(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, LEADING_SPACE, "")


def strip_surrounding(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, SURROUNDING_SPACE, "")


def normalized_prefix(prefix: str) -> str:
    """The search form of a typed prefix: lower-cased, leading space removed."""
    return prefix.lower().lstrip()


def starts_with_prefix(col: Column | str, prefix: str) -> Column:
    """Prefix match ignoring case and leading white space; null never matches."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(strip_leading(c))
    return F.coalesce(key.startswith(F.lit(normalized_prefix(prefix))), F.lit(False))


def side_won(is_home: Column | str = "is_home", won_by: Column | str = "won_by") -> Column:
    """True when the row's own side won, comparing ``won_by`` exactly."""
    h = F.col(is_home) if isinstance(is_home, str) else is_home
    w = F.col(won_by) if isinstance(won_by, str) else won_by
    return F.coalesce(((h == 1) & (w == "Home")) | ((h == 0) & (w == "Away")), F.lit(False))


def win_flag_col() -> Column:
    return F.when(side_won(), 1).otherwise(0)


def signed_result_col() -> Column:
    return F.when(side_won(), 1).otherwise(-1)


def side_points_col() -> Column:
    return F.when(F.col("is_home") == 1, F.col("home_points")).otherwise(F.col("away_points"))


# Decimal places kept by sums and means of rankings. A sum of doubles depends
# on the order in which partitions add up; rounding far below the data's one
# decimal makes the result the same however the rows are partitioned.
SETTLED_PLACES = 6


def settled(col: Column) -> Column:
    """A sum or mean of rankings rounded to ``SETTLED_PLACES`` decimals."""
    return F.round(col, SETTLED_PLACES)


def zero_fill(col: Column) -> Column:
    """NaN and null become 0.0."""
    return F.coalesce(F.nanvl(col.cast("double"), F.lit(0.0)), F.lit(0.0))


def zero_fill_array(col: Column) -> Column:
    return F.transform(col, zero_fill)


def array_minus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def any_nonzero(a: Column) -> Column:
    return F.exists(a, lambda x: x != 0)
