"""Validation of raw player rows and reduction of the result feed.

Both split their input into rows that are kept and rows that are set aside
with a reason, in one pass and with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import has_text, strip_surrounding
from courtside.functions.dates import parse_offset_timestamp
from courtside.operators.repeats import distinct_rows

REQUIRED_TEXT = ("player_id", "game_id", "team_name", "home_team", "away_team")


def first_failed_check() -> Column:
    """The name of the first check a player row fails, or null when it passes.

    The checks, in order: a required key is null or only white space; the
    start is null; ``is_home`` is not 0 or 1; ``won_by`` is not ``Home``,
    ``Away`` or empty; a side's points lie outside 0 to 255 (null points pass).
    """
    checks = [(~has_text(c), c) for c in REQUIRED_TEXT]
    checks.append((F.col("event_start").isNull(), "event_start"))
    checks.append((~F.coalesce(F.col("is_home").isin(0, 1), F.lit(False)), "is_home"))
    checks.append((~F.coalesce(F.col("won_by").isin("Home", "Away", ""), F.lit(False)),
                   "won_by"))
    for c in ("home_points", "away_points"):
        checks.append((F.coalesce(~F.col(c).between(0, 255), F.lit(False)), c))
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, name in checks[1:]:
        reason = reason.when(cond, F.lit(name))
    return reason


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good distinct rows, bad rows with ``reason``) of a player-row table."""
    tagged = rows.withColumn("reason", first_failed_check())
    good = distinct_rows(tagged.where(F.col("reason").isNull()).drop("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def parse_feed(feed: DataFrame) -> DataFrame:
    """The feed with ``start`` as a UTC instant, null where the text is unreadable."""
    return feed.withColumn("start", parse_offset_timestamp(F.col("event_start")))


def latest_results(parsed: DataFrame) -> DataFrame:
    """Per game, the decided row received last (ties: larger trimmed winner).

    A grouped ``max`` over a struct is combined on the map side, so the many
    resends of one game never have to sit in a single task together.
    """
    decided = parsed.where(F.col("start").isNotNull() & has_text("winner"))
    best = decided.groupBy("game_id").agg(
        F.max(F.struct("received_at", strip_surrounding("winner").alias("winner"),
                       "start")).alias("_b"))
    return best.select("game_id", F.col("_b.start").alias("event_start"),
                       F.col("_b.winner").alias("winner"),
                       F.col("_b.received_at").alias("received_at"))
