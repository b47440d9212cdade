"""How far graded picks can be trusted: hits against stated confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import has_text

BAND_WIDTH = 10


def pick_scorecard(picks: DataFrame) -> DataFrame:
    """Per month and confidence band, per month, per band and overall: how often picks hit.

    ``picks`` has event_start, game_winner, probability in percent and winner. Picks
    without a winner, start or probability are left out. ``month`` is null over all months, and ``band``,
    the lower end of ten percentage points, over all bands. ``confidence`` is the mean stated
    chance and ``brier`` its mean squared error, 0 for perfect picks.
    """
    hit = F.coalesce(F.lower("game_winner") == F.lower("winner"), F.lit(False)).cast("int")
    stated = F.col("probability") / 100
    # Groups are summed up once; the totals come from their few rows.
    groups = (picks.where(has_text("winner"))
              .groupBy(F.trunc(F.to_utc_timestamp("event_start", F.current_timezone()), "month").alias("month"),
                       (F.floor(F.col("probability") / BAND_WIDTH) * BAND_WIDTH).cast("int").alias("band"))
              .agg(F.count("*").alias("picks"), F.sum(hit).alias("hits"), F.sum(stated).alias("stated"),
                   F.sum((stated - hit) * (stated - hit)).alias("error")))
    totals = groups.where("month is not null and band is not null").cube("month", "band").agg(
        *[F.sum(name).alias(name) for name in ("picks", "hits", "stated", "error")])
    return totals.where("picks > 0").select(
        "month", "band", "picks", "hits", (F.col("hits") / F.col("picks")).alias("hit_rate"),
        (F.col("stated") / F.col("picks")).alias("confidence"), (F.col("error") / F.col("picks")).alias("brier"))
