"""Stored predictions: keyed replacement, pending selection, grading and patches.

A prediction record has thirteen fields (``RECORD``). Records are keyed by
``game_id``; every update is a DataFrame merge on that key, so a store of any
size is rewritten by one shuffle join, never record by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import has_text, instant, to_utc, days_from

# Stored before a game is played, in place of the winner.
NOT_PLAYED = "Not played yet"

RECORD = ("game_id", "team_a", "team_b", "game_winner", "probability", "actual_winner",
          "game_date", "tournament_name", "team_a_players_ranks", "team_a_ranking_points",
          "team_b_players_ranks", "team_b_ranking_points", "prediction_correct")

PENDING_MODES = ("all", "blank_or_sentinel", "sentinel", "missing")


def latest_per_game(batches: DataFrame, order: str = "scored_at") -> DataFrame:
    """The record of each game from its latest scoring run (one record per run).

    ``max_by`` is combined on the map side, so a game scored in many runs
    never gathers all its rows in one task.
    """
    best = batches.groupBy("game_id").agg(
        F.max_by(F.struct(*[c for c in RECORD if c != "game_id"]), F.col(order)).alias("_b"))
    return best.select("game_id", *[F.col(f"_b.{c}").alias(c) for c in RECORD
                                    if c != "game_id"])


def upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored records with every game in ``new`` replaced whole (or inserted)."""
    keep = stored.select(*RECORD).join(new.select("game_id"), "game_id", "left_anti")
    return keep.unionByName(new.select(*RECORD))


def week_back_midnight(now, days: int = 7):
    """Midnight UTC of the day ``days`` before ``now``."""
    back = days_from(now, -days)
    return back.replace(hour=0, minute=0, second=0, microsecond=0)


def pending_predictions(stored: DataFrame, now, mode: str = "all", days: int = 7) -> DataFrame:
    """Predictions of games in (midnight of now - days, now) that may need a result.

    ``all`` takes every one (corrected results are picked up too); the other
    modes narrow to a blank or sentinel winner, the exact sentinel, or none.
    """
    if mode not in PENDING_MODES:
        raise ValueError(f"unknown mode {mode!r}; known: {', '.join(PENDING_MODES)}")
    lo, hi = week_back_midnight(now, days), to_utc(now)
    out = stored.where((F.col("game_date") > instant(lo)) & (F.col("game_date") < instant(hi)))
    actual = F.col("actual_winner")
    if mode == "blank_or_sentinel":
        out = out.where(~has_text(actual) | (actual == NOT_PLAYED))
    elif mode == "sentinel":
        out = out.where(actual == NOT_PLAYED)
    elif mode == "missing":
        out = out.where(actual.isNull())
    return out


def winners_for_games(games: DataFrame, ids: DataFrame, lo, hi) -> DataFrame:
    """game_id, winner of decided games among ``ids`` with lo < start < hi."""
    decided = games.where(has_text("winner") & (F.col("event_start") > instant(lo))
                          & (F.col("event_start") < instant(hi)))
    return decided.join(ids.select("game_id").distinct(), "game_id", "left_semi") \
        .select("game_id", "winner")


def same_team(a: Column, b: Column, ignore_case: bool = True) -> Column:
    return F.lower(a) == F.lower(b) if ignore_case else a == b


def grade_predictions(pending: DataFrame, winners: DataFrame,
                      ignore_case: bool = True) -> DataFrame:
    """Patch rows: game_id, actual_winner and whether the stored pick was right."""
    joined = pending.select("game_id", "game_winner").join(winners, "game_id")
    return joined.select("game_id", F.col("winner").alias("actual_winner"),
                         same_team(F.col("game_winner"), F.col("winner"), ignore_case)
                         .alias("prediction_correct"))


def patch_predictions(stored: DataFrame, patch: DataFrame) -> DataFrame:
    """Stored records with only ``actual_winner`` and ``prediction_correct``
    taken from ``patch``; games absent from the store are not inserted."""
    p = patch.select("game_id", F.col("actual_winner").alias("_aw"),
                     F.col("prediction_correct").alias("_pc"))
    joined = stored.join(p, "game_id", "left")
    patched = {"actual_winner": F.when(F.col("_aw").isNotNull(), F.col("_aw"))
               .otherwise(F.col("actual_winner")),
               "prediction_correct": F.when(F.col("_aw").isNotNull(), F.col("_pc"))
               .otherwise(F.col("prediction_correct"))}
    return joined.select(*[patched.get(c, F.col(c)).alias(c) for c in RECORD])


def prediction_status(scored: DataFrame, now) -> DataFrame:
    """actual_winner and prediction_correct of freshly scored games.

    A game not started yet (``game_date >= now``) gets the sentinel and no
    verdict; a started one gets its winner and an exact comparison, so a blank
    winner counts as a wrong pick.
    """
    future = F.col("game_date") >= instant(now)
    return scored.withColumn("actual_winner", F.when(future, F.lit(NOT_PLAYED))
                             .otherwise(F.col("winner"))) \
        .withColumn("prediction_correct", F.when(future, F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce(F.col("game_winner") == F.col("winner"),
                                          F.lit(False))))


def prediction_documents(records: DataFrame) -> DataFrame:
    """game_id and the JSON document of each record, dates in ISO form.

    ``to_json`` leaves out null fields, so an ungraded record has no verdict.
    """
    fields = [F.date_format("game_date", "yyyy-MM-dd'T'HH:mm:ss").alias("game_date")
              if c == "game_date" else F.col(c) for c in RECORD]
    return records.select("game_id", F.to_json(F.struct(*fields)).alias("document"))
