"""One name for all spellings of a team.

Spellings that differ only in case or in trailing spaces are the same team, as in a
database with a case-insensitive collation. Jobs that match names exactly then see
whole teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import has_text

NAME_COLUMNS = ("team_name", "home_team", "away_team", "winner", "loser")


def team_spellings(rows: DataFrame) -> DataFrame:
    """Each distinct ``spelling`` with its ``team`` and the ``games`` it occurs in.

    A team goes by the spelling that is the home or away team of the most games, the
    smallest one if several are.
    """
    names = F.array(*(F.struct(F.col(name).alias("spelling"), F.lit(name in ("home_team", "away_team")).alias("plays"))
                      for name in NAME_COLUMNS))
    seen = (rows.select("game_id", F.explode(names).alias("name")).where(has_text("name.spelling"))
            .groupBy("name.spelling", "game_id").agg(F.max("name.plays").alias("plays")))
    counted = seen.groupBy("spelling").agg(
        F.count("game_id").alias("games"), F.count(F.when(F.col("plays"), F.col("game_id"))).alias("played"))
    same = Window.partitionBy(F.rtrim(F.lower("spelling")))
    best = F.min(F.struct(-F.col("played"), F.col("spelling"))).over(same)
    return counted.select("spelling", best["spelling"].alias("team"), "games")


def unify(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """``rows`` with each name replaced by its team; nulls and blanks stay."""
    changed = spellings.where("spelling != team")
    columns = rows.columns
    for name in NAME_COLUMNS:
        new = changed.select(F.col("spelling").alias(name), F.col("team").alias("_team"))
        rows = (rows.join(new, name, "left").withColumn(name, F.coalesce("_team", name)).drop("_team"))
    return rows.select(columns)
