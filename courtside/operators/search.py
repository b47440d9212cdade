"""Prefix searches over games, tournaments and teams.

Both the typed prefix and the searched names are lower-cased and stripped of
leading Unicode white space (tabs included) before a ``startswith`` test, so
the match runs as a built-in expression over every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import starts_with_prefix
from courtside.operators.games import distinct_games


def search_game_id(rows: DataFrame, prefix: str) -> DataFrame:
    """Games whose id starts with the prefix; a null id never matches."""
    return distinct_games(rows.where(starts_with_prefix("game_id", prefix)),
                          ("event_start", "home_team", "away_team"))


def search_tournament(rows: DataFrame, prefix: str) -> DataFrame:
    """Tournaments (name and start) whose name starts with the prefix."""
    return (rows.where(starts_with_prefix("event_name", prefix))
            .groupBy("event_name", "event_start")
            .agg(F.countDistinct("game_id").alias("games")))


def search_team(rows: DataFrame, prefix: str) -> DataFrame:
    """Games where either team starts with the prefix, and which side matched."""
    home = starts_with_prefix("home_team", prefix)
    away = starts_with_prefix("away_team", prefix)
    games = distinct_games(rows.where(home | away), ("home_team", "away_team"))
    h = starts_with_prefix("home_team", prefix)
    a = starts_with_prefix("away_team", prefix)
    return games.withColumn(
        "matched_side", F.when(h & a, "both").when(h, "home").otherwise("away"))
