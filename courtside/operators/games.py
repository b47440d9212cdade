"""Row flags, time filters and game-level views of the player-per-game table.

Time bounds are UTC instants computed once on the driver, so Catalyst sees
literal comparisons on ``event_start`` and pushes them into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import (
    days_from, has_text, instant, side_points_col, signed_result_col, to_utc,
    win_flag_col)
from courtside.operators.repeats import split_repeats

GAME_COLUMNS = ("event_start", "event_name", "season", "home_team", "away_team",
                "winner", "loser", "won_by", "home_points", "away_points",
                "division_name", "division_gender")


def win_flag(rows: DataFrame) -> DataFrame:
    """1 when the row's side won the game, else 0 (``won_by`` compared exactly)."""
    return rows.select("game_id", "player_id", "is_home", win_flag_col().alias("won"))


def signed_result(rows: DataFrame) -> DataFrame:
    """+1 when the row's side won, else -1: undecided games count against both."""
    return rows.select("game_id", "player_id", "is_home",
                       signed_result_col().alias("result"))


def side_points(rows: DataFrame) -> DataFrame:
    """Points scored by the row's own side."""
    return rows.select("game_id", "player_id", "is_home",
                       side_points_col().cast("smallint").alias("points"))


def history_window(rows: DataFrame, cut, days: int = 365) -> DataFrame:
    """Rows with ``cut - days < event_start < cut``; both bounds are open."""
    return rows.where((F.col("event_start") > instant(days_from(cut, -days)))
                      & (F.col("event_start") < instant(cut)))


def history_before(rows: DataFrame, cut) -> DataFrame:
    """Rows strictly before the cut."""
    return rows.where(F.col("event_start") < instant(cut))


def in_horizon(rows: DataFrame, cut, horizon_days: int | None = 92) -> DataFrame:
    """Rows with ``cut < event_start <= cut + horizon``; no upper bound if None."""
    cond = F.col("event_start") > instant(cut)
    if horizon_days is not None:
        cond = cond & (F.col("event_start") <= instant(days_from(cut, horizon_days)))
    return rows.where(cond)


def distinct_games(rows: DataFrame, columns=GAME_COLUMNS) -> DataFrame:
    """One row per game; game-level columns agree across a game's rows.

    A grouped ``max`` per column is deterministic and aggregates partially on
    the map side, so a game's rows never have to meet before the shuffle.
    """
    return rows.groupBy("game_id").agg(*[F.max(c).alias(c) for c in columns])


def upcoming_games(rows: DataFrame, cut, horizon_days: int | None = 92) -> DataFrame:
    """Games after the cut and within the horizon, one row per game."""
    return distinct_games(in_horizon(rows, cut, horizon_days),
                          ("event_start", "event_name", "home_team", "away_team",
                           "division_name", "division_gender"))


def horizon_edge(rows: DataFrame, now, horizon_days: int = 92) -> DataFrame:
    """Games that entered the horizon during the last day: (now+h-1, now+h]."""
    lo, hi = days_from(now, horizon_days - 1), days_from(now, horizon_days)
    return distinct_games(
        rows.where((F.col("event_start") > instant(lo)) & (F.col("event_start") <= instant(hi))),
        ("event_start", "home_team", "away_team"))


def team_games(rows: DataFrame) -> DataFrame:
    """For every team, the rows of both sides of the games where it is home or away."""
    return (rows.select(F.explode(F.array_distinct(F.array("home_team", "away_team")))
                        .alias("team"), "game_id", "player_id", "team_name", "is_home")
            .where(F.col("team").isNotNull()))


def decided_games(rows: DataFrame) -> DataFrame:
    """Games whose winner holds a non-white-space character, winner as spelled."""
    return distinct_games(rows.where(has_text("winner")), ("winner", "loser", "event_start"))


def game_facts(rows: DataFrame) -> DataFrame:
    """One row per game: result, teams, points, division and gender."""
    return distinct_games(rows, ("winner", "loser", "home_team", "away_team", "home_points",
                                 "away_points", "division_name", "division_gender",
                                 "event_start"))


def recent_games(rows: DataFrame, cut, days: int = 1000) -> DataFrame:
    """One row per game of the ``days`` before the cut (both bounds open)."""
    return distinct_games(history_window(rows, cut, days),
                          ("event_start", "event_name", "home_team", "away_team", "winner",
                           "loser", "won_by", "home_points", "away_points"))


def day_bounds(day):
    start = to_utc(day)
    return start, days_from(start, 1)


def on_day(rows: DataFrame, day) -> DataFrame:
    """Rows whose tournament starts on a UTC calendar day (a pushed-down range)."""
    lo, hi = day_bounds(day)
    return rows.where((F.col("event_start") >= instant(lo)) & (F.col("event_start") < instant(hi)))


def games_on_date(rows: DataFrame, day) -> DataFrame:
    return distinct_games(on_day(rows, day), ("event_name", "event_start", "home_team",
                                              "away_team"))


def tournaments_on_date(rows: DataFrame, day) -> DataFrame:
    return on_day(rows, day).select("event_name").distinct()


def tournament_games(rows: DataFrame, event_name: str, day) -> DataFrame:
    """All games of one tournament name (exact) starting on one UTC day."""
    return distinct_games(on_day(rows, day).where(F.col("event_name") == event_name),
                          ("event_start", "home_team", "away_team", "winner"))


def rosters(rows: DataFrame) -> DataFrame:
    """Sorted distinct players per game and exact team name."""
    return (rows.groupBy("game_id", "team_name")
            .agg(F.sort_array(F.collect_set("player_id")).alias("players")))


def player_teams(rows: DataFrame) -> DataFrame:
    """Teams each player played for, with the last game seen and distinct games."""
    per_game = (rows.groupBy("player_id", "team_name", "game_id")
                .agg(F.max("event_start").alias("event_start")))
    return (per_game.groupBy("player_id", "team_name")
            .agg(F.max(F.struct("event_start", "game_id")).alias("_last"),
                 F.count(F.lit(1)).alias("games"))
            .select("player_id", "team_name", F.col("_last.game_id").alias("last_game_id"),
                    F.col("_last.event_start").alias("last_start"), "games"))


def dataset_profile(rows: DataFrame) -> DataFrame:
    """Distinct teams, players, and games that have a home-side row."""
    return rows.agg(
        F.countDistinct("team_name").alias("teams"),
        F.countDistinct("player_id").alias("players"),
        F.countDistinct(F.when(F.col("is_home") == 1, F.col("game_id"))).alias("games"))


def key_audit(rows: DataFrame, keys=("game_id", "player_id")) -> DataFrame:
    """Key values that are null in a part or occur on more than one row.

    Rows whose key is whole and occurs once are left out first. The others are
    collapsed to distinct rows with their multiplicity, which aggregates
    partially and bounds every later group by distinct content.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    single, several = split_repeats(rows, keys)
    distinct_rows = (several.unionByName(single.where(null_key))
                     .groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (distinct_rows.groupBy(*keys)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where((F.col("rows") > 1) | null_key))


def top_n_rows(rows: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` player rows in game and player order; may split a game."""
    return (rows.select("game_id", "player_id", "is_home", "team_name")
            .orderBy(F.col("game_id").asc_nulls_first(), F.col("player_id").asc_nulls_first(),
                     F.col("is_home").desc_nulls_last(), F.col("team_name").asc_nulls_first())
            .limit(n))
