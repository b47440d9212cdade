"""Jobs over the player-per-game table: flags, filters, lookups, searches and
the two leave-one-out backtests. Each job reads the tables under ``data_dir``
and returns a DataFrame with the columns its docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import dates as D
from courtside.operators import games as g
from courtside.operators import heuristics as h
from courtside.operators import search as s
from courtside.operators.ordering import number_rows, page
from courtside.plans import params as P
from courtside.sources.tables import read_table, scan_appearances
from courtside.session import table_path

ROW_COLUMNS = ("game_id", "player_id", "team_name", "event_start")


def win_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, player_id, is_home, won: 1 when the row's side won."""
    return g.win_flag(scan_appearances(spark, data_dir))


def signed_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, player_id, is_home, result: +1 for a win of the row's side, else -1."""
    return g.signed_result(scan_appearances(spark, data_dir))


def side_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, player_id, is_home, points of the row's own side."""
    return g.side_points(scan_appearances(spark, data_dir))


def history_window(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                   days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Player rows strictly inside the look-back window before the cut."""
    return g.history_window(scan_appearances(spark, data_dir), cut, days).select(*ROW_COLUMNS)


def history_before(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT) -> DataFrame:
    """Player rows strictly before the cut."""
    return g.history_before(scan_appearances(spark, data_dir), cut).select(*ROW_COLUMNS)


def upcoming_games(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                   horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """Games after the cut within the horizon, one row per game."""
    return g.upcoming_games(scan_appearances(spark, data_dir), cut, horizon_days)


def horizon_edge(spark: SparkSession, data_dir: str, now=P.SCORING_CUT,
                 horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """Games that entered the scoring horizon during the last day."""
    return g.horizon_edge(scan_appearances(spark, data_dir), now, horizon_days)


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """team, game_id, player_id, team_name, is_home for every team's games."""
    return g.team_games(scan_appearances(spark, data_dir))


def decided_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, winner, loser, event_start of games with a real winner."""
    return g.decided_games(scan_appearances(spark, data_dir))


def game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with result, teams, points, division and gender."""
    return g.game_facts(scan_appearances(spark, data_dir))


def rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, team_name, sorted distinct players."""
    return g.rosters(scan_appearances(spark, data_dir))


def player_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_id, team_name, last_game_id, last_start, games."""
    return g.player_teams(scan_appearances(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """teams, players, and games with a home-side row."""
    return g.dataset_profile(scan_appearances(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, player_id, rows, distinct_rows of null or repeated keys."""
    return g.key_audit(scan_appearances(spark, data_dir))


def top_n_rows(spark: SparkSession, data_dir: str, n: int = P.TOP_N) -> DataFrame:
    """The first n player rows in game then player order."""
    return g.top_n_rows(scan_appearances(spark, data_dir), n)


def games_on_date(spark: SparkSession, data_dir: str, day=P.SEARCH_DAY) -> DataFrame:
    """Games whose tournament starts on the UTC day."""
    return g.games_on_date(scan_appearances(spark, data_dir), day)


def tournaments_on_date(spark: SparkSession, data_dir: str, day=P.SEARCH_DAY) -> DataFrame:
    """Distinct tournaments starting on the UTC day."""
    return g.tournaments_on_date(scan_appearances(spark, data_dir), day)


def tournament_games(spark: SparkSession, data_dir: str, event_name: str = P.SEARCH_EVENT,
                     day=P.SEARCH_DAY) -> DataFrame:
    """All games of one tournament and start day, with the winner as spelled."""
    return g.tournament_games(scan_appearances(spark, data_dir), event_name, day)


def fixtures_by_date(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                     horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """pos, game_id, event_start of upcoming games in start order."""
    games = g.upcoming_games(scan_appearances(spark, data_dir), cut, horizon_days)
    return number_rows(games.select("game_id", "event_start"),
                       ["event_start", "game_id"]).select("pos", "game_id", "event_start")


def result_page(spark: SparkSession, data_dir: str, index: int = P.PAGE_INDEX,
                size: int = P.PAGE_SIZE) -> DataFrame:
    """One page of the ordered fixture list."""
    return page(fixtures_by_date(spark, data_dir), index, size)


def search_game_id(spark: SparkSession, data_dir: str, prefix: str = P.GAME_ID_PREFIX) -> DataFrame:
    return s.search_game_id(scan_appearances(spark, data_dir), prefix)


def search_tournament(spark: SparkSession, data_dir: str,
                      prefix: str = P.TOURNAMENT_PREFIX) -> DataFrame:
    return s.search_tournament(scan_appearances(spark, data_dir), prefix)


def search_team(spark: SparkSession, data_dir: str, prefix: str = P.TEAM_PREFIX) -> DataFrame:
    return s.search_team(scan_appearances(spark, data_dir), prefix)


def cut_date_bounds(spark: SparkSession, data_dir: str,
                    lookback_days: int = P.LOOKBACK_DAYS,
                    horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """Bounds for every typed cut date; unreadable texts give nulls."""
    return D.cut_date_bounds(read_table(spark, data_dir, "cut_dates"), lookback_days,
                             horizon_days)


def snapshot_recent_games(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                          days: int = P.RECENT_DAYS) -> DataFrame:
    """Writes one row per game of the last ``days`` before the cut, reads it back."""
    games = g.recent_games(scan_appearances(spark, data_dir), cut, days)
    path = table_path(spark, "recent_games", data_dir, str(cut), str(days))
    games.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_id, game_id, team_name, loo ranking points and net_loo wins."""
    return h.leave_one_out(scan_appearances(spark, data_dir))


def pick_top_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, pick, score under the ranking heuristic."""
    return h.ranking_picks(scan_appearances(spark, data_dir))


def pick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ratios of the ranking heuristic's picks."""
    rows = scan_appearances(spark, data_dir)
    return h.pick_metrics(h.grade_picks(h.ranking_picks(rows), g.game_facts(rows)))


def net_wins_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic A: leave-one-out net wins; games, hits and five ratios."""
    return h.net_wins_backtest(scan_appearances(spark, data_dir))


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic B: leave-one-out ranking points; games, hits and five ratios."""
    return h.ranking_backtest(scan_appearances(spark, data_dir))



def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with its game-level columns."""
    return g.distinct_games(scan_appearances(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, event_start text and its UTC instant for every result-feed row;
    text that is not a full offset timestamp gives null."""
    feed = read_table(spark, data_dir, "result_feed", ["game_id", "event_start"])
    return feed.select("game_id", "event_start",
                       D.parse_offset_timestamp(F.col("event_start")).alias("event_start_utc"))


def grade_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, pick, winner, hit of the ranking heuristic's pick per game;
    a game with no winner is a miss."""
    rows = scan_appearances(spark, data_dir)
    return h.grade_picks(h.ranking_picks(rows), g.game_facts(rows))
