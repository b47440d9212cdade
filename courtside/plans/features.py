"""Feature and training-set jobs.

Training features look back from ``cut`` over ``days``; scoring features look
ahead from ``cut`` over ``horizon_days`` while their records still come from
the look-back window before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import zero_fill_array
from courtside.operators import cards as c
from courtside.operators import features as f
from courtside.operators import games as g
from courtside.operators import timeline
from courtside.operators import training as t
from courtside.operators.ordering import number_rows
from courtside.plans import params as P
from courtside.session import checkpointed
from courtside.sources.tables import read_table, scan_appearances


def _window(spark, data_dir, cut, days):
    return g.history_window(scan_appearances(spark, data_dir), cut, days)


def team_record(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Record, season record and tournaments per home or away name in the window."""
    return f.team_record(_window(spark, data_dir, cut, days))


def tournaments_played(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                       days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Distinct tournaments per team (by side name and by row team name)."""
    return f.tournaments_played(_window(spark, data_dir, cut, days))


def games_per_tournament(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT) -> DataFrame:
    """Mean distinct games per tournament entered, before the cut."""
    rows = g.history_before(scan_appearances(spark, data_dir), cut)
    return f.per_tournament(rows).select("team_name", "games_per_tournament")


def wins_per_tournament(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT) -> DataFrame:
    """Mean wins over tournaments with at least one win, before the cut."""
    rows = g.history_before(scan_appearances(spark, data_dir), cut)
    return f.per_tournament(rows).select("team_name", "wins_per_tournament")


def points_per_result(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT) -> DataFrame:
    """Own points in wins and losses, halved over home and away, before the cut."""
    return f.points_per_result(g.history_before(scan_appearances(spark, data_dir), cut))


def core_players(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                 days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """team_name, rank, player_id, rows, ranking_points of each team's core four."""
    window = _window(spark, data_dir, cut, days).where(F.col("team_name").isNotNull())
    return f.core_players(f.latest_rows(window)).select(
        "team_name", F.col("rank").cast("int").alias("rank"), "player_id", "rows",
        "ranking_points")


def latest_appearances(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT) -> DataFrame:
    """Each team's rows at its latest start before the cut."""
    rows = g.history_before(scan_appearances(spark, data_dir), cut) \
        .where(F.col("team_name").isNotNull())
    return f.latest_rows(rows).select("team_name", "game_id", "player_id", "event_start",
                                      "ranking_points")


def player_ranking_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking per player from the whole table, ignoring cut dates."""
    return c.player_ranking_lookup(scan_appearances(spark, data_dir))


def game_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per game and side with team name and ranking."""
    return c.game_roster(scan_appearances(spark, data_dir)).select(
        "game_id", "is_home", "player_id", "team_name", "ranking_points")


def player_ranking_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game side, one-entry maps from full name to ranking."""
    return c.player_ranking_lists(scan_appearances(spark, data_dir))


def fixture_cards(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                  horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """Player lists, rankings and totals of both sides of every upcoming game."""
    rows = scan_appearances(spark, data_dir)
    horizon = g.in_horizon(rows, cut, horizon_days)
    return c.fixture_cards(horizon, g.upcoming_games(rows, cut, horizon_days))


def team_form(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
              days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Six training features per team over the look-back window."""
    return f.team_form(_window(spark, data_dir, cut, days))


def team_form_variants(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                       days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Team form with the row-weighted and both-sides rankings."""
    window = _window(spark, data_dir, cut, days)
    out = None
    for variant in ("row_weighted", "both_sides"):
        v = f.team_form(window, roster=variant).select(F.lit(variant).alias("variant"), "*")
        out = v if out is None else out.unionByName(v)
    return out


def team_career(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT) -> DataFrame:
    """Eleven all-time features per team before the cut.

    The game table of the rows before the cut feeds three aggregates, so it
    is built once and staged instead of being aggregated from the rows three
    times.
    """
    rows = scan_appearances(spark, data_dir)
    games = checkpointed(spark, f.window_games(g.history_before(rows, cut)))
    return f.team_career(rows, cut, games)


def fixture_form_table(rows: DataFrame, cut, days: int, horizon_days: int) -> DataFrame:
    window = g.history_window(rows, cut, days)
    horizon = g.in_horizon(rows, cut, horizon_days)
    return f.fixture_form(window, horizon, g.upcoming_games(rows, cut, horizon_days))


def fixture_form(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                 days: int = P.LOOKBACK_DAYS, horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """Six scoring features per upcoming game and side."""
    return fixture_form_table(scan_appearances(spark, data_dir), cut, days, horizon_days)


def drop_zero_difference(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                         days: int = P.LOOKBACK_DAYS,
                         horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """Upcoming games whose home-minus-away difference is not all zero."""
    form = fixture_form_table(scan_appearances(spark, data_dir), cut, days, horizon_days)
    return f.side_difference(form).where(F.exists("diff", lambda x: x != 0))


def attached_features(rows: DataFrame, cut, days: int) -> DataFrame:
    window = g.history_window(rows, cut, days)
    return t.attach_team_features(window, f.team_form(window))


def attach_team_features(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                         days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Winner and loser form vectors of every decided window game."""
    return attached_features(scan_appearances(spark, data_dir), cut, days)


def difference_pairs_table(rows: DataFrame, cut, days: int) -> DataFrame:
    return t.difference_pairs(attached_features(rows, cut, days))


def difference_pairs(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                     days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Two mirrored difference rows per decided window game."""
    return difference_pairs_table(scan_appearances(spark, data_dir), cut, days)


def concatenated_pairs(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                       days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Two mirrored twelve-wide rows per decided window game."""
    return t.concatenated_pairs(attached_features(scan_appearances(spark, data_dir), cut, days))


def active_teams(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                 days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Names that won or lost a decided window game."""
    return t.active_teams(_window(spark, data_dir, cut, days))


def labelled_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """pos, game_id, team_name, players, label of every decided game side."""
    sides = t.labelled_sides(scan_appearances(spark, data_dir))
    return number_rows(sides, ["game_id", "team_name"]).select(
        "pos", "game_id", "team_name", "players", "label")


def opponent_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every side paired with the other sides of its game."""
    return t.opponent_rosters(g.rosters(scan_appearances(spark, data_dir)))


def matchup_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity tokens of every decided game side."""
    return t.matchup_tokens(scan_appearances(spark, data_dir))


def hashed_features(spark: SparkSession, data_dir: str, width: int = 2 ** 20) -> DataFrame:
    """Non-zero slots and total count of each side's hashed token vector."""
    hashed = t.hashed_features(t.matchup_tokens(scan_appearances(spark, data_dir)), width)
    return hashed.select("game_id", "team_name", "label",
                         *t.vector_counts(F.col("features")))


def fourier_features(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                     days: int = P.LOOKBACK_DAYS, components: int = 100,
                     gamma: float = 1.0, seed: int = 7) -> DataFrame:
    """Random cosine features of the dense difference set."""
    pairs = difference_pairs(spark, data_dir, cut, days)
    return t.fourier_features(pairs, len(f.FORM), components, gamma, seed)


def assign_folds(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                 days: int = P.LOOKBACK_DAYS, k: int = 10) -> DataFrame:
    """game_id, label, fold of the difference set."""
    return t.assign_folds(difference_pairs(spark, data_dir, cut, days), k) \
        .select("game_id", "label", "fold")


def class_balance(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                  days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """Training rows per label."""
    return t.class_balance(difference_pairs(spark, data_dir, cut, days))


def cap_training_set(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                     days: int = P.LOOKBACK_DAYS, games: int = 15000) -> DataFrame:
    """The rows of the first ``games`` game ids of the difference set."""
    return t.cap_training_set(difference_pairs(spark, data_dir, cut, days), games)


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_id, games, net_wins, ranking_total over all of a player's games."""
    return f.player_totals(scan_appearances(spark, data_dir))


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, team_name, net_wins_score, ranking_score: the side scores the
    heuristics compare, summed over the side's distinct players."""
    return f.team_scores(scan_appearances(spark, data_dir))


def current_season(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                   days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """team_name, team_season, overall_season over the look-back window."""
    return f.current_season(_window(spark, data_dir, cut, days))


def season_record(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                  days: int = P.LOOKBACK_DAYS, season_scope: str = "global") -> DataFrame:
    """team_name, season_wins, season_losses, season_tournaments in the window."""
    return f.season_record(_window(spark, data_dir, cut, days), season_scope)


def roster_ranking_mean(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                        days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """team_name, ranking_mean of the core players at the team's latest start."""
    return f.roster_ranking_mean(_window(spark, data_dir, cut, days))


def appearance_ranking_mean(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                            days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """team_name, ranking_mean over every row at the team's latest start."""
    return f.appearance_ranking_mean(_window(spark, data_dir, cut, days))


def roster_ranking_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, team_name, ranking_total of each side's rows."""
    return f.roster_ranking_sum(scan_appearances(spark, data_dir))


def core_player_details(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                        days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """team_name, player_id, first_name, last_name, ranking_points of core players."""
    return f.core_player_details(_window(spark, data_dir, cut, days))


def zero_fill(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
              days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """request_id, team_a, team_b and both teams' six form values for every
    requested pairing; an unknown or null name, or a NaN value, gives 0."""
    window = _window(spark, data_dir, cut, days)
    vecs = t.form_array(f.team_form(window, season_scope="team"))
    requests = read_table(spark, data_dir, "matchup_requests")
    a = vecs.select(F.col("team_name").alias("team_a"), F.col("vec").alias("_a"))
    b = vecs.select(F.col("team_name").alias("team_b"), F.col("vec").alias("_b"))
    joined = requests.join(a, "team_a", "left").join(b, "team_b", "left")
    return joined.select("request_id", "team_a", "team_b",
                         zero_fill_array(F.coalesce("_a", t.zeros())).alias("team_a_form"),
                         zero_fill_array(F.coalesce("_b", t.zeros())).alias("team_b_form"))


def feature_difference(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                       days: int = P.LOOKBACK_DAYS,
                       horizon_days: int = P.HORIZON_DAYS) -> DataFrame:
    """game_id, diff: home-minus-away scoring features of every upcoming game."""
    form = fixture_form_table(scan_appearances(spark, data_dir), cut, days, horizon_days)
    return f.side_difference(form)


def point_in_time_features(spark: SparkSession, data_dir: str, days: int = P.LOOKBACK_DAYS) -> DataFrame:
    """game_id, event_start, home_features, away_features, home_won of every game with
    a result. The features are both teams' form before the game, so a model trained on
    them never sees the result it predicts."""
    return timeline.point_in_time_features(scan_appearances(spark, data_dir), days)
