"""Daily prediction and result jobs over one store of prediction records.

``predict_upcoming`` scores every game in the horizon and stores the records;
``reconcile_results`` writes last week's real winners onto stored records;
``upsert_predictions`` folds the scoring runs into the store. Jobs that are
given the same ``store`` build on each other. Without one, a job starts from
the ``predictions`` table in a store of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import instant, settled
from courtside.models.form_model import FormModel
from courtside.operators import cards as c
from courtside.operators import features as f
from courtside.operators import games as g
from courtside.operators import ingest as i
from courtside.operators import predictions as p
from courtside.plans import learning as L
from courtside.plans import params as P
from courtside.session import run_path, table_path
from courtside.sources.record_store import RecordStore
from courtside.sources.tables import PREDICTIONS_SCHEMA, read_table, scan_appearances


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions").select(*p.RECORD)


def open_store(spark: SparkSession, path: str) -> RecordStore:
    """The store of prediction records at ``path``, which all daily jobs share."""
    return RecordStore(spark, path, PREDICTIONS_SCHEMA)


def store_of_table(spark: SparkSession, data_dir: str) -> RecordStore:
    """A new store that holds the records of the ``predictions`` table."""
    store = open_store(spark, run_path(spark, "predictions"))
    store.upsert(stored_predictions(spark, data_dir))
    return store


def upsert_predictions(spark: SparkSession, data_dir: str, store: RecordStore | None = None) -> DataFrame:
    """The store with each game's latest scoring run replacing its record."""
    store = store or store_of_table(spark, data_dir)
    store.upsert(p.latest_per_game(read_table(spark, data_dir, "prediction_batches")))
    return store.read()


def pending_predictions(spark: SparkSession, data_dir: str, now=P.SCORING_CUT,
                        mode: str = "all", days: int = 7) -> DataFrame:
    """Stored records of last week's games that a result update looks at."""
    return p.pending_predictions(stored_predictions(spark, data_dir), now, mode, days)


def decided_last_week(spark: SparkSession, data_dir: str, now, days: int) -> DataFrame:
    """Decided games of the last ``days`` days; the scan reads only their rows."""
    rows = scan_appearances(spark, data_dir, ["game_id", "winner", "loser", "event_start"])
    return g.decided_games(rows.where((F.col("event_start") > instant(p.week_back_midnight(now, days)))
                                      & (F.col("event_start") < instant(now))))


def reconcile_results(spark: SparkSession, data_dir: str, now=P.SCORING_CUT, mode: str = "all",
                      days: int = 7, store: RecordStore | None = None) -> DataFrame:
    """The store with real winners and verdicts of last week's games patched in."""
    store = store or store_of_table(spark, data_dir)
    pending = p.pending_predictions(store.read(), now, mode, days)
    games = decided_last_week(spark, data_dir, now, days)
    winners = p.winners_for_games(games, pending, p.week_back_midnight(now, days), now)
    store.patch(p.grade_predictions(pending, winners))
    return store.read()


def score_with(model: FormModel, window: DataFrame, game_rows: DataFrame, games: DataFrame,
               status_at) -> DataFrame:
    """Records of ``games`` (one row per game, from ``game_rows``) scored by ``model``.

    Form comes from ``window``; each game's own roster gives its ranking. A
    game starting at or after ``status_at`` is not played yet, an earlier one
    carries its real winner and verdict. Games whose difference is all zero
    are not scored.
    """
    diff = f.side_difference(f.fixture_form(window, game_rows, games)) \
        .where(F.exists("diff", lambda x: x != 0))
    fixtures = games.select("game_id", F.col("home_team").alias("team_a"),
                            F.col("away_team").alias("team_b"),
                            F.col("event_start").alias("game_date"),
                            F.col("event_name").alias("tournament_name"))
    facts = g.distinct_games(game_rows, ("winner",))
    scored = L.score_pairs(model, diff.join(fixtures, "game_id"), "team_a", "team_b") \
        .join(facts, "game_id", "left")
    return with_rosters(p.prediction_status(scored, status_at), game_rows)


def with_rosters(scored: DataFrame, game_rows: DataFrame) -> DataFrame:
    """The 13-field records of scored games, with each side's ranking list and
    total; an empty side gives an empty list and 0."""
    lists = c.player_ranking_lists(game_rows)
    totals = game_rows.groupBy("game_id", "is_home").agg(
        settled(F.sum("ranking_points")).alias("_t"))
    side = lists.join(totals, ["game_id", "is_home"], "left")
    home = side.where("is_home = 1").select("game_id", F.col("ranks").alias("team_a_players_ranks"),
                                            F.col("_t").alias("team_a_ranking_points"))
    away = side.where("is_home = 0").select("game_id", F.col("ranks").alias("team_b_players_ranks"),
                                            F.col("_t").alias("team_b_ranking_points"))
    empty = F.array().cast("array<map<string,double>>")
    out = scored.join(home, "game_id", "left").join(away, "game_id", "left")
    return out.select(*[F.coalesce(F.col(x), empty).alias(x) if x.endswith("_ranks")
                        else F.coalesce(F.col(x), F.lit(0.0)).alias(x) if x.endswith("_points")
                        else F.col(x) for x in p.RECORD])


def scored_fixtures(spark: SparkSession, data_dir: str, now, days: int, horizon_days: int,
                    model_cut, rounds: int | None) -> DataFrame:
    """Prediction records of every upcoming game with a non-zero difference."""
    rows = scan_appearances(spark, data_dir)
    return score_with(L.stored_form_model(spark, data_dir, model_cut, days, rounds),
                      g.history_window(rows, now, days), g.in_horizon(rows, now, horizon_days),
                      g.upcoming_games(rows, now, horizon_days), now)


def predict_upcoming(spark: SparkSession, data_dir: str, now=P.SCORING_CUT,
                     days: int = P.LOOKBACK_DAYS, horizon_days: int = P.HORIZON_DAYS,
                     model_cut=P.TRAINING_CUT, rounds: int | None = None,
                     store: RecordStore | None = None) -> DataFrame:
    """Scores every game of the horizon with the stored model of ``model_cut``
    and stores the records over the old ones.

    Returns the new records. Later jobs given the same ``store`` see them.
    """
    store = store or store_of_table(spark, data_dir)
    fresh = L.staged(spark, scored_fixtures(spark, data_dir, now, days, horizon_days, model_cut, rounds))
    store.upsert(fresh)
    return fresh


def prediction_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON documents of the stored records, written as JSON lines and read back."""
    docs = p.prediction_documents(stored_predictions(spark, data_dir))
    path = table_path(spark, "prediction_documents", data_dir)
    docs.write.mode("overwrite").json(path)
    return spark.read.schema("game_id string, document string").json(path)


def prediction_records(spark: SparkSession, data_dir: str, now=P.SCORING_CUT,
                       days: int = P.LOOKBACK_DAYS, horizon_days: int = P.HORIZON_DAYS,
                       model_cut=P.TRAINING_CUT, rounds: int | None = None) -> DataFrame:
    """The 13-field records of every game of the horizon, not stored."""
    return scored_fixtures(spark, data_dir, now, days, horizon_days, model_cut, rounds)


def winner_and_confidence(spark: SparkSession, data_dir: str, now=P.SCORING_CUT,
                          days: int = P.LOOKBACK_DAYS, horizon_days: int = P.HORIZON_DAYS,
                          model_cut=P.TRAINING_CUT, rounds: int | None = None) -> DataFrame:
    """game_id, team_a, team_b, game_winner, probability of each upcoming game:
    class 1 picks the home side, and the confidence is the larger class
    probability in percent."""
    rows = scan_appearances(spark, data_dir)
    upcoming = g.upcoming_games(rows, now, horizon_days)
    form = f.fixture_form(g.history_window(rows, now, days), g.in_horizon(rows, now, horizon_days),
                          upcoming)
    diff = f.side_difference(form).where(F.exists("diff", lambda x: x != 0))
    pairs = diff.join(upcoming.select("game_id", F.col("home_team").alias("team_a"),
                                      F.col("away_team").alias("team_b")), "game_id")
    model = L.stored_form_model(spark, data_dir, model_cut, days, rounds)
    return L.score_pairs(model, pairs, "team_a", "team_b").select(
        "game_id", "team_a", "team_b", "game_winner", "probability")


def predict_tournament(spark: SparkSession, data_dir: str, event_name: str = P.SEARCH_EVENT,
                       day=P.SEARCH_DAY, now=P.SCORING_CUT, days: int = P.LOOKBACK_DAYS,
                       rounds: int | None = None) -> DataFrame:
    """The 13-field records of every game of one tournament name starting on
    one day, with form and model from the window before the tournament's day.

    Games already played when the job runs (``now``) carry their real winner
    and verdict, so a past tournament is a backtest of the model.
    """
    rows = scan_appearances(spark, data_dir)
    game_rows = g.on_day(rows, day).where(F.col("event_name") == event_name)
    games = g.distinct_games(game_rows, ("event_start", "event_name", "home_team", "away_team"))
    cut = g.day_bounds(day)[0]
    return score_with(L.stored_form_model(spark, data_dir, cut, days, rounds),
                      g.history_window(rows, cut, days), game_rows, games, now)


def train_and_backtest(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                       now=P.SCORING_CUT, days: int = P.LOOKBACK_DAYS,
                       horizon_days: int = P.HORIZON_DAYS, rounds: int | None = None) -> DataFrame:
    """Records of the games after ``cut`` within the horizon, from a model and
    form fitted before ``cut``; games played before ``now`` are graded."""
    rows = scan_appearances(spark, data_dir)
    return score_with(L.stored_form_model(spark, data_dir, cut, days, rounds),
                      g.history_window(rows, cut, days), g.in_horizon(rows, cut, horizon_days),
                      g.upcoming_games(rows, cut, horizon_days), now)


def prediction_status(spark: SparkSession, data_dir: str, now=P.SCORING_CUT) -> DataFrame:
    """game_id, game_date, game_winner, actual_winner, prediction_correct of the
    stored picks as of ``now``: a game not started yet is not played and has
    no verdict; a started one carries its winner, and no winner is a miss."""
    picks = stored_predictions(spark, data_dir).select("game_id", "game_date", "game_winner")
    played = scan_appearances(spark, data_dir, ["game_id", "winner"]).join(picks, "game_id", "left_semi")
    facts = g.distinct_games(played, ("winner",))
    return p.prediction_status(picks.join(facts, "game_id", "left"), now).select(
        "game_id", "game_date", "game_winner", "actual_winner", "prediction_correct")


def winners_for_games(spark: SparkSession, data_dir: str, now=P.SCORING_CUT,
                      days: int = 7) -> DataFrame:
    """game_id, winner of the stored games of last week that have a winner."""
    stored = stored_predictions(spark, data_dir)
    pending = p.pending_predictions(stored, now, "all", days)
    games = decided_last_week(spark, data_dir, now, days)
    return p.winners_for_games(games, pending, p.week_back_midnight(now, days), now)


def grade_predictions(spark: SparkSession, data_dir: str, now=P.SCORING_CUT,
                      days: int = 7, ignore_case: bool = True) -> DataFrame:
    """game_id, actual_winner, prediction_correct for last week's stored picks."""
    pending = p.pending_predictions(stored_predictions(spark, data_dir), now, "all", days)
    return p.grade_predictions(pending, winners_for_games(spark, data_dir, now, days),
                               ignore_case)


def patch_predictions(spark: SparkSession, data_dir: str, store: RecordStore | None = None) -> DataFrame:
    """The store with every game that the result feed decides regraded.

    Only ``actual_winner`` and ``prediction_correct`` change, from each game's
    latest decided feed row, compared without case; games missing from the
    store are not added.
    """
    store = store or store_of_table(spark, data_dir)
    latest = i.latest_results(i.parse_feed(read_table(spark, data_dir, "result_feed")))
    store.patch(p.grade_predictions(store.read(), latest.select("game_id", "winner")))
    return store.read()


def scan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_id, game_winner read back from the exported JSON documents."""
    docs = prediction_documents(spark, data_dir)
    fields = F.from_json("document", "game_winner string")
    return docs.select("game_id", fields["game_winner"].alias("game_winner"))
