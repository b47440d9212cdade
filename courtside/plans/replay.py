"""Days of scoring runs and result updates, replayed over one store of picks.

Each midnight, every game of the horizon gets a new record, and last week's records get the
results that have arrived. The picks go by wins of the year before, so a replay needs no model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string as schema_of

from courtside.functions.columns import days_from, has_text, instant, strip_surrounding, to_utc
from courtside.operators import games as g
from courtside.operators.predictions import NOT_PLAYED, same_team
from courtside.plans import params as P
from courtside.session import checkpointed, run_path
from courtside.sources.record_store import RecordStore
from courtside.sources.tables import read_table, scan_appearances

RECORD = ("game_id string, game_winner string, probability double, game_date timestamp, "
          "actual_winner string, correct boolean")


def score_day(games: DataFrame, midnight: dt.datetime, days: int, horizon_days: int) -> DataFrame:
    """A record of each game of the horizon: the side with more wins in the ``days`` before."""
    start = F.col("event_start")
    wins = (games.where((start > instant(days_from(midnight, -days))) & (start < instant(midnight)))
            .groupBy("winner").agg(F.count("*").alias("wins")))
    coming = games.where((start > instant(midnight)) & (start <= instant(days_from(midnight, horizon_days))))
    for side in ("home", "away"):
        coming = coming.join(wins.select(F.col("winner").alias(f"{side}_team"), F.col("wins").alias(f"{side}_wins")),
                             f"{side}_team", "left")
    home, away = (F.coalesce(f"{side}_wins", F.lit(0)) for side in ("home", "away"))
    return coming.select(
        "game_id", F.when(home >= away, F.col("home_team")).otherwise(F.col("away_team")).alias("game_winner"),
        (100 * (F.greatest(home, away) + 1) / (home + away + 2)).alias("probability"),
        start.alias("game_date"), F.lit(NOT_PLAYED).alias("actual_winner"),
        F.lit(None).cast("boolean").alias("correct"))


def grade_day(store: RecordStore, results: DataFrame, midnight: dt.datetime, days: int = 7) -> None:
    """Write the latest result that arrived before ``midnight`` onto each record of the last ``days``."""
    date = F.col("game_date")
    last_week = (date > instant(days_from(midnight, -days))) & (date < instant(midnight))
    latest = (results.where(F.col("received_at") < instant(midnight)).groupBy("game_id")
              .agg(F.max(F.struct("received_at", "winner")).alias("last")))
    winner = strip_surrounding(F.col("last.winner"))
    store.patch(store.read().where(last_week).join(latest, "game_id").select(
        "game_id", winner.alias("actual_winner"), same_team(F.col("game_winner"), winner).alias("correct")))


def replay_daily_jobs(spark: SparkSession, data_dir: str, first=P.REPLAY_FIRST, last=P.SCORING_CUT,
                      days: int = P.LOOKBACK_DAYS, horizon_days: int = P.HORIZON_DAYS,
                      store: RecordStore | None = None) -> DataFrame:
    """The store after a scoring run and a result update at every UTC midnight from ``first`` to ``last``."""
    store = store or RecordStore(spark, run_path(spark, "replayed_picks"), schema_of(RECORD))
    start = F.col("event_start")
    rows = scan_appearances(spark, data_dir, ["game_id", "event_start", "home_team", "away_team", "winner"])
    games = checkpointed(spark, g.distinct_games(
        rows.where((start > instant(days_from(first, -days))) & (start <= instant(days_from(last, horizon_days)))),
        ("event_start", "home_team", "away_team", "winner")))
    results = checkpointed(spark, read_table(spark, data_dir, "result_feed").where(has_text("winner"))
                           .select("game_id", "received_at", "winner"))
    midnight = to_utc(first)
    while midnight <= to_utc(last):
        store.upsert(score_day(games, midnight, days, horizon_days))
        grade_day(store, results, midnight)
        midnight = days_from(midnight, 1)
    return store.read()
