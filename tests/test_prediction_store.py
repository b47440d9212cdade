"""The shared store of records, the daily jobs on it, and the replay and backtest over many days."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from courtside.plans import predictions as PR
from courtside.plans import replay as R
from courtside.session import run_path
from courtside.sources.tables import read_table, scan_appearances

DAY = dt.timedelta(days=1)


def at(text):
    return dt.datetime.fromisoformat(text)


def records(spark, *rows):
    return spark.createDataFrame([(*row, "Not played yet", None) for row in rows], R.RECORD)


def test_new_predictions_are_graded_by_the_next_result_update(spark):
    folder, monday = data_dir("sf0.01"), "2021-08-30 00:00:00"
    store = PR.open_store(spark, run_path(spark, "daily"))
    fresh = PR.predict_upcoming(spark, folder, now=monday, rounds=5, store=store)
    assert store.read().count() == fresh.count() > 0
    assert {row.actual_winner for row in store.read().select("actual_winner").distinct().collect()} == {
        "Not played yet"}
    graded = PR.reconcile_results(spark, folder, now="2021-09-06 12:00:00", store=store)
    decided = graded.where("prediction_correct is not null")
    assert graded.count() == fresh.count() and decided.count() > 0
    assert decided.where("prediction_correct != (lower(game_winner) = lower(actual_winner))").count() == 0


def plain_replay(games, results, midnights):
    store = {}
    for midnight in midnights:
        year = Counter(game["winner"] for game in games if midnight - 365 * DAY < game["start"] < midnight)
        for game in games:
            if midnight < game["start"] <= midnight + 92 * DAY:
                home, away = year[game["home"]], year[game["away"]]
                store[game["id"]] = [game["home"] if home >= away else game["away"],
                                     100 * (max(home, away) + 1) / (home + away + 2), game["start"],
                                     "Not played yet", None]
        for id, record in store.items():
            arrived = [result for result in results.get(id, ()) if result[0] < midnight]
            if arrived and midnight - 7 * DAY < record[2] < midnight:
                winner = max(arrived)[1].strip()
                record[3:] = winner, winner.lower() == record[0].lower()
    return store


def test_replay_equals_a_plain_one(spark):
    folder, first = data_dir("sf0.01"), at("2021-08-28")
    rows = scan_appearances(spark, folder).groupBy("game_id").agg(*(
        F.max(name).alias(name) for name in ("event_start", "home_team", "away_team", "winner"))).collect()
    games = [{"id": row.game_id, "start": row.event_start, "home": row.home_team, "away": row.away_team,
              "winner": row.winner} for row in rows]
    results = {}
    for row in read_table(spark, folder, "result_feed").where("trim(winner) != ''").collect():
        results.setdefault(row.game_id, []).append((row.received_at, row.winner))
    want = plain_replay(games, results, [first + i * DAY for i in range(9)])
    got = R.replay_daily_jobs(spark, folder, first=first, last="2021-09-05").collect()
    assert len(got) == len(want) and any(record[4] is not None for record in want.values())
    for row in got:
        winner, probability, start, actual, correct = want[row.game_id]
        assert tuple(row) == (row.game_id, winner, pytest.approx(probability), start, actual, correct)
