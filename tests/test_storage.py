"""Ingestion rules on hand-made rows, and the write/read-back jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_folders import data_dir
from courtside.operators import ingest
from courtside.plans import features, games, storage
from courtside.sources.tables import APPEARANCES_SCHEMA

UTC = dt.timezone.utc


def player_row(**over):
    base = {f.name: None for f in APPEARANCES_SCHEMA.fields}
    base.update(player_id="p1", game_id="g1", team_name="T", home_team="T", away_team="U",
                event_start=dt.datetime(2021, 1, 2, tzinfo=UTC), is_home=1, won_by="Home",
                home_points=21, away_points=15, ranking_points=1.0)
    base.update(over)
    return tuple(base[f.name] for f in APPEARANCES_SCHEMA.fields)


def test_first_failed_check_in_order(spark):
    rows = [
        player_row(),
        player_row(),                                   # exact repeat, kept once
        player_row(player_id=" \t", game_id=None),      # both bad: player_id first
        player_row(game_id=" "),
        player_row(team_name=None),
        player_row(home_team=""),
        player_row(away_team="  "),
        player_row(event_start=None, is_home=7),
        player_row(is_home=2),
        player_row(is_home=None),
        player_row(won_by="home"),
        player_row(won_by=None),
        player_row(won_by="", home_points=None, away_points=None),   # undecided is fine
        player_row(home_points=256),
        player_row(home_points=-1),
        player_row(away_points=300),
    ]
    df = spark.createDataFrame(rows, APPEARANCES_SCHEMA)
    good, bad = ingest.split_rows(df)
    assert good.count() == 2
    assert [r.reason for r in bad.collect()] == [
        "player_id", "game_id", "team_name", "home_team", "away_team", "event_start",
        "is_home", "is_home", "won_by", "won_by", "home_points", "home_points", "away_points"]


def test_offset_timestamps_and_latest_result(spark):
    feed = spark.createDataFrame([
        ("g1", "2019-06-01 11:00:00.1234567 +02:00", " Alpha ", dt.datetime(2019, 6, 2, tzinfo=UTC)),
        ("g1", "2019-06-01 11:00:00.1234567 +02:00", "Beta", dt.datetime(2019, 6, 3, tzinfo=UTC)),
        ("g1", "2019-06-01 11:00:00.1234567 +02:00", "Alpha", dt.datetime(2019, 6, 3, tzinfo=UTC)),
        ("g1", "2019-06-01 11:00:00.1234567 +02:00", "  ", dt.datetime(2019, 6, 9, tzinfo=UTC)),
        ("g2", "2019-06-01", "Gamma", dt.datetime(2019, 6, 2, tzinfo=UTC)),
        ("g3", "2019-12-31 23:30:00.0000000 -01:00", "Delta　", dt.datetime(2020, 1, 2, tzinfo=UTC)),
    ], "game_id string, event_start string, winner string, received_at timestamp")
    parsed = ingest.parse_feed(feed)
    assert parsed.where(F.col("start").isNull()).select("game_id").collect()[0].game_id == "g2"
    out = {r.game_id: r for r in ingest.latest_results(parsed).collect()}
    assert set(out) == {"g1", "g3"}
    # Latest arrival wins; between two rows of one instant the larger name.
    assert out["g1"].winner == "Beta"
    assert out["g1"].event_start == dt.datetime(2019, 6, 1, 9, 0, 0, 123456)
    assert out["g3"].winner == "Delta"
    assert out["g3"].event_start == dt.datetime(2020, 1, 1, 0, 30)


def test_ingest_splits_every_input_row(spark):
    folder = data_dir("odd")
    out = storage.ingest_appearances(spark, folder)
    raw = spark.read.parquet(f"{folder}/appearances.parquet")
    good = out.where("status = 'ok'")
    bad = out.where("status = 'bad'")
    assert good.count() == raw.where(ingest.first_failed_check().isNull()).distinct().count()
    assert bad.count() == raw.where(ingest.first_failed_check().isNotNull()).count()


def test_training_set_rewrites_only_its_cut(spark):
    folder = data_dir("sf0.001")
    first = storage.save_training_set(spark, folder)
    by_cut = {r.cut_date: r["count"] for r in first.groupBy("cut_date").count().collect()}
    assert set(by_cut) == {dt.date(2021, 3, 1), dt.date(2021, 6, 1), dt.date(2021, 9, 1)}
    again = storage.save_training_set(spark, folder, cuts=("2021-06-01",))
    assert {r.cut_date: r["count"] for r in again.groupBy("cut_date").count().collect()} == by_cut
    loaded = storage.load_training_set(spark, folder, "2021-09-01")
    direct = features.difference_pairs(spark, folder, "2021-09-01 00:00:00")
    assert loaded.exceptAll(direct).isEmpty() and direct.exceptAll(loaded).isEmpty()


def test_snapshot_is_reused(spark):
    folder = data_dir("sf0.001")
    first = storage.snapshot_rosters(spark, folder, refresh=True)
    second = storage.snapshot_rosters(spark, folder)
    assert all("snapshot_rosters" in f for f in second.inputFiles())
    direct = games.rosters(spark, folder)
    assert second.exceptAll(direct).isEmpty() and direct.exceptAll(first).isEmpty()
    facts = storage.snapshot_game_facts(spark, folder)
    assert facts.count() == games.game_facts(spark, folder).count()


def test_team_features_round_trip(spark):
    folder = data_dir("sf0.001")
    stored = storage.save_team_features(spark, folder)
    direct = features.team_form(spark, folder)
    assert stored.columns == direct.columns
    assert stored.exceptAll(direct).isEmpty() and direct.exceptAll(stored).isEmpty()
