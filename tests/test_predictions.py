"""Prediction records on hand-made rows: keyed replacement, pending windows,
grading, patches, status of fresh scores and JSON documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from courtside.operators import predictions as p
from courtside.sources.tables import PREDICTIONS_SCHEMA

UTC = dt.timezone.utc
NOW = "2021-10-02 00:00:00"


def record(game, pick="A", actual=p.NOT_PLAYED, day=28, correct=None, prob=60.0):
    return (game, "A", "B", pick, prob, actual, dt.datetime(2021, 9, day, 12, tzinfo=UTC), "Cup",
            [{"P One": 1.0}], 1.0, [{"Q Two": 2.0}], 2.0, correct)


def frame(spark, rows):
    return spark.createDataFrame(rows, PREDICTIONS_SCHEMA)


def test_upsert_replaces_whole_records(spark):
    stored = frame(spark, [record("g1"), record("g2", pick="B")])
    new = frame(spark, [record("g2", pick="A", prob=90.0), record("g3")])
    got = {r.game_id: r for r in p.upsert(stored, new).collect()}
    assert set(got) == {"g1", "g2", "g3"}
    assert got["g2"].game_winner == "A" and got["g2"].probability == 90.0


def test_latest_run_wins(spark):
    base = record("g1")
    rows = [(base[0], dt.datetime(2021, 9, d, tzinfo=UTC)) + base[1:] for d in (1, 8, 3)]
    schema = "game_id string, scored_at timestamp, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in PREDICTIONS_SCHEMA.fields[1:])
    batches = spark.createDataFrame(
        [r[:5] + (float(i),) + r[6:] for i, r in enumerate(rows)], schema)
    got = p.latest_per_game(batches).collect()
    assert len(got) == 1 and got[0].probability == 1.0


def test_pending_modes(spark):
    stored = frame(spark, [
        record("sentinel"), record("blank", actual=" "), record("missing", actual=None),
        record("done", actual="A", correct=True), record("old", day=24),
        record("at_midnight", day=25), record("later", day=28)])
    stored = stored.union(frame(spark, [record("future")]).selectExpr(
        "game_id", "team_a", "team_b", "game_winner", "probability", "actual_winner",
        "timestamp'2021-10-02 00:00:00' AS game_date", "tournament_name",
        "team_a_players_ranks", "team_a_ranking_points", "team_b_players_ranks",
        "team_b_ranking_points", "prediction_correct"))

    def ids(mode):
        return sorted(r.game_id for r in p.pending_predictions(stored, NOW, mode).collect())

    assert ids("all") == ["at_midnight", "blank", "done", "later", "missing", "sentinel"]
    assert ids("blank_or_sentinel") == ["at_midnight", "blank", "later", "missing", "sentinel"]
    assert ids("sentinel") == ["at_midnight", "later", "sentinel"]
    assert ids("missing") == ["missing"]
    with pytest.raises(ValueError):
        p.pending_predictions(stored, NOW, "unknown")


def test_grading_ignores_case_and_patch_never_inserts(spark):
    stored = frame(spark, [record("g1", pick="A"), record("g2", pick="A"),
                           record("g3", actual="A", correct=True)])
    winners = spark.createDataFrame([("g1", "a"), ("g2", "B"), ("g9", "A")],
                                    "game_id string, winner string")
    patch = p.grade_predictions(p.pending_predictions(stored, NOW), winners)
    got = {r.game_id: r for r in p.patch_predictions(stored, patch).collect()}
    assert set(got) == {"g1", "g2", "g3"}
    assert (got["g1"].actual_winner, got["g1"].prediction_correct) == ("a", True)
    assert (got["g2"].actual_winner, got["g2"].prediction_correct) == ("B", False)
    assert (got["g3"].actual_winner, got["g3"].prediction_correct) == ("A", True)
    assert got["g1"].team_a_players_ranks == [{"P One": 1.0}]


def test_status_of_fresh_scores(spark):
    scored = spark.createDataFrame(
        [("g1", "A", "A", dt.datetime(2021, 10, 5, tzinfo=UTC)),
         ("g2", "A", " ", dt.datetime(2021, 9, 30, tzinfo=UTC)),
         ("g3", "A", "A", dt.datetime(2021, 9, 30, tzinfo=UTC))],
        "game_id string, game_winner string, winner string, game_date timestamp")
    got = {r.game_id: r for r in p.prediction_status(scored, NOW).collect()}
    assert (got["g1"].actual_winner, got["g1"].prediction_correct) == (p.NOT_PLAYED, None)
    assert (got["g2"].actual_winner, got["g2"].prediction_correct) == (" ", False)
    assert got["g3"].prediction_correct is True


def test_documents_omit_absent_verdict(spark):
    docs = p.prediction_documents(frame(spark, [record("g1"), record("g2", actual="A",
                                                                     correct=True)])).collect()
    parsed = {r.game_id: json.loads(r.document) for r in docs}
    assert "prediction_correct" not in parsed["g1"]
    assert parsed["g2"]["prediction_correct"] is True
    assert parsed["g1"]["game_date"] == "2021-09-28T12:00:00"
    assert parsed["g1"]["team_a_players_ranks"] == [{"P One": 1.0}]
