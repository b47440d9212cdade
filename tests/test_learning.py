"""Model jobs: laws that hold whatever the fits give."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from table_folders import data_dir
from courtside.models import classifiers as C
from courtside.operators import training as t
from courtside.plans import learning as L
from courtside.sources.tables import scan_appearances

SMALL = "sf0.001"


def test_unknown_and_unfitted_models_are_rejected(spark, store):
    with pytest.raises(ValueError):
        C.make_classifier("no_such_model")
    with pytest.raises(ValueError):
        C.load_model("no_such_model", store)
    with pytest.raises(TypeError):
        C.save_model(LogisticRegression(), store + "/unfitted")


def test_model_roundtrip_scores_equal(spark):
    out = L.model_roundtrip(spark, data_dir(SMALL))
    assert out.count() > 0
    bad = out.where((F.col("probability") != F.col("reloaded_probability"))
                    | ~F.col("probability").between(0, 1))
    assert bad.isEmpty()


def test_cross_validation_scores_lie_in_unit_range(spark):
    out = L.cross_validate(spark, data_dir(SMALL), classifiers=("logistic", "gaussian_nb"))
    rows = out.collect()
    assert [r.classifier for r in rows] == ["logistic", "gaussian_nb"]
    for r in rows:
        assert all(0.0 <= v <= 1.0 for v in (r.precision, r.recall, r.f1))


def test_grid_points_with_equal_c_agree_and_one_is_best(spark):
    rows = L.grid_search(spark, data_dir(SMALL)).collect()
    assert len(rows) == 4 and sum(r.best for r in rows) == 1
    by_c = {}
    for r in rows:
        by_c.setdefault(r.c, set()).add(r.accuracy)
    assert all(len(v) == 1 for v in by_c.values())
    best = [r for r in rows if r.best][0]
    top = max(r.accuracy for r in rows)
    assert best.accuracy == top
    assert (best.c, best.gamma) == min((r.c, r.gamma) for r in rows if r.accuracy == top)


def test_tuned_rounds_are_the_best_count_searched(spark):
    row = L.tune_boosting_rounds(spark, data_dir(SMALL), first=20, patience=5,
                                 max_rounds=40).collect()[0]
    assert 1 <= row.rounds <= 40 and row.validation_loss > 0


def test_compact_slots_give_the_same_linear_fit(spark):
    rows = scan_appearances(spark, data_dir(SMALL))
    data = L.hashed_training_set(spark, rows)
    n = data.count()
    full = C.make_classifier("logistic", rows=n).fit(data)
    small = C.make_classifier("logistic", rows=n).setFeaturesCol("compact").fit(data)
    assert abs(full.intercept - small.intercept) < 1e-6
    assert abs(full.summary.objectiveHistory[-1] - small.summary.objectiveHistory[-1]) < 1e-9


def test_matchups_skip_zero_differences(spark):
    out = L.predict_matchups(spark, data_dir(SMALL), rounds=10)
    requests = spark.read.parquet(data_dir(SMALL) + "/matchup_requests.parquet")
    assert out.where(F.col("team_a") == F.col("team_b")).isEmpty()
    assert out.select("request_id").distinct().count() == out.count()
    assert out.join(requests, "request_id", "left_anti").isEmpty()
    assert out.where(~F.col("probability").between(50, 100)
                     | ~((F.col("game_winner") == F.col("team_a"))
                         | (F.col("game_winner") == F.col("team_b")))).isEmpty()


def test_tokens_of_a_made_up_game(spark):
    from courtside.sources.tables import APPEARANCES_SCHEMA
    base = {f.name: None for f in APPEARANCES_SCHEMA.fields}

    def row(player, team, home):
        r = dict(base, player_id=player, team_name=team, is_home=home, game_id="g",
                 winner="A", division_name=None, division_gender="Male")
        return tuple(r[f.name] for f in APPEARANCES_SCHEMA.fields)

    df = spark.createDataFrame([row("p1", "A", 1), row("p2", "A", 1), row("p1", "A", 1),
                                row("q1", "B", 0)], APPEARANCES_SCHEMA)
    got = {r.team_name: (r.label, r.tokens) for r in t.matchup_tokens(df).collect()}
    assert got["A"] == (1.0, sorted(["team_A", "team_player_p1", "team_player_p2",
                                     "opponent_B", "opponent_player_q1", "division_None",
                                     "gender_Male", "was_home"]))
    assert got["B"] == (0.0, sorted(["team_B", "team_player_q1", "opponent_A",
                                     "opponent_player_p1", "opponent_player_p2",
                                     "division_None", "gender_Male"]))
