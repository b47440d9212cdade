"""Classifier, scoring and streamed-scoring jobs: laws that hold whatever the fits give."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from table_folders import data_dir
from courtside.models import calibration as K
from courtside.models import squared_hinge
from courtside.operators import games as g
from courtside.operators import predictions as p
from courtside.plans import params as P
from courtside.plans import predictions as PR
from courtside.sources.tables import scan_appearances

SMALL = "sf0.001"
# Ten folds need a few hundred games before every fold holds some.
FOLDED = "sf0.01"
ROUNDS = 10


def noisy_line(spark):
    rows = [(Vectors.dense([x, (i % 3) - 1.0]), 1.0 if x + 0.3 * ((i * 7) % 5 - 2) > 0 else 0.0, i % 5)
            for i, x in enumerate(v / 10.0 for v in range(-40, 41))]
    return spark.createDataFrame(rows, ["features", "label", "calibration_fold"])


def test_squared_hinge_fit_is_at_the_minimum(spark):
    data = noisy_line(spark)
    for c in (0.1, 1.0, 50.0):
        model = squared_hinge.fit(data, c)
        weights = np.array([*model.weights, model.intercept])
        rows = data.collect()
        x = np.array([[*row.features, 1.0] for row in rows])
        y = np.array([2 * row.label - 1 for row in rows])
        gradient = weights - 2 * c * ((y * np.maximum(1 - y * (x @ weights), 0)) @ x)
        assert np.abs(gradient).max() < 1e-5 * c * len(rows)
        margins = [row.rawPrediction[1] for row in model.transform(data).collect()]
        assert margins == pytest.approx(list(x @ weights))
    with pytest.raises(RuntimeError):
        squared_hinge.fit(data, 1.0, most_steps=1)


def test_calibrated_probability_is_the_mean_of_five_separate_fits(spark):
    data = noisy_line(spark)
    model = K.fit_calibrated(lambda rows: squared_hinge.fit(rows, 1.0), data)
    want = np.zeros(data.count())
    for fold in range(5):
        svm = squared_hinge.fit(data.where(F.col("calibration_fold") != fold), 1.0)
        platt = LogisticRegression(featuresCol="margin", maxIter=1000).fit(
            K.margins(svm, data.where(F.col("calibration_fold") == fold)))
        want += [row.probability[1] / 5 for row in platt.transform(K.margins(svm, data)).collect()]
    scored = model.transform(data).collect()
    assert [row.probability[1] for row in scored] == pytest.approx(list(want), abs=1e-6)
    assert all((row.probability[1] > 0.5) == (row.prediction == 1.0) for row in scored)


def test_platt_probabilities_rise_with_the_margin(spark):
    data = noisy_line(spark)
    model = K.fit_calibrated(lambda rows: LinearSVC(regParam=0.01, maxIter=20).fit(rows), data)
    scored = sorted((r.features[0], r.probability[1]) for r in model.transform(data)
                    .collect() if r.features[1] == 0)
    probs = [q for _, q in scored]
    assert all(0.0 <= q <= 1.0 for q in probs)
    assert probs == sorted(probs) and probs[0] < 0.5 < probs[-1]


def check_records(out, status_at):
    now = dt.datetime.fromisoformat(status_at)
    for r in out.collect():
        assert 50.0 <= r.probability <= 100.0
        assert r.game_winner in (r.team_a, r.team_b)
        if r.game_date >= now:
            assert r.actual_winner == p.NOT_PLAYED and r.prediction_correct is None
        else:
            assert r.prediction_correct == (r.game_winner == r.actual_winner)


def test_tournament_records_belong_to_the_tournament(spark):
    d = data_dir("sf0.01")
    out = PR.predict_tournament(spark, d, rounds=ROUNDS)
    games = g.tournament_games(scan_appearances(spark, d), P.SEARCH_EVENT, P.SEARCH_DAY)
    assert out.count() > 0
    assert out.join(games, "game_id", "left_anti").isEmpty()
    assert out.where(F.col("tournament_name") != P.SEARCH_EVENT).isEmpty()
    check_records(out, P.SCORING_CUT)


def test_backtest_scores_the_games_after_the_cut(spark):
    d = data_dir(SMALL)
    out = PR.train_and_backtest(spark, d, rounds=ROUNDS)
    cut = dt.datetime.fromisoformat(P.TRAINING_CUT)
    assert out.count() > 0
    assert out.where((F.col("game_date") <= F.lit(cut))
                     | (F.col("game_date") > F.lit(cut + dt.timedelta(days=P.HORIZON_DAYS))))\
        .isEmpty()
    check_records(out, P.SCORING_CUT)
