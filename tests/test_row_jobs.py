"""Row-level jobs without a SQL statement, checked by brute force in Python."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from table_folders import data_dir
from courtside.functions.dates import parse_offset_timestamp
from courtside.operators import features as f
from courtside.operators import games as g
from courtside.operators.features import FORM
from courtside.plans import features as FT
from courtside.plans import games as G
from courtside.plans import params as P
from courtside.plans import predictions as PR
from courtside.sources.tables import scan_appearances

FOLDERS = ("sf0.001", "odd")
OFFSET_TEXT = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,7})? ([+-])(\d{2}):(\d{2})")


def parse_by_hand(text):
    m = OFFSET_TEXT.fullmatch(text) if text is not None else None
    if m is None:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(2) or ".0")[1:7].ljust(6, "0"))
    sign = 1 if m.group(3) == "+" else -1
    offset = dt.timedelta(hours=int(m.group(4)), minutes=int(m.group(5)))
    return base + dt.timedelta(microseconds=micros) - sign * offset


def test_offset_timestamps_on_made_up_texts(spark):
    texts = ["2019-06-01 11:00:00.0000000 +02:00", "2019-06-01 23:30:00.1234567 -05:30",
             "2019-06-01 11:00:00 +00:00", "2019-06-01", " 2019-06-01 11:00:00.0000000 +02:00",
             "2019-02-30 11:00:00.0000000 +02:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(parse_offset_timestamp(F.col("t")).alias("u")).collect()]
    assert got == [parse_by_hand(t) for t in texts]
    assert got[1] == dt.datetime(2019, 6, 2, 5, 0, 0, 123456)


def test_normalized_feed_matches_brute_force(spark):
    for folder in FOLDERS:
        rows = G.normalize_timestamps(spark, data_dir(folder)).collect()
        feed = spark.read.parquet(data_dir(folder) + "/result_feed.parquet").count()
        assert len(rows) == feed
        for r in rows:
            assert r.event_start_utc == parse_by_hand(r.event_start), r


def test_feature_difference_is_home_minus_away(spark):
    d = data_dir("sf0.001")
    form = {(r.game_id, r.is_home): [float(r[c]) for c in FORM]
            for r in FT.fixture_form(spark, d).collect()}
    diffs = FT.feature_difference(spark, d).collect()
    assert len(diffs) == len({g for g, _ in form})
    zeros = [0.0] * len(FORM)
    for r in diffs:
        home, away = form.get((r.game_id, 1), zeros), form.get((r.game_id, 0), zeros)
        assert all(math.isclose(x, h - a, abs_tol=1e-9) for x, h, a in zip(r.diff, home, away))


def test_zero_fill_gives_six_finite_values_and_zeros_for_unknown_teams(spark):
    for folder in FOLDERS:
        d = data_dir(folder)
        out = FT.zero_fill(spark, d).collect()
        requests = spark.read.parquet(d + "/matchup_requests.parquet").count()
        assert len(out) == requests
        window = g.history_window(scan_appearances(spark, d), P.SCORING_CUT, P.LOOKBACK_DAYS)
        known = {r.team_name for r in f.team_form(window, season_scope="team")
                 .select("team_name").collect()}
        for r in out:
            for team, form in ((r.team_a, r.team_a_form), (r.team_b, r.team_b_form)):
                assert len(form) == len(FORM)
                assert all(v is not None and math.isfinite(v) for v in form)
                if team not in known:
                    assert form == [0.0] * len(FORM)


def test_patch_changes_only_result_fields(spark):
    for folder in FOLDERS:
        d = data_dir(folder)
        stored = {r.game_id: r for r in PR.stored_predictions(spark, d).collect()}
        patched = PR.patch_predictions(spark, d).collect()
        assert len(patched) == len(stored)
        for r in patched:
            before = stored[r.game_id]
            for c in r.__fields__:
                if c not in ("actual_winner", "prediction_correct"):
                    assert r[c] == before[c]
            if (r.actual_winner, r.prediction_correct) != (before.actual_winner,
                                                           before.prediction_correct):
                assert r.actual_winner.strip() != ""
                assert r.prediction_correct == (
                    before.game_winner is not None
                    and before.game_winner.lower() == r.actual_winner.lower())


def test_vector_counts_match_the_vectors(spark):
    from pyspark.ml.linalg import Vectors

    from courtside.operators import training as t

    hashed = t.hashed_features(t.matchup_tokens(scan_appearances(spark, data_dir("odd"))))
    made = spark.createDataFrame([(Vectors.dense([0.0, 2.0, 0.5]),),
                                  (Vectors.sparse(5, [1, 3], [0.0, 4.0]),)], ["features"])
    for df in (hashed.select("features"), made):
        rows = df.select("features", *t.vector_counts(F.col("features"))).collect()
        assert rows
        for r in rows:
            assert r.nnz == r.features.numNonzeros()
            assert math.isclose(r.total, float(r.features.toArray().sum()))
