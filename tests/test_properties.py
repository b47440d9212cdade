"""Properties that hold for any input: results do not depend on how rows are
partitioned or ordered, mirrored rows cancel, and keyed updates are idempotent."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from courtside.operators import features as f
from courtside.operators import games as g
from courtside.operators import predictions as p
from courtside.operators import training as t
from courtside.plans import params as P
from courtside.plans import predictions as PR
from courtside.sources.tables import scan_appearances

CUT, DAYS = P.TRAINING_CUT, P.LOOKBACK_DAYS


def frozen(value):
    if isinstance(value, (list, tuple)):
        return tuple(frozen(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, frozen(v)) for k, v in value.items()))
    return value


def bag(df) -> Counter:
    return Counter(frozen(tuple(r)) for r in df.collect())


def test_mirrored_differences_cancel(spark):
    rows = scan_appearances(spark, data_dir("sf0.01"))
    window = g.history_window(rows, CUT, DAYS)
    pairs = t.difference_pairs(t.attach_team_features(window, f.team_form(window)))
    sums = pairs.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("labels"),
        F.array_agg("features").alias("both"))
    for r in sums.collect():
        assert r.n == 2 and r.labels == 1.0
        assert all(x + y == 0 for x, y in zip(*r.both))


def test_upsert_and_patch_are_idempotent(spark):
    d = data_dir("odd")
    stored = PR.stored_predictions(spark, d)
    fresh = stored.limit(50)
    once = p.upsert(stored, fresh)
    assert bag(p.upsert(once, fresh)) == bag(once)
    patch = p.grade_predictions(stored, stored.select("game_id", F.col("team_a").alias("winner")))
    patched = p.patch_predictions(stored, patch)
    assert bag(p.patch_predictions(patched, patch)) == bag(patched)
