"""Picks and results as two streams that arrive in any order, with a restart after each file."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from courtside.operators.scorecard import pick_scorecard
from courtside.streaming.live_grades import run_live_grades

PICKS = "game_id string, event_start timestamp, scored_at timestamp, game_winner string"
RESULTS = "game_id string, winner string, received_at timestamp"


def day(number, hour=12):
    return dt.datetime(2021, 5, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=number)


# Made-up games: g1's result is repeated and then corrected, g2 is undecided, g3's result comes
# too late to count, g4 was picked after its start, and g5 is picked twice.
PICK_FILES = [
    [("g1", day(5), day(3), "Alpha"), ("g1", day(5), day(3), "Alpha"), ("g2", day(5), day(3), "Beta")],
    [("g3", day(6), day(4), "Gamma"), ("g4", day(6), day(7), "Delta"), ("g5", day(7), day(4), " ECHO "),
     ("g5", day(7), day(6), "Foxtrot"), (None, day(7), day(6), "Foxtrot")],
]
RESULT_FILES = [
    [("g1", "alpha ", day(6)), ("g1", "Alpha", day(7)), ("g2", " ", day(6)), ("g2", None, day(6))],
    [("g1", "Beta", day(8)), ("g3", "Gamma", day(13)), ("g4", "Delta", day(8)), ("g5", "Echo", day(8)),
     (None, "Foxtrot", day(8))],
]
WANT = [("g1", 3, "Alpha", "alpha", True), ("g1", 3, "Alpha", "beta", False),
        ("g5", 4, " ECHO ", "echo", True), ("g5", 6, "Foxtrot", "echo", False)]


@pytest.mark.parametrize("arrivals", ["prpr", "pprr", "rrpp"])
def test_each_pick_is_graded_once_in_any_order(spark, tmp_path, arrivals):
    waiting = {"p": ("picks", PICKS, iter(PICK_FILES)), "r": ("results", RESULTS, iter(RESULT_FILES))}
    for name, _, _ in waiting.values():
        (tmp_path / name).mkdir()
    for number, side in enumerate(arrivals):
        name, schema, files = waiting[side]
        pq.write_table(spark.createDataFrame(next(files), schema).toArrow(), tmp_path / name / f"{number}.parquet")
        streams = [spark.readStream.schema(schema).parquet(str(tmp_path / name)) for name, schema, _ in waiting.values()]
        grades = run_live_grades(*streams, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    got = sorted((row.game_id, (row.scored_at.replace(tzinfo=dt.timezone.utc) - day(0)).days, row.game_winner,
                  row.winner, row.correct) for row in grades.collect())
    assert got == WANT


def test_scorecard_of_a_few_picks(spark):
    rows = [(day(0), "Alpha", 60.0, "ALPHA"), (day(1), "Alpha", 69.0, "Beta"), (day(40), "Beta", 80.0, "Beta"),
            (day(40), "Beta", 80.0, " "), (day(40), "Beta", None, "Beta")]
    picks = spark.createDataFrame(rows, "event_start timestamp, game_winner string, probability double, winner string")
    found = {(row.month and row.month.month, row.band): row for row in pick_scorecard(picks).collect()}
    assert set(found) == {(5, 60), (6, 80), (5, None), (6, None), (None, 60), (None, 80), (None, None)}
    total, may = found[None, None], found[5, 60]
    assert (total.picks, total.hits, total.hit_rate) == (3, 2, pytest.approx(2 / 3))
    assert (may.confidence, may.brier) == (pytest.approx(0.645), pytest.approx((0.16 + 0.4761) / 2))
    assert pick_scorecard(picks.limit(0)).count() == 0
