"""Repeated rows are found without a shuffle of whole rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.operators import games, ingest

ROWS = [("a", 1, 0.0), ("a", 1, -0.0), ("a", 2, 1.0), (None, 3, 1.0), (None, 3, 1.0), ("b", None, 2.0),
        ("c", 4, float("nan")), ("c", 4, float("nan"))]


def compares_repeats_only(frame, capsys) -> bool:
    """Whether only rows picked by a broadcast list of repeats go on to be grouped."""
    frame.explain()
    return "LeftSemi, BuildRight" in capsys.readouterr().out


def player_rows(spark):
    """Two copies of one player's row and one row of another player."""
    return spark.createDataFrame(
        [("g", "p", "Reds", "Reds", 5.0), ("g", "p", "Reds", "Reds", 5.0), ("g", "q", "Blues", "Reds", 4.0)],
        "game_id string, player_id string, team_name string, winner string, ranking_points double")


def test_key_audit_groups_only_rows_with_repeated_keys(spark, capsys):
    audit = games.key_audit(player_rows(spark))
    assert [tuple(row) for row in audit.collect()] == [("g", "p", 2, 1)]
    assert compares_repeats_only(audit, capsys)


def test_ingestion_groups_only_repeated_rows(spark, capsys):
    rows = player_rows(spark).select(
        "*", F.lit("Reds").alias("home_team"), F.lit("Blues").alias("away_team"), F.lit("Home").alias("won_by"),
        F.lit(1).alias("is_home"), F.lit("2021-06-05").cast("timestamp").alias("event_start"), F.lit(15).alias("home_points"),
        F.lit(9).alias("away_points"))
    good, bad = ingest.split_rows(rows)
    assert sorted(row.player_id for row in good.collect()) == ["p", "q"]
    assert bad.isEmpty()
    assert compares_repeats_only(good, capsys)
