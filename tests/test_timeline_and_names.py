"""Player strength, unified team names and form before each game."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from courtside.operators.spellings import NAME_COLUMNS, unify
from courtside.plans import learning, storage
from courtside.sources.tables import scan_appearances
from table_folders import data_dir


def test_ratings_equal_wins_beyond_expectation(spark):
    folder = data_dir("sf0.001")
    made = {row["player_id"]: row for row in learning.player_strength(spark, folder).collect()}
    games = defaultdict(lambda: ({0: set(), 1: set()}, set()))
    for row in scan_appearances(spark, folder).where("won_by in ('Home', 'Away')").collect():
        sides, won = games[row["game_id"]]
        sides[row["is_home"]].add(row["player_id"])
        won.add(row["won_by"] == "Home")
    rating = {player: math.log(row["strength"]) for player, row in made.items()}
    beyond, played = Counter(), Counter()
    for sides, (won,) in games.values():
        ahead = sum(rating[player] for player in sides[1]) - sum(rating[player] for player in sides[0])
        surplus = won - 1 / (1 + math.exp(-ahead))
        for side, sign in ((1, 1), (0, -1)):
            for player in sides[side]:
                beyond[player] += sign * surplus
        played.update(sides[0] | sides[1])
    assert played == Counter({player: row["games"] for player, row in made.items()})
    assert max(abs(rating[player] - beyond[player]) for player in rating) < 5e-4


def test_written_rows_hold_unified_names(spark):
    folder = data_dir("odd")
    team = {row["spelling"]: row["team"] for row in storage.unify_team_names(spark, folder).collect()}
    assert all(team[name] == name for name in team.values())
    columns = ["game_id", "player_id", *NAME_COLUMNS]
    before = Counter(map(tuple, scan_appearances(spark, folder, columns).collect()))
    after = Counter(map(tuple, spark.read.parquet(storage.unified_rows_path(spark, folder)).select(columns).collect()))
    expected = Counter()
    for row, count in before.items():
        expected[(*row[:2], *(team.get(name, name) for name in row[2:]))] += count
    assert after == expected


def test_nulls_and_blanks_stay(spark):
    rows = spark.createDataFrame([("Ace ", None, " ", "ACE", "ace")], ", ".join(f"{c} string" for c in NAME_COLUMNS))
    names = spark.createDataFrame([("Ace ", "ace"), ("ACE", "ace"), ("ace", "ace")], "spelling string, team string")
    assert tuple(unify(rows.withColumn("kept", F.lit(1)), names).first()) == ("ace", None, " ", "ace", "ace", 1)
