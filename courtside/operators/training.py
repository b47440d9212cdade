"""Training sets: labelled game sides, identity tokens and dense form pairs.

Two encodings feed the classifiers:

* identity tokens per game side (team, players, opponent, division, gender,
  home flag), hashed into sparse count vectors;
* dense form features of winner and loser, as a difference or a
  concatenation, mirrored so each decided game gives one row per label.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import has_text, zero_fill
from courtside.operators.features import FORM, window_games
from courtside.operators.games import distinct_games, rosters

def zeros() -> Column:
    """A form vector of zeros, for teams with no form in the window."""
    return F.array_repeat(F.lit(0.0), len(FORM))


def decided_window_games(window_rows: DataFrame) -> DataFrame:
    return window_games(window_rows).where(has_text("winner"))


def active_teams(window_rows: DataFrame) -> DataFrame:
    """Distinct names that won or lost a decided window game."""
    games = decided_window_games(window_rows)
    return (games.select(F.col("winner").alias("team_name"))
            .unionByName(games.select(F.col("loser").alias("team_name")))
            .where(F.col("team_name").isNotNull()).distinct())


def form_array(form: DataFrame) -> DataFrame:
    """team_name and its six form values as doubles (NaN and null as 0)."""
    return form.select("team_name", F.array(*[zero_fill(F.col(c)) for c in FORM]).alias("vec"))


def attach_team_features(window_rows: DataFrame, form: DataFrame) -> DataFrame:
    """Each decided window game with its winner's and loser's form vectors.

    The form table has one row per team, so both lookups are equi-joins that
    adaptive execution turns into broadcasts while the table stays small.
    """
    games = decided_window_games(window_rows).select("game_id", "winner", "loser")
    vecs = form_array(form)
    w = vecs.select(F.col("team_name").alias("winner"), F.col("vec").alias("_w"))
    lo = vecs.select(F.col("team_name").alias("loser"), F.col("vec").alias("_l"))
    return (games.join(w, "winner", "left").join(lo, "loser", "left")
            .select("game_id", F.coalesce("_w", zeros()).alias("winner_features"),
                    F.coalesce("_l", zeros()).alias("loser_features")))


def _mirror(attached: DataFrame, positive: Column, negative: Column) -> DataFrame:
    """Both rows of a game in one pass: label 1 then label 0."""
    rows = F.array(F.struct(F.lit(1.0).alias("label"), positive.alias("features")),
                   F.struct(F.lit(0.0).alias("label"), negative.alias("features")))
    return attached.select("game_id", F.inline(rows))


def difference_pairs(attached: DataFrame) -> DataFrame:
    """Winner minus loser with label 1, loser minus winner with label 0."""
    w, lo = F.col("winner_features"), F.col("loser_features")
    return _mirror(attached, F.zip_with(w, lo, lambda x, y: x - y),
                   F.zip_with(lo, w, lambda x, y: x - y))


def concatenated_pairs(attached: DataFrame) -> DataFrame:
    """Winner then loser with label 1, loser then winner with label 0."""
    w, lo = F.col("winner_features"), F.col("loser_features")
    return _mirror(attached, F.concat(w, lo), F.concat(lo, w))


def labelled_sides(rows: DataFrame) -> DataFrame:
    """Roster sides of decided games, label 1.0 for the exact winner name."""
    decided = distinct_games(rows, ("winner",)).where(has_text("winner"))
    return (rosters(rows).join(decided, "game_id")
            .select("game_id", "team_name", "players",
                    F.when(F.col("team_name") == F.col("winner"), 1.0).otherwise(0.0)
                    .alias("label")))


def opponent_rosters(sides: DataFrame) -> DataFrame:
    """Each side paired with every other side of its game.

    Sides of one game are gathered into one array (a game has a handful), and
    pairs are formed inside it, so no self-join shuffles the rosters twice. A
    side alone in its game keeps one row with a null opponent.
    """
    per_game = sides.groupBy("game_id").agg(
        F.collect_list(F.struct("team_name", "players")).alias("_sides"))
    me = per_game.select("game_id", "_sides", F.explode("_sides").alias("_me"))
    others = F.filter("_sides", lambda s: s["team_name"] != F.col("_me.team_name"))
    return (me.select("game_id", F.col("_me.team_name").alias("team_name"),
                      F.explode_outer(others).alias("_o"))
            .select("game_id", "team_name", F.col("_o.team_name").alias("opponent"),
                    F.col("_o.players").alias("opponent_players")))


def matchup_tokens(rows: DataFrame) -> DataFrame:
    """Sorted distinct identity tokens per side of a decided game; each counts 1.

    A game's distinct (team, player, side) entries are gathered into one set
    per game (one shuffle, combined partially, so copies of a row collapse on
    the map side and a set never outgrows the game's roster), and each side's
    tokens are built there with array functions, instead of joining five
    aggregates.
    """
    per_game = (rows.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.collect_set(F.struct("team_name", "player_id", "is_home")).alias("_r"),
        F.max("winner").alias("winner"), F.max("division_name").alias("division_name"),
        F.max("division_gender").alias("division_gender"))
        .where(has_text("winner")))
    teams = F.array_distinct(F.transform("_r", lambda x: x["team_name"]))
    sides = per_game.select("*", F.explode(teams).alias("team_name"))

    def players(team: Column) -> Column:
        mine = F.filter("_r", lambda x: x["team_name"] == team)
        return F.array_sort(F.array_distinct(F.filter(F.transform(mine, lambda x: x["player_id"]),
                                                      lambda p: p.isNotNull())))

    me = F.col("team_name")
    opponents = F.filter(teams, lambda o: o != me)
    opp_players = F.flatten(F.transform(opponents, players))
    home = F.coalesce(F.exists("_r", lambda x: (x["team_name"] == me) & (x["is_home"] == 1)),
                      F.lit(False))
    tokens = F.concat(
        F.array(F.concat(F.lit("team_"), me)),
        F.transform(players(me), lambda p: F.concat(F.lit("team_player_"), p)),
        F.transform(opponents, lambda o: F.concat(F.lit("opponent_"), o)),
        F.transform(opp_players, lambda p: F.concat(F.lit("opponent_player_"), p)),
        F.array(F.concat(F.lit("division_"), F.coalesce("division_name", F.lit("None"))),
                F.concat(F.lit("gender_"), F.col("division_gender"))),
        F.when(home, F.array(F.lit("was_home"))).otherwise(F.array().cast("array<string>")))
    clean = F.filter(tokens, lambda t: t.isNotNull())
    return sides.select("game_id", "team_name",
                        F.when(me == F.col("winner"), 1.0).otherwise(0.0).alias("label"),
                        F.array_sort(F.array_distinct(clean)).alias("tokens"))


def used_slots(df: DataFrame, col: str = "features") -> list[int]:
    """Slots of a sparse count column that are non-zero in some row.

    The per-slot counts come from one distributed aggregate; the list is
    bounded by the vector width, not by the number of rows.
    """
    from pyspark.ml.stat import Summarizer

    nnz = df.select(Summarizer.metrics("numNonZeros").summary(F.col(col)).alias("s")) \
        .first()["s"]["numNonZeros"]
    return np.flatnonzero(nnz.toArray()).tolist()


def compact_slots(df: DataFrame, col: str = "features", output_col: str = "compact") -> DataFrame:
    """Keep only the slots used anywhere, renumbered densely (a JVM-side slice).

    A slot that is zero in every row gets zero weight in an L2-regularised
    linear fit without standardisation, so fits on the compact column equal
    fits on the full one while each iteration moves far smaller vectors.
    """
    from pyspark.ml.feature import VectorSlicer

    slots = used_slots(df, col) or [0]
    return VectorSlicer(inputCol=col, outputCol=output_col, indices=slots).transform(df)


def hashed_features(tokens: DataFrame, width: int = 2 ** 20, input_col: str = "tokens",
                    output_col: str = "features") -> DataFrame:
    """Hash tokens into ``width`` non-negative count slots (a sparse vector)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=width,
                     binary=False).transform(tokens)


# The stored form of an ML vector: type 0 is sparse (indices and values),
# type 1 dense (values only).
VECTOR_STRUCT = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def vector_counts(vector: Column) -> list[Column]:
    """``nnz`` and ``total`` of an ML vector, read from its stored values.

    The vector is read through its stored struct in the JVM, so a sparse
    vector of a million slots is never expanded and no row goes to Python.
    """
    values = F.from_json(F.to_json(F.struct(vector.alias("v"))), VECTOR_STRUCT)["v"]["values"]
    return [F.size(F.filter(values, lambda x: x != 0)).alias("nnz"),
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x).alias("total")]


def fourier_weights(dim: int, components: int = 100, gamma: float = 1.0, seed: int = 7):
    """Random Fourier weights for an RBF kernel: W ~ N(0, 2 gamma I), b ~ U(0, 2 pi)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return w, b


def fourier_features(df: DataFrame, dim: int, components: int = 100, gamma: float = 1.0,
                     seed: int = 7, input_col: str = "features",
                     output_col: str = "features") -> DataFrame:
    """Random cosine features approximating exp(-gamma |x - y|^2) (Rahimi and Recht).

    The weights are a ``components x dim`` matrix drawn once on the driver and
    inlined as literals, so each row's projection is generated code.
    """
    w, b = fourier_weights(dim, components, gamma, seed)
    x = F.col(input_col)
    scale = math.sqrt(2.0 / components)
    comps = []
    for k in range(components):
        dot = F.lit(float(b[k]))
        for j in range(dim):
            dot = dot + x[j] * F.lit(float(w[k, j]))
        comps.append(F.lit(scale) * F.cos(dot))
    others = [c for c in df.columns if c != output_col and c != input_col]
    return df.select(*others, F.array(*comps).alias(output_col))


def assign_folds(pairs: DataFrame, k: int = 10) -> DataFrame:
    """A fixed fold per game: a hash of the game id alone, so mirrored rows
    share a fold and every fold holds equal label counts."""
    return pairs.withColumn("fold", F.pmod(F.xxhash64("game_id"), F.lit(k)).cast("int"))


def class_balance(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def cap_training_set(pairs: DataFrame, games: int = 15000) -> DataFrame:
    """Rows of the first ``games`` game ids (code-point order); no game is split.

    The kept ids are a top-k of bounded size, so the semi-join broadcasts at
    most ``games`` keys.
    """
    first = pairs.select("game_id").distinct().orderBy("game_id").limit(games)
    return pairs.join(F.broadcast(first), "game_id", "left_semi")


def as_vectors(df: DataFrame, input_col: str = "features", output_col: str = "features"):
    """Dense ML vectors from an array column."""
    others = [c for c in df.columns if c not in (input_col, output_col)]
    return df.select(*others, array_to_vector(F.col(input_col)).alias(output_col))
