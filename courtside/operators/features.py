"""Team and game-side features: records, seasons, tournaments and rankings.

Every feature is a grouped aggregate over all teams at once. The per-team
loops of a row-oriented implementation become one pass over "incidence" rows,
one row per game and each distinct name that game mentions (home, away,
winner, loser), so a team's wins, losses and tournaments come from a single
``groupBy`` that Spark combines partially before shuffling.

Feature order is fixed, because models read positions:
form = wins, losses, season_wins, season_losses, tournaments, ranking_mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import has_text, settled, signed_result_col, zero_fill
from courtside.operators.games import distinct_games, history_before
from courtside.operators.heuristics import leave_one_out

FORM = ("wins", "losses", "season_wins", "season_losses", "tournaments", "ranking_mean")
CAREER = ("wins", "losses", "season_wins", "season_losses", "season_tournaments", "tournaments",
          "games_per_tournament", "wins_per_tournament", "points_per_win", "points_per_loss",
          "ranking_mean")
COUNT_COLUMNS = ("wins", "losses", "season_wins", "season_losses", "tournaments",
                 "season_tournaments")


def window_games(rows: DataFrame) -> DataFrame:
    """One row per game with the game-level columns the features read."""
    return distinct_games(rows, ("event_start", "event_name", "season", "home_team",
                                 "away_team", "winner", "loser"))


def incidence(games: DataFrame) -> DataFrame:
    """One row per game and distinct name among its home, away, winner and loser."""
    names = F.array_distinct(F.filter(F.array("home_team", "away_team", "winner", "loser"),
                                      lambda x: x.isNotNull()))
    t = F.col("team")
    return (games.select("*", F.explode(names).alias("team"))
            .select("game_id", "team", "event_name", "season",
                    F.coalesce((F.col("home_team") == t) | (F.col("away_team") == t),
                               F.lit(False)).alias("is_side"),
                    F.coalesce(F.col("winner") == t, F.lit(False)).alias("is_winner"),
                    F.coalesce(F.col("loser") == t, F.lit(False)).alias("is_loser"),
                    has_text("winner").alias("decided")))


def _record_aggs(season: Column) -> list[Column]:
    in_season = F.coalesce(F.col("season") == season, F.lit(False))
    return [
        F.count_if("is_winner").alias("wins"),
        F.count_if("is_loser").alias("losses"),
        F.count_if(F.col("is_winner") & in_season).alias("season_wins"),
        F.count_if(F.col("is_loser") & in_season).alias("season_losses"),
        F.countDistinct(F.when(F.col("is_side"), F.col("event_name"))).alias("tournaments"),
        F.countDistinct(F.when(F.col("is_side") & in_season, F.col("event_name")))
        .alias("season_tournaments"),
    ]


def team_counts(games: DataFrame, season_scope: str = "global") -> DataFrame:
    """Per name: wins, losses, season record and tournaments over ``games``.

    ``season_scope='global'`` takes "this season" as the largest season of the
    whole input (a scalar subquery, broadcast as one value); ``'team'`` takes
    each team's own largest season among games where it is home or away.
    Also returns ``has_side`` (home or away in some game) and ``has_result``
    (winner or loser of a decided game) so callers choose their team sets.
    """
    inc = incidence(games)
    flags = [F.max(F.col("is_side").cast("int")).alias("has_side"),
             F.max(((F.col("is_winner") | F.col("is_loser")) & F.col("decided")).cast("int"))
             .alias("has_result")]
    if season_scope == "global":
        season = games.agg(F.max("season")).scalar()
        return inc.groupBy("team").agg(*_record_aggs(season), *flags)
    if season_scope != "team":
        raise ValueError(f"unknown season scope {season_scope!r}")
    own = (inc.where("is_side").groupBy("team")
           .agg(F.max("season").alias("_team_season")))
    return (inc.join(own, "team", "left").groupBy("team")
            .agg(*_record_aggs(F.col("_team_season")), *flags))


def latest_rows(rows: DataFrame, key: str = "team_name") -> DataFrame:
    """As-of lookup: each key's rows at its largest ``event_start``.

    A grouped max joined back on (key, start) keeps a hot team's rows spread
    over many tasks, unlike a window partitioned by the team.
    """
    latest = rows.groupBy(key).agg(F.max("event_start").alias("event_start"))
    return rows.join(latest, [key, "event_start"], "left_semi")


def core_players(latest: DataFrame, key: str = "team_name", n: int = 4) -> DataFrame:
    """The ``n`` players with most rows per key; ties by ascending player id."""
    counts = latest.groupBy(key, "player_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ranking_points").alias("ranking_points"))
    order = Window.partitionBy(key).orderBy(F.col("rows").desc(), F.col("player_id"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n))


def core_ranking(window_rows: DataFrame, n: int = 4) -> DataFrame:
    """Mean ranking of each team's core players at its latest window start."""
    core = core_players(latest_rows(window_rows.where(F.col("team_name").isNotNull())), n=n)
    return core.groupBy("team_name").agg(settled(F.avg("ranking_points")).alias("ranking_mean"))


def team_form(window_rows: DataFrame, season_scope: str = "global",
              roster: str = "core_four") -> DataFrame:
    """Six form features per team over the look-back window.

    Teams are names that won or lost a decided window game. ``roster`` picks
    the ranking: ``core_four`` (four most frequent players at the team's latest
    start), ``row_weighted`` (every row at that start, repeated rows included)
    or ``both_sides`` (core four from both sides of its games at its latest
    start as home or away team).
    """
    counts = team_counts(window_games(window_rows), season_scope).where(F.col("has_result") == 1)
    if roster == "core_four":
        ranking = core_ranking(window_rows)
    elif roster == "row_weighted":
        ranking = (latest_rows(window_rows).groupBy("team_name")
                   .agg(settled(F.avg("ranking_points")).alias("ranking_mean")))
    elif roster == "both_sides":
        ranking = both_sides_ranking(window_rows)
    else:
        raise ValueError(f"unknown roster option {roster!r}")
    out = (counts.join(ranking.withColumnRenamed("team_name", "team"), "team", "left")
           .select(F.col("team").alias("team_name"),
                   *[F.col(c).cast("bigint").alias(c) for c in FORM[:5]],
                   F.coalesce(F.col("ranking_mean"), F.lit(0.0)).cast("double")
                   .alias("ranking_mean")))
    if roster == "row_weighted":
        no_result = (F.col("wins") == 0) & (F.col("losses") == 0)
        out = out.select("team_name", *[F.when(no_result, F.lit(0).cast(out.schema[c].dataType))
                                        .otherwise(F.col(c)).alias(c) for c in FORM])
    return out


def both_sides_ranking(window_rows: DataFrame, n: int = 4) -> DataFrame:
    """Core-four ranking drawn from both sides of a team's games."""
    by_team = (window_rows.select(F.explode(F.array_distinct(F.array("home_team", "away_team")))
                                  .alias("side_team"), "player_id", "ranking_points",
                                  "event_start"))
    core = core_players(latest_rows(by_team, "side_team"), key="side_team", n=n)
    return (core.groupBy(F.col("side_team").alias("team_name"))
            .agg(settled(F.avg("ranking_points")).alias("ranking_mean")))


def team_record(window_rows: DataFrame) -> DataFrame:
    """Record, season record and tournaments of every home or away name."""
    counts = team_counts(window_games(window_rows), "global").where(F.col("has_side") == 1)
    return counts.select(F.col("team").alias("team_name"), "wins", "losses", "season_wins",
                         "season_losses", "tournaments", "season_tournaments")


def tournaments_played(window_rows: DataFrame) -> DataFrame:
    """Distinct tournaments per team, by side name and by the rows' team name."""
    season = window_rows.agg(F.max("season")).scalar()
    by_side = (window_rows.select(F.explode(F.array_distinct(F.array("home_team", "away_team")))
                                  .alias("team_name"), "event_name", "season")
               .withColumn("variant", F.lit("by_side")))
    by_name = window_rows.select("team_name", "event_name", "season") \
        .withColumn("variant", F.lit("by_team_name"))
    both = by_side.unionByName(by_name).where(F.col("team_name").isNotNull())
    in_season = F.coalesce(F.col("season") == season, F.lit(False))
    return both.groupBy("variant", "team_name").agg(
        F.countDistinct("event_name").alias("tournaments"),
        F.countDistinct(F.when(in_season, F.col("event_name"))).alias("season_tournaments"))


def side_games(rows: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Per (team as home or away, game): event, season and whether it won/lost.

    ``games`` is the game table of ``rows`` when the caller already has it.
    """
    games = window_games(rows) if games is None else games
    t = F.col("team")
    return (games.select("*", F.explode(F.array_distinct(F.array("home_team", "away_team")))
                         .alias("team"))
            .select("team", "game_id", "event_name", "season",
                    F.coalesce(F.col("winner") == t, F.lit(False)).alias("won"),
                    F.coalesce(F.col("loser") == t, F.lit(False)).alias("lost")))


def per_tournament(rows: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Per team: mean games per tournament entered and mean wins over
    tournaments with at least one win (0 when there are none)."""
    by_event = side_games(rows, games).groupBy("team", "event_name").agg(
        F.count(F.lit(1)).alias("_games"), F.count_if("won").alias("_wins"))
    return by_event.groupBy(F.col("team").alias("team_name")).agg(
        F.coalesce(F.avg("_games"), F.lit(0.0)).alias("games_per_tournament"),
        F.coalesce(F.avg(F.when(F.col("_wins") > 0, F.col("_wins"))), F.lit(0.0))
        .alias("wins_per_tournament"))


def points_per_result(rows: DataFrame) -> DataFrame:
    """Own points in wins and in losses, averaged over player rows per side.

    For each of home and away, the mean of the side's points over all rows of
    the games the team won (or lost) on that side is truncated to a whole
    number, a missing mean counts as 0, and the two are halved.
    """
    teams = F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team")
    t = F.col("team")
    per_row = rows.select(
        teams, "home_points", "away_points",
        (F.col("home_team") == t).alias("home"), (F.col("away_team") == t).alias("away"),
        (F.col("winner") == t).alias("won"), (F.col("loser") == t).alias("lost"))

    def mean(side: str, result: str, points: str) -> Column:
        m = F.avg(F.when(F.col(side) & F.col(result), F.col(points)))
        return F.coalesce(m.cast("bigint"), F.lit(0))

    agg = per_row.groupBy(F.col("team").alias("team_name")).agg(
        mean("home", "won", "home_points").alias("_hw"),
        mean("away", "won", "away_points").alias("_aw"),
        mean("home", "lost", "home_points").alias("_hl"),
        mean("away", "lost", "away_points").alias("_al"))
    return agg.select("team_name",
                      ((F.col("_hw") + F.col("_aw")) / 2).alias("points_per_win"),
                      ((F.col("_hl") + F.col("_al")) / 2).alias("points_per_loss"))


def team_career(rows: DataFrame, cut, games: DataFrame | None = None) -> DataFrame:
    """Eleven all-time features before the cut for every home or away name.

    All eleven are 0 for a team without a win or a loss. ``games`` is the
    game table of the rows before the cut when the caller has staged it; the
    record counts and the per-tournament means both read it.
    """
    before = history_before(rows, cut)
    games = window_games(before) if games is None else games
    counts = (team_counts(games, "team").where(F.col("has_side") == 1)
              .withColumnRenamed("team", "team_name"))
    ranking = (latest_rows(before.where(F.col("team_name").isNotNull()))
               .groupBy("team_name", "player_id").agg(F.min("ranking_points").alias("_r"))
               .groupBy("team_name").agg(settled(F.avg("_r")).alias("ranking_mean")))
    joined = (counts.join(per_tournament(before, games), "team_name", "left")
              .join(points_per_result(before), "team_name", "left")
              .join(ranking, "team_name", "left"))
    no_result = (F.col("wins") == 0) & (F.col("losses") == 0)
    out = []
    for c in CAREER:
        if c in COUNT_COLUMNS:
            out.append(F.when(no_result, F.lit(0)).otherwise(F.col(c)).cast("bigint").alias(c))
        else:
            out.append(F.when(no_result, F.lit(0.0))
                       .otherwise(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c))
    return joined.select("team_name", *out)


def form_vector(df: DataFrame, prefix: str = "") -> Column:
    """The six form values as an array of doubles, NaN and null as 0."""
    return F.array(*[zero_fill(F.col(prefix + c)) for c in FORM])


def fixture_form(window_rows: DataFrame, horizon_rows: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Six scoring features per upcoming game and side.

    Record and tournaments come from the look-back window with each team's own
    season; the ranking is the mean over the distinct players listed for that
    game and side, so every game uses its own roster. Unknown teams get zeros.
    """
    counts = team_counts(window_games(window_rows), "team")
    sides = upcoming.select("game_id", F.explode(F.array(
        F.struct(F.lit(1).alias("is_home"), F.col("home_team").alias("team")),
        F.struct(F.lit(0).alias("is_home"), F.col("away_team").alias("team")))).alias("s")) \
        .select("game_id", "s.is_home", "s.team")
    roster = (horizon_rows.groupBy("game_id", "is_home", "player_id")
              .agg(F.min("ranking_points").alias("_r"))
              .groupBy("game_id", "is_home").agg(settled(F.avg("_r")).alias("ranking_mean")))
    joined = (sides.join(counts, "team", "left")
              .join(roster, ["game_id", "is_home"], "left"))
    return joined.select(
        "game_id", "is_home", "team",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FORM[:5]],
        F.coalesce(F.col("ranking_mean"), F.lit(0.0)).cast("double").alias("ranking_mean"))


def side_difference(form: DataFrame) -> DataFrame:
    """Home-minus-away feature difference per game."""
    vec = form_vector(form)
    per_game = form.groupBy("game_id").agg(
        F.max(F.when(F.col("is_home") == 1, vec)).alias("_home"),
        F.max(F.when(F.col("is_home") == 0, vec)).alias("_away"))
    zeros = F.array_repeat(F.lit(0.0), len(FORM))
    return per_game.select("game_id", F.zip_with(F.coalesce("_home", zeros),
                                                 F.coalesce("_away", zeros),
                                                 lambda x, y: x - y).alias("diff"))


def player_totals(rows: DataFrame) -> DataFrame:
    """Per player: distinct games, summed signed results and summed rankings.

    Each distinct (player, game, team) counts once, as in the leave-one-out
    heuristics, so a repeated row never doubles a total.
    """
    values = rows.groupBy("player_id", "game_id", "team_name").agg(
        F.min(F.col("ranking_points")).alias("_rank"),
        F.min(signed_result_col()).alias("_net"))
    return values.groupBy("player_id").agg(
        F.countDistinct("game_id").alias("games"),
        F.sum("_net").cast("bigint").alias("net_wins"),
        settled(F.sum("_rank")).cast("double").alias("ranking_total"))


def team_scores(rows: DataFrame) -> DataFrame:
    """Per game and team name: the summed leave-one-out net wins and rankings
    of its distinct players, the two scores the heuristics compare."""
    return leave_one_out(rows).groupBy("game_id", "team_name").agg(
        F.sum("net_loo").cast("bigint").alias("net_wins_score"),
        settled(F.sum("loo")).cast("double").alias("ranking_score"))


def current_season(window_rows: DataFrame) -> DataFrame:
    """Per home or away name: its own largest season and the window's largest.

    Training reads the window-wide season; scoring reads each team's own. The
    window-wide value is one aggregate row joined by broadcast, never a
    window over the whole table.
    """
    games = window_games(window_rows)
    overall = window_rows.agg(F.max("season").alias("overall_season"))
    own = (games.select(F.explode(F.array_distinct(F.array("home_team", "away_team")))
                        .alias("team_name"), "season")
           .where(F.col("team_name").isNotNull())
           .groupBy("team_name").agg(F.max("season").alias("team_season")))
    return own.crossJoin(F.broadcast(overall))


def season_record(window_rows: DataFrame, season_scope: str = "global") -> DataFrame:
    """Wins, losses and tournaments of every home or away name within the
    current season; a game with no season never counts."""
    counts = team_counts(window_games(window_rows), season_scope).where(F.col("has_side") == 1)
    return counts.select(F.col("team").alias("team_name"), "season_wins", "season_losses",
                         "season_tournaments")


def roster_ranking_mean(window_rows: DataFrame, n: int = 4) -> DataFrame:
    """Per team name: mean ranking of its core players at its latest start, 0 if none."""
    teams = window_rows.where(F.col("team_name").isNotNull()).select("team_name").distinct()
    return (teams.join(core_ranking(window_rows, n), "team_name", "left")
            .select("team_name", F.coalesce(F.col("ranking_mean"), F.lit(0.0))
                    .cast("double").alias("ranking_mean")))


def appearance_ranking_mean(window_rows: DataFrame) -> DataFrame:
    """Per team name: mean ranking over all its rows at its latest start, so a
    player listed twice weighs twice."""
    latest = latest_rows(window_rows.where(F.col("team_name").isNotNull()))
    return latest.groupBy("team_name").agg(
        F.coalesce(settled(F.avg("ranking_points")), F.lit(0.0)).cast("double")
        .alias("ranking_mean"))


def roster_ranking_sum(rows: DataFrame) -> DataFrame:
    """Per game and team name: the summed ranking of the side's rows."""
    return rows.groupBy("game_id", "team_name").agg(
        settled(F.sum("ranking_points")).cast("double").alias("ranking_total"))


def core_player_details(window_rows: DataFrame, n: int = 4) -> DataFrame:
    """Name and ranking of each core player of each team, once per team and player."""
    latest = latest_rows(window_rows.where(F.col("team_name").isNotNull()))
    core = core_players(latest, n=n).select("team_name", "player_id", "ranking_points")
    names = (latest.join(core.select("team_name", "player_id"), ["team_name", "player_id"],
                         "left_semi")
             .groupBy("team_name", "player_id")
             .agg(F.min(F.struct("first_name", "last_name")).alias("_n")))
    return core.join(names, ["team_name", "player_id"]).select(
        "team_name", "player_id", F.col("_n.first_name").alias("first_name"),
        F.col("_n.last_name").alias("last_name"), "ranking_points")
