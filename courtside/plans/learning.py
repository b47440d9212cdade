"""Training, validation and scoring jobs on the dense and hashed training sets.

Training sets are checkpointed once (to the session's checkpoint folder) so
the many fits of a validation read stored rows instead of replaying the
feature plan, and a lost executor re-reads them instead of recomputing.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import to_utc
from courtside.models import classifiers as C
from courtside.models import evaluation as E
from courtside.models import form_model, strength
from courtside.models.form_model import FormModel
from courtside.operators import features as f
from courtside.operators import games as g
from courtside.operators import heuristics as h
from courtside.operators import training as t
from courtside.plans import features as FT
from courtside.plans import params as P
from courtside.session import checkpointed, run_path, table_path
from courtside.sources.tables import read_table, scan_appearances

CV_CLASSIFIERS = ("logistic", "gaussian_nb", "random_forest", "boosted_trees")
REPORT_CLASSIFIERS = ("hinge_linear", "multinomial_nb", "logistic", "linear_svm")
GRID = (0.1, 0.25)


def staged(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, lineage cut."""
    return checkpointed(spark, df)


def dense_training_set(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                       days: int = P.LOOKBACK_DAYS, k: int = 10) -> DataFrame:
    """Difference pairs as vectors with a game-grouped fold, staged."""
    pairs = FT.difference_pairs(spark, data_dir, cut, days)
    return staged(spark, t.as_vectors(t.assign_folds(pairs, k)))


def cross_validate(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                   days: int = P.LOOKBACK_DAYS, k: int = 10,
                   classifiers=CV_CLASSIFIERS) -> DataFrame:
    """classifier, precision, recall, f1: means over ``k`` game-grouped folds."""
    data = dense_training_set(spark, data_dir, cut, days, k)
    out = None
    for name in classifiers:
        cv = E.cross_validate(data, name, k)
        out = cv if out is None else out.unionByName(cv)
    return out


def grid_search(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                days: int = P.LOOKBACK_DAYS, k: int = 5, cs=GRID, gammas=GRID) -> DataFrame:
    """c, gamma, accuracy, best of a linear SVM over ``k`` folds.

    The kernel is linear, so gamma cannot change a fit: each ``c`` is fitted
    once per fold and its accuracy is reported for every gamma.
    """
    data = dense_training_set(spark, data_dir, cut, days, k)
    parts = []
    for c in cs:
        models = E.fold_models(data, "linear_svm", k, c=c)
        acc = E.fold_scores(E.held_out_predictions(data, models)) \
            .agg(F.avg("accuracy").alias("accuracy"))
        parts.append(acc.select(F.lit(float(c)).alias("c"), "accuracy"))
    by_c = parts[0]
    for p in parts[1:]:
        by_c = by_c.unionByName(p)
    grid = by_c.crossJoin(F.broadcast(
        data.sparkSession.createDataFrame([(float(x),) for x in gammas], "gamma double")))
    best = grid.orderBy(F.col("accuracy").desc(), "c", "gamma").limit(1) \
        .select("c", "gamma", F.lit(True).alias("best"))
    return (grid.join(F.broadcast(best), ["c", "gamma"], "left")
            .select("c", "gamma", "accuracy",
                    F.coalesce(F.col("best"), F.lit(False)).alias("best")))


def form_model_path(spark: SparkSession, data_dir: str, cut, days: int) -> str:
    return table_path(spark, "form_models", data_dir, to_utc(cut).isoformat(), str(days))


def fit_form_model(spark: SparkSession, rows: DataFrame, cut, days: int,
                   rounds: int | None = None, **tuning) -> FormModel:
    """The form-difference model of the decided games in the ``days`` before ``cut``."""
    pairs = t.assign_folds(FT.difference_pairs_table(rows, cut, days), tuning.get("k", 5))
    return form_model.fit(staged(spark, t.as_vectors(pairs)), to_utc(cut).isoformat(), f.FORM, rounds, **tuning)


def train_form_model(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                     days: int = P.LOOKBACK_DAYS, **tuning) -> FormModel:
    """Tune, fit and store the model of ``cut``; returns the stored copy, loaded again."""
    path = form_model_path(spark, data_dir, cut, days)
    fit_form_model(spark, scan_appearances(spark, data_dir), cut, days, **tuning).save(spark, path)
    return FormModel.load(spark, path)


def stored_form_model(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                      days: int = P.LOOKBACK_DAYS, rounds: int | None = None) -> FormModel:
    """The stored model of ``cut``, trained first if there is none yet.

    With ``rounds``, a model of that many trees is fitted for this call instead.
    """
    if rounds is not None:
        return fit_form_model(spark, scan_appearances(spark, data_dir), cut, days, rounds)
    return (FormModel.load(spark, form_model_path(spark, data_dir, cut, days))
            or train_form_model(spark, data_dir, cut, days))


def tune_boosting_rounds(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                         days: int = P.LOOKBACK_DAYS, k: int = 5, max_rounds: int = 1000,
                         patience: int = 50, first: int = 100) -> DataFrame:
    """rounds, validation_loss: the boosted-tree count picked by ``k``-fold
    validation with early stopping. The model refitted on all rows with that
    count is stored for the scoring jobs."""
    about = train_form_model(spark, data_dir, cut, days, k=k, max_rounds=max_rounds,
                             patience=patience, first=first).about
    return spark.createDataFrame([(about.rounds, about.validation_loss)],
                                 "rounds int, validation_loss double")


def train_production_model(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                           days: int = P.LOOKBACK_DAYS, horizon_days: int = P.HORIZON_DAYS,
                           **tuning) -> DataFrame:
    """Train and store the model that the scoring jobs load, and check it on later games.

    One row: cut_date, features, training_rows, rounds, and the number of
    games of the horizon that had a result, with the accuracy and the area
    under the ROC curve of the stored copy's "home wins" on them. Games whose
    difference is all zero are left out. A figure without the games it needs
    is null.
    """
    model = train_form_model(spark, data_dir, cut, days, **tuning)
    rows = scan_appearances(spark, data_dir)
    later = g.in_horizon(rows, cut, horizon_days)
    result = g.distinct_games(later, ("won_by",)).where(F.col("won_by").isin("Home", "Away"))
    form = f.fixture_form(g.history_window(rows, cut, days), later, g.upcoming_games(rows, cut, horizon_days))
    games = (f.side_difference(form).where(F.exists("diff", lambda x: x != 0)).join(result, "game_id")
             .select("diff", (F.col("won_by") == "Home").cast("double").alias("label")))
    scored = staged(spark, model.score(games, f.FORM).select(
        "label", "prediction", vector_to_array("probability")[1].alias("p1")))
    count, labels = scored.agg(F.count("*"), F.countDistinct("label")).first()
    accuracy, auc = E.accuracy_and_auc(spark, scored).first() if count else (None, None)
    about = model.about
    return spark.createDataFrame(
        [(to_utc(cut).date(), list(about.features), about.training_rows, about.rounds, count, accuracy,
          auc if labels == 2 else None)],
        "cut_date date, features array<string>, training_rows long, rounds int, holdout_games long, "
        "holdout_accuracy double, holdout_auc double")


def held_out_scores(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                    days: int = P.LOOKBACK_DAYS, k: int = 10,
                    name: str = "logistic") -> DataFrame:
    """fold, label, prediction, p1 of every training row, scored by the fold
    model that did not see it."""
    data = dense_training_set(spark, data_dir, cut, days, k)
    return E.held_out_predictions(data, E.fold_models(data, name, k))


def accuracy_and_auc(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                     days: int = P.LOOKBACK_DAYS, k: int = 10,
                     name: str = "logistic") -> DataFrame:
    """accuracy, auc of held-out scores of the dense training set."""
    return E.accuracy_and_auc(spark, held_out_scores(spark, data_dir, cut, days, k, name))


def class_report(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                 days: int = P.LOOKBACK_DAYS, k: int = 10,
                 name: str = "logistic") -> DataFrame:
    """label, precision, recall, f1, support of held-out scores per class."""
    return E.class_report(held_out_scores(spark, data_dir, cut, days, k, name))


def model_roundtrip(spark: SparkSession, data_dir: str, cut=P.TRAINING_CUT,
                    days: int = P.LOOKBACK_DAYS, name: str = "logistic") -> DataFrame:
    """game_id, label, probability, reloaded_probability of a saved and reloaded fit."""
    data = dense_training_set(spark, data_dir, cut, days)
    rows = data.count()
    model = C.make_classifier(name, rows=rows).fit(data)
    path = C.save_model(model, run_path(spark, "models") + f"/{name}")
    reloaded = C.load_model(name, path)
    for m, suffix in ((model, "a"), (reloaded, "b")):
        m.setPredictionCol(f"prediction_{suffix}").setProbabilityCol(f"probability_{suffix}")
        m.setRawPredictionCol(f"raw_{suffix}")
    scored = reloaded.transform(model.transform(data))
    return scored.select("game_id", "label",
                         vector_to_array("probability_a")[1].alias("probability"),
                         vector_to_array("probability_b")[1].alias("reloaded_probability"))


def score_pairs(model: FormModel, pairs: DataFrame, home: str, away: str) -> DataFrame:
    """Adds game_winner (home for class 1, else away) and probability in percent."""
    scored = model.score(pairs, f.FORM)
    return scored.withColumn("game_winner", F.when(F.col("prediction") == 1.0, F.col(home))
                             .otherwise(F.col(away))) \
        .withColumn("probability", F.array_max(vector_to_array("probability")) * 100.0)


def predict_matchups(spark: SparkSession, data_dir: str, cut=P.SCORING_CUT,
                     days: int = P.LOOKBACK_DAYS, model_cut=P.TRAINING_CUT,
                     rounds: int | None = None) -> DataFrame:
    """request_id, team_a, team_b, game_winner, probability of requested pairings,
    scored by the stored model of ``model_cut``.

    Each name gets its form over the window with its own latest season; an
    unknown or null name gets zeros. Pairings whose difference is all zero
    are not scored.
    """
    rows = scan_appearances(spark, data_dir)
    window = g.history_window(rows, cut, days)
    vecs = t.form_array(f.team_form(window, season_scope="team"))
    requests = read_table(spark, data_dir, "matchup_requests")
    a = vecs.select(F.col("team_name").alias("team_a"), F.col("vec").alias("_a"))
    b = vecs.select(F.col("team_name").alias("team_b"), F.col("vec").alias("_b"))
    pairs = (requests.join(a, "team_a", "left").join(b, "team_b", "left")
             .select("request_id", "team_a", "team_b",
                     F.zip_with(F.coalesce("_a", t.zeros()), F.coalesce("_b", t.zeros()),
                                lambda x, y: x - y).alias("diff"))
             .where(F.exists("diff", lambda x: x != 0)))
    model = stored_form_model(spark, data_dir, model_cut, days, rounds)
    return score_pairs(model, pairs, "team_a", "team_b").select(
        "request_id", "team_a", "team_b", "game_winner", "probability")


def hashed_training_set(spark: SparkSession, rows: DataFrame, k: int = 10,
                        width: int = 2 ** 20) -> DataFrame:
    """Hashed identity tokens of labelled sides with game-grouped folds, staged."""
    hashed = t.hashed_features(t.matchup_tokens(rows), width)
    data = staged(spark, t.assign_folds(hashed, k).select("game_id", "label", "features",
                                                          "fold"))
    return t.compact_slots(data)


def comparison_report(spark: SparkSession, data_dir: str, k: int = 10,
                      divisions=P.SUBSET_DIVISIONS,
                      classifiers=REPORT_CLASSIFIERS) -> DataFrame:
    """dataset, method, precision, recall, f_score for both heuristics and
    ``k``-fold validated classifiers, on all rows and on a division subset."""
    rows = scan_appearances(spark, data_dir)
    datasets = (("all", rows), ("subset", rows.where(F.col("division_name").isin(*divisions))))
    out = []
    for label, subset in datasets:
        for method, fn in (("net_wins", h.net_wins_backtest), ("ranking", h.ranking_backtest)):
            out.append(fn(subset).select(F.lit(label).alias("dataset"),
                                         F.lit(method).alias("method"),
                                         F.col("precision").cast("double").alias("precision"),
                                         F.col("recall").cast("double").alias("recall"),
                                         F.col("f_score").cast("double").alias("f_score")))
        data = hashed_training_set(spark, subset, k)
        for name in classifiers:
            # Naive Bayes smooths over every slot, so it sees the full width;
            # the linear fits see the used slots, which gives the same model.
            col = "features" if name.endswith("_nb") else "compact"
            cv = E.cross_validate(data, name, k, features_col=col)
            out.append(cv.select(F.lit(label).alias("dataset"),
                                 F.col("classifier").alias("method"), "precision", "recall",
                                 F.col("f1").alias("f_score")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_id, games, strength of every player with a decided game, rated from all
    results at once with team-mates and opponents taken into account."""
    return strength.player_strength(scan_appearances(
        spark, data_dir, ["game_id", "player_id", "is_home", "won_by"]))
