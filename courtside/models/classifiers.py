"""Named classifiers, fitted and stored with Spark ML.

Every fit is a distributed Spark ML job over a DataFrame with a ``features``
vector column and a double ``label`` column. Regularisation strengths are
given as a penalty ``C`` on the summed loss and turned into Spark's per-row
``regParam = 1 / (C * rows)``, which states the same objective.
"""

from __future__ import annotations

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LinearSVC, LinearSVCModel, LogisticRegression,
    LogisticRegressionModel, MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier, NaiveBayes, NaiveBayesModel,
    RandomForestClassificationModel, RandomForestClassifier)

# Boosted trees as used for production scoring: learning rate, depth, row and
# column sampling, and seed.
BOOSTING = {"stepSize": 0.1, "maxDepth": 5, "subsamplingRate": 0.8,
            "featureSubsetStrategy": "0.8", "seed": 27}

NAMES = ("hinge_linear", "multinomial_nb", "gaussian_nb", "logistic", "linear_svm",
         "random_forest", "boosted_trees", "mlp")

MODEL_TYPES = {
    "hinge_linear": LinearSVCModel, "linear_svm": LinearSVCModel,
    "multinomial_nb": NaiveBayesModel, "gaussian_nb": NaiveBayesModel,
    "logistic": LogisticRegressionModel, "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel, "mlp": MultilayerPerceptronClassificationModel,
}


def per_row(c: float, rows: int) -> float:
    """Spark's ``regParam`` for a penalty ``c`` on the loss summed over ``rows``."""
    return 1.0 / (c * max(rows, 1))


def make_classifier(name: str, rows: int = 1, dim: int | None = None, rounds: int = 100,
                    c: float = 1.0):
    """The estimator registered under ``name``; unknown names are rejected.

    ``rows`` is the training row count (for ``C``-style penalties), ``dim`` the
    feature width (for the network), ``rounds`` the boosted tree count.
    """
    if name == "hinge_linear":
        # Linear model on hinge loss with a fixed L2 weight of 1e-4 per row.
        return LinearSVC(regParam=1e-4, maxIter=50, standardization=False)
    if name == "linear_svm":
        return LinearSVC(regParam=per_row(c, rows), maxIter=50, standardization=False)
    if name == "logistic":
        return LogisticRegression(regParam=per_row(c, rows), elasticNetParam=0.0, maxIter=1000,
                                  standardization=False)
    if name == "multinomial_nb":
        return NaiveBayes(modelType="multinomial", smoothing=1.0)
    if name == "gaussian_nb":
        return NaiveBayes(modelType="gaussian")
    if name == "random_forest":
        # Trees grow as deep as Spark allows (30 levels).
        return RandomForestClassifier(numTrees=100, maxDepth=30, featureSubsetStrategy="sqrt",
                                      seed=1)
    if name == "boosted_trees":
        return GBTClassifier(maxIter=rounds, lossType="logistic", **BOOSTING)
    if name == "mlp":
        if dim is None:
            raise ValueError("the network needs the feature width")
        return MultilayerPerceptronClassifier(layers=[dim, 5, 2, 2], solver="l-bfgs", seed=1,
                                              maxIter=200)
    raise ValueError(f"unknown classifier {name!r}; known: {', '.join(NAMES)}")


def save_model(model, path: str) -> str:
    """Save a fitted model (overwriting); an unfitted estimator is rejected."""
    if not isinstance(model, (Model, PipelineModel)):
        raise TypeError(f"only fitted models can be saved, not {type(model).__name__}")
    model.write().overwrite().save(path)
    return path


def load_model(name: str, path: str):
    """Reload a model saved by ``save_model`` as the type ``name`` fits."""
    if name not in MODEL_TYPES:
        raise ValueError(f"unknown classifier {name!r}; known: {', '.join(NAMES)}")
    return MODEL_TYPES[name].load(path)
