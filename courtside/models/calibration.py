"""Probabilities for margin classifiers by Platt scaling (Platt, 1999).

A linear SVM gives a signed margin, not a probability. A one-feature logistic regression
fitted on margins of rows the SVM did not train on maps margins to calibrated probabilities.
This is done for each of several folds, and a row's probability is the mean over the folds'
models. All fits are distributed jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def margins(model, df: DataFrame) -> DataFrame:
    """``df`` with the margin of class 1 as a one-slot vector ``margin``."""
    scored = model.transform(df.drop("rawPrediction", "prediction", "probability"))
    return scored.withColumn("margin", array_to_vector(F.array(vector_to_array("rawPrediction")[1]))).drop(
        "rawPrediction", "prediction")


@dataclass(frozen=True)
class CalibratedModel:
    """SVMs, each with the slope and intercept that turn its margins into log odds."""

    parts: Sequence[tuple[object, float, float]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` and ``probability``, the mean over the parts."""
        columns, scored = df.columns, df
        for place, (svm, slope, intercept) in enumerate(self.parts):
            odds = F.lit(slope) * vector_to_array("margin")[0] + F.lit(intercept)
            scored = margins(svm, scored).withColumn(f"_part_{place}", 1 / (1 + F.exp(-odds))).drop("margin")
        mean = sum(F.col(f"_part_{place}") for place in range(len(self.parts))) / len(self.parts)
        return scored.select(*columns, mean.alias("_mean")).select(
            *columns, array_to_vector(F.array(1 - F.col("_mean"), F.col("_mean"))).alias("probability"),
            (F.col("_mean") > 0.5).cast("double").alias("prediction"))


def fit_calibrated(fit: Callable[[DataFrame], object], data: DataFrame, fold: str = "calibration_fold",
                   parallel: int = 5) -> CalibratedModel:
    """For each value of ``fold``: an SVM from ``fit`` on the other rows, and a logistic map on its own."""
    def part(value: int) -> tuple[object, float, float]:
        svm = fit(data.where(F.col(fold) != value))
        platt = LogisticRegression(featuresCol="margin", labelCol="label", regParam=0.0, maxIter=1000).fit(
            margins(svm, data.where(F.col(fold) == value)))
        return svm, float(platt.coefficients[0]), float(platt.intercept)

    folds = sorted(row[0] for row in data.select(fold).distinct().collect())
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return CalibratedModel(list(pool.map(part, folds)))
