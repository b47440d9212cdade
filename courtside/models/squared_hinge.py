"""Linear support vector machine with squared hinge loss, fitted by Newton's method.

Minimises half the squared length of the weights plus ``c`` times the summed squares of
max(0, 1 - margin). The intercept is the weight of a constant 1 and is penalised like the
others. Where no row crosses its margin, this is a least-squares problem, so a few steps reach
the minimum (Keerthi and DeCoste, 2005).

Each step is one pass over the rows: tasks sum the products of their rows' features, and the
driver solves for the weights. It holds one number for each pair of features, so this suits
tables of up to a few thousand features, however many rows they have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SquaredHingeModel:
    weights: tuple[float, ...]
    intercept: float
    features: str = "features"

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``rawPrediction`` and ``prediction``."""
        products = F.zip_with(vector_to_array(self.features), F.lit(list(self.weights)), lambda x, w: x * w)
        margin = F.aggregate(products, F.lit(self.intercept), lambda total, x: total + x)
        return (rows.withColumn("rawPrediction", array_to_vector(F.array(-margin, margin)))
                .withColumn("prediction", (margin > 0).cast("double")))


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Over the rows within or beyond their margin: squared losses, and products of features
    with each other and with the labels."""
    width = len(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1) ** 2)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            y = 2 * batch.column("label").to_numpy() - 1
            x = np.column_stack((x, np.ones(len(x)), y))
            short = 1 - y * (x[:, :width] @ weights)
            x = x[short > 0]
            products = x.T @ x
            products[-1, -1] = (short[short > 0] ** 2).sum()
            total += products.ravel()
        yield pa.record_batch([np.arange(len(total)), total], ["place", "total"])

    found = (rows.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total"))
             .orderBy("place").collect())
    products = np.array([row[1] for row in found]).reshape(width + 1, width + 1) if found else np.zeros(
        (width + 1, width + 1))
    return products[-1, -1], products[:width, :width], products[:width, -1]


def fit(data: DataFrame, c: float = 1.0, features: str = "features", tolerance: float = 1e-8,
        most_steps: int = 200) -> SquaredHingeModel:
    """The model of ``data`` (a vector column and a 0/1 ``label``).

    Ends when the gradient has shrunk to ``tolerance`` times that at zero; a fit that does
    not get there raises an error.
    """
    first = data.select(features).first()
    if first is None:
        raise ValueError("there are no rows to fit on")
    rows = data.select(vector_to_array(features).alias("x"), F.col("label").cast("double"))
    best = np.zeros(len(first[0]) + 1)
    loss, products, labels = _sums(rows, best)
    lowest = c * loss
    start = np.linalg.norm(2 * c * labels)
    step, trial = 1.0, None
    for _ in range(most_steps):
        gradient = best + 2 * c * (products @ best - labels)
        if np.linalg.norm(gradient) <= tolerance * max(start, 1.0) or step < 1e-12:
            return SquaredHingeModel(tuple(best[:-1].tolist()), float(best[-1]), features)
        direction = np.linalg.solve(np.eye(len(best)) + 2 * c * products, -gradient)
        trial = best + step * direction
        loss, new_products, new_labels = _sums(rows, trial)
        value = trial @ trial / 2 + c * loss
        if value <= lowest + 1e-4 * step * (gradient @ direction) or np.isclose(value, lowest, rtol=1e-13, atol=0):
            best, lowest, products, labels, step = trial, value, new_products, new_labels, 1.0
        else:
            step /= 2
    raise RuntimeError(f"the fit has not converged after {most_steps} steps")
