"""Toxicity severity by cumulative-link ordinal regression on sparse words.

A text's words are hashed to slots. All thresholds between grades share one weight per
slot: the chance that a text is graded above a threshold is the logistic function of its
summed weights less that threshold. An L1 penalty leaves only words with clear evidence.

Labels say toxic or not. A toxic text's grade comes from how many of its distinct words
occur almost only in toxic texts: fewer than the median of toxic texts is grade one, the
rest grade two. Null and empty texts have no words. Without a toxic text to learn from, all
severities are zero. Repeated rows are graded one by one. Other columns may have any name.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.training_rows import bounded_sample

SLOTS = 1 << 18
#: Labelled documents that the regression is fitted on, at most.
SAMPLE_LIMIT = 8_000
GRADES = 3
STEPS = 300
PENALTY = 1.5e-3
#: Letters of a stem.
STEM = 6
#: A word marks toxic texts if it is in at least so many, and so many times likelier there.
MARKED_IN, MARKED_RATIO = 3, 20
BLOCK_BYTES = 4_000_000

_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _slots(text: str) -> list[int]:
    """Slots of a text's distinct words and of their stems, whatever their case.

    A stem, a word's first letters, has further slots if the text has it twice and four
    times: inflected insults share a stem that one chance word may have too.
    """
    words = Counter(_WORD.findall(text.lower()))
    stems: Counter[str] = Counter()
    for word, count in words.items():
        stems[word[:STEM]] += count
    features = [*words, *(f"{stem}-{level}" for stem, count in stems.items()
                          for level in (1, 2, 4) if count >= level)]
    return list({zlib.crc32(feature.encode()) % SLOTS for feature in features})


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each document's run of ``values``; zero for an empty run."""
    ends = np.concatenate(([0.0], np.cumsum(values)))
    stops = np.cumsum(counts)
    return ends[stops] - ends[stops - counts]


def _above(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance that each document's grade lies above each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - sums[:, None], -60, 60)))


def grades(slots: Sequence[Sequence[int]], toxic: Sequence[int]) -> np.ndarray:
    """Grade zero to two of each labelled document."""
    seen = {label: Counter(slot for own, mark in zip(slots, toxic) if mark == label for slot in own)
            for label in (0, 1)}
    number = Counter(toxic)
    marked = {slot for slot, count in seen[1].items() if count >= MARKED_IN and
              count / number[1] > MARKED_RATIO * (seen[0][slot] + 0.5) / (number[0] + 1)}
    strength = np.array([len(marked.intersection(own)) for own in slots])
    marks = np.array(toxic)
    return np.where(marks == 0, 0, np.where(strength < np.median(strength[marks == 1]), 1, 2))


def fit_model(slots: Sequence[Sequence[int]], grade: np.ndarray, steps: int = STEPS) -> Model:
    """Proximal gradient ascent on the likelihood that each grade passes each threshold."""
    used, columns = np.unique(np.concatenate([np.array(own, dtype=np.int64) for own in slots]), return_inverse=True)
    counts = np.array([len(own) for own in slots])
    rows = np.repeat(np.arange(len(slots)), counts)
    weights, thresholds = np.zeros(len(used)), np.arange(1.0, GRADES)
    beyond = grade[:, None] >= np.arange(1, GRADES)
    # Toxic texts are rare, so each counts for more.
    balance = np.where(grade > 0, (grade > 0).mean(), (grade == 0).mean()) ** -0.5 / len(grade)
    squares, edge_squares = np.full(len(used), 1e-8), np.full(GRADES - 1, 1e-8)
    for _ in range(steps):
        error = (beyond - _above(_sums(weights[columns], counts), thresholds)) * balance[:, None]
        slope = np.bincount(columns, error.sum(axis=1)[rows], len(used))
        squares += slope * slope
        rate = 0.3 / np.sqrt(squares)
        weights += rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * PENALTY, 0)
        edge = error.sum(axis=0)
        edge_squares += edge * edge
        thresholds = np.sort(thresholds - 0.3 * edge / np.sqrt(edge_squares))
    full = np.zeros(SLOTS)
    full[used] = weights
    return Model(full, thresholds)


def fit(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_LIMIT) -> Model:
    """A model fitted on up to ``limit`` labelled documents."""
    chosen = bounded_sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), limit)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((doc_id, _slots(text), toxic) for block in text_blocks(batches)
                      for doc_id, text, toxic in zip(block.column("doc_id").to_pylist(), texts(block),
                                                     block.column("toxic").to_pylist()))
        slots, toxic = [own for _, own, _ in rows], [mark for _, _, mark in rows]
        if len(set(toxic)) == 2 and any(slots):
            model = fit_model(slots, grades(slots, toxic))
            used = np.flatnonzero(model.weights)
            yield pa.record_batch({"slots": [used], "weights": [model.weights[used]],
                                   "thresholds": [model.thresholds]})

    fitted = (sample.select("doc_id", "text", "toxic").repartition(1)
              .mapInArrow(learn, "slots array<bigint>, weights array<double>, thresholds array<double>").first())
    weights = np.zeros(SLOTS)
    if fitted is None:
        return Model(weights, np.full(GRADES - 1, np.inf))
    weights[fitted["slots"]] = fitted["weights"]
    return Model(weights, np.array(fitted["thresholds"]))


def grade(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, expected ``severity``, likeliest ``grade`` and ``toxic`` of every document.

    ``toxic`` is 1 if the text is likelier than not to be graded above zero.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            slots = [_slots(text) for text in texts(block)]
            counts = np.array([len(own) for own in slots])
            flat = np.fromiter((slot for own in slots for slot in own), dtype=np.int64, count=counts.sum())
            above = _above(_sums(weights[flat], counts), thresholds)
            chances = -np.diff(above, prepend=1, append=0, axis=1)
            yield pa.record_batch([block.column("doc_id"), pa.array(above.sum(axis=1)),
                                   pa.array(chances.argmax(axis=1), pa.int32()),
                                   pa.array(above[:, 0] > 0.5).cast(pa.int32())],
                                  ["doc_id", "severity", "grade", "toxic"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, severity double, grade int, toxic int")
