"""Document quality from a conditional random field over its lines.

Every line is good or bad. A linear chain ties each line's state to measures of the line
and of its neighbours, and to the state before it. The forward and backward passes give
the probability that a line is good; a document's score is the mean of these, weighted by
the lines' lengths.

The field is fitted on a bounded sample of labelled documents, whose lines all take the
document's label. Null and empty texts are one empty line. Without both labels in the
sample every score is one half. Repeated rows are scored one by one. Other columns may
have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.training_rows import bounded_sample, held_out

#: Labelled documents that the field is fitted on, at most.
SAMPLE_LIMIT = 3_000
STEPS = 150
BLOCK_BYTES = 4_000_000

_SYMBOLS = regex.compile(r"[^\w\s.,;:'\"?!()-]")
_CAPITALS = regex.compile(r"\p{Lu}")
_MEASURES = 9


class Field(NamedTuple):
    """Weights of the measures, and of moving from one state to the next."""

    weights: np.ndarray
    moves: np.ndarray


def measures(line: str) -> tuple[float, ...]:
    """Scale-free measures of one line, each between about zero and one."""
    words = line.split()
    if not words:
        return (1.0, *[0.0] * (_MEASURES - 1))
    n, size = len(words), len(line)
    return (
        0.0,
        min(1.0, n / 50),
        len(_SYMBOLS.findall(line)) / n,
        len(_CAPITALS.findall(line)) / size,
        sum(map(line.count, "0123456789")) / size,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(words)) / n,
        min(1.0, size / n / 12),
        float(line.rstrip()[-1] in ".!?\"'"),
    )


def _inputs(documents: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's measures beside its neighbours', its weight, and lines per document."""
    lines = [text.split("\n") for text in documents]
    counts = np.array([len(own) for own in lines])
    own = np.array([measures(line) for each in lines for line in each], dtype=np.float64)
    sizes = np.array([len(line) + 1 for each in lines for line in each], dtype=np.float64)
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), sizes, counts


def _passes(evidence: np.ndarray, moves: np.ndarray, counts: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line's states, and the expected moves between states.

    Documents advance together, longest first, so each step is one array operation.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    chances = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    ahead, back = np.empty_like(chances), np.ones_like(chances)
    step = np.exp(moves)
    for place, number in enumerate(active):
        at = starts[:number] + place
        ahead[at] = chances[at] * (ahead[at - 1] @ step if place else 1)
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    moved = np.zeros((2, 2))
    for place in range(len(active) - 1, 0, -1):
        at = starts[:active[place]] + place
        rest = chances[at] * back[at]
        joint = ahead[at - 1][:, :, None] * step * rest[:, None, :]
        moved += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[at - 1] = rest @ step.T
        back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), moved


def fit_field(documents: Sequence[str], labels: Sequence[int], steps: int = STEPS) -> Field:
    """Gradient ascent on the likelihood of the lines' labels, each document counting once."""
    inputs, _, counts = _inputs(documents)
    field = Field(np.zeros((inputs.shape[1], 2)), np.zeros((2, 2)))
    states = np.repeat(np.eye(2)[list(labels)], counts, axis=0)
    inner = np.maximum(counts - 1, 0)
    kept = np.diag([inner[np.array(labels) == state].sum() for state in (0, 1)]).astype(float)
    slopes = [np.zeros_like(part) for part in field]
    squares = [np.zeros_like(part) for part in field]
    for turn in range(1, steps + 1):
        expected, moved = _passes(inputs @ field.weights, field.moves, counts)
        gradient = (inputs.T @ (states - expected) / len(inputs) - 1e-4 * field.weights,
                    (kept - moved) / len(inputs) - 1e-2 * field.moves)
        for part, slope, square, now in zip(field, slopes, squares, gradient):
            slope += 0.1 * (now - slope)
            square += 0.01 * (now * now - square)
            part += 0.1 * (slope / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return field


def quality_scores(documents: Sequence[str], field: Field) -> np.ndarray:
    """Length-weighted mean probability that a document's lines are good."""
    inputs, sizes, counts = _inputs(documents)
    good = _passes(inputs @ field.weights, field.moves, counts)[0][:, 1]
    starts = np.cumsum(counts) - counts
    return np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)


def fit(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_LIMIT) -> Field:
    """A field fitted on up to ``limit`` labelled documents that are not held out."""
    chosen = bounded_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), limit)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if len(set(table["quality"].to_pylist())) == 2:
            field = fit_field([text or "" for text in table["text"].to_pylist()], table["quality"].to_pylist())
            yield pa.record_batch({"weights": [field.weights.ravel()], "moves": [field.moves.ravel()]})

    fitted = (sample.select("doc_id", "text", "quality").repartition(1).sortWithinPartitions("doc_id", "text")
              .mapInArrow(learn, "weights array<double>, moves array<double>").first())
    if fitted is None:
        return Field(np.zeros((3 * _MEASURES + 1, 2)), np.zeros((2, 2)))
    return Field(np.reshape(fitted["weights"], (-1, 2)), np.reshape(fitted["moves"], (2, 2)))


def score(documents: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every document's whole text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            yield pa.record_batch([block.column("doc_id"), block.column("held_out"),
                                   pa.array(quality_scores(texts(block), field))],
                                  ["doc_id", "held_out", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double")
