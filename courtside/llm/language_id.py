"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which the forward algorithm
gives without listing them. The piece probabilities come from expectation maximisation
over the words of labelled documents. A text is scored by all its words.

A text without a letter, or a null text, has the language ``und`` and score zero. With
no labelled text at all, every document is ``und``. Rows without a language teach
nothing. Equal scores go to the first language by name. Other columns may have any name.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.training_rows import held_out

UNKNOWN = "und"
#: Labelled documents of each language that its piece probabilities are fitted on, at most.
SAMPLE_LIMIT = 1_000
ITERATIONS = 3
#: Longest piece used, in characters with the mark that opens a word.
MAX_PIECE = 16
MARK = "▁"
#: Log probability of a character that no piece covers.
UNSEEN = -16.0
BLOCK_BYTES = 4_000_000

#: Letters, and signs such as fractions and Roman numerals, which count as parts of words but are no letters.
_RUN = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The runs of letters in ``text``, in lower case."""
    runs = _RUN.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return [word for run in runs for word in (
        [run] if run.isalpha() else "".join(sign if sign.isalpha() else " " for sign in run).split())]


def vocabulary(model_file: str | os.PathLike) -> list[str]:
    """The lower-case letter pieces of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.fspath(model_file))
    pieces = {model.id_to_piece(number) for number in range(model.get_piece_size())}
    return sorted(piece for piece in pieces if len(piece) <= MAX_PIECE
                  and piece == piece.lower() and piece.removeprefix(MARK).isalpha())


def _codes(words: Sequence[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


class PieceIndex:
    """Finds the pieces inside many words at once, by a hash of their characters."""

    def __init__(self, pieces: Sequence[str]):
        hashes = np.array([self._hashes(_codes([piece]))[0, -1] for piece in pieces], dtype=np.uint64)
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    @staticmethod
    def _hashes(codes: np.ndarray) -> np.ndarray:
        """Hash of each row's first one, two, three ... characters."""
        with np.errstate(over="ignore"):
            made = np.zeros(codes.shape, dtype=np.uint64)
            last = np.uint64(0)
            for place in range(codes.shape[1]):
                last = (last + codes[:, place].astype(np.uint64) + np.uint64(1)) * _BASE
                last ^= last >> np.uint64(29)
                made[:, place] = last
        return made

    def starting_at(self, codes: np.ndarray, start: int) -> np.ndarray:
        """Piece number, or -1, of each length of characters from ``start`` on."""
        hashes = self._hashes(codes[:, start:start + MAX_PIECE])
        at = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        return np.where(self._sorted[at] == hashes, self._order[at], -1)


def _forward(found: list[np.ndarray], odds: np.ndarray) -> np.ndarray:
    """Log probability of each word's beginnings, by length: words x lengths x languages.

    ``odds`` has a row per piece and a last row for characters without one.
    """
    length = len(found)
    sums = np.full((len(found[0]), length + 1, odds.shape[1]), -np.inf)
    sums[:, 0] = 0
    for start in range(length):
        for size in range(found[start].shape[1]):
            number = found[start][:, size]
            known = number >= 0 if size else np.ones(len(number), dtype=bool)
            if known.any():
                sums[known, start + size + 1] = np.logaddexp(
                    sums[known, start + size + 1], sums[known, start] + odds[number[known]])
    return sums


def _by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and code points of the words of each length, in parts of bounded size."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths):
        positions = np.flatnonzero(lengths == length)
        step = max(1, 200_000 // int(length))
        for start in range(0, len(positions), step):
            part = positions[start:start + step]
            yield part, _codes([words[at] for at in part])


def word_scores(words: Sequence[str], index: PieceIndex, odds: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations."""
    scores = np.zeros((len(words), odds.shape[1]))
    for positions, codes in _by_length(words):
        found = [index.starting_at(codes, start) for start in range(codes.shape[1])]
        scores[positions] = _forward(found, odds)[:, -1]
    return scores


def fit_pieces(words: Sequence[str], counts: np.ndarray, index: PieceIndex, size: int,
               iterations: int = ITERATIONS) -> np.ndarray:
    """Log probability of each of ``size`` pieces that best explains the counted words."""
    odds = np.append(np.full(size, -np.log(size)), UNSEEN)
    batches = [(counts[positions], [index.starting_at(codes, start) for start in range(codes.shape[1])])
               for positions, codes in _by_length(words)]
    for _ in range(iterations):
        expected = np.full(size, 0.01)
        for weights, found in batches:
            ahead = _forward(found, odds[:, None])[:, :, 0]
            total, length = ahead[:, -1], len(found)
            back = np.full(ahead.shape, -np.inf)
            back[:, length] = 0
            for start in reversed(range(length)):
                for width in range(found[start].shape[1]):
                    number = found[start][:, width]
                    known = number >= 0 if width else np.ones(len(number), dtype=bool)
                    rest = odds[number[known]] + back[known, start + width + 1]
                    back[known, start] = np.logaddexp(back[known, start], rest)
                    share = weights[known] * np.exp(ahead[known, start] + rest - total[known])
                    seen = number[known] >= 0
                    expected += np.bincount(number[known][seen], share[seen], size)
        odds[:size] = np.log(expected / expected.sum())
    return odds


def fit(documents: DataFrame, pieces: Sequence[str], limit: int = SAMPLE_LIMIT) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each piece in each of them.

    Fitted on up to ``limit`` documents of each language that are not held out, chosen by a
    hash of their id, with one task per language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.where("lang is not null and doc_id is not null").where(~held_out()).select("doc_id", "lang")
              .distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
              .select("doc_id", "lang"))
    sample = documents.select("doc_id", "text", "lang").join(chosen, ["doc_id", "lang"])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        counted = pd.Series([MARK + word for text in group["text"] if text
                             for word in words_of(text)], dtype=object).value_counts()
        odds = fit_pieces(list(counted.index), counted.to_numpy(), PieceIndex(pieces), len(pieces))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "odds": [odds.tolist()]})

    rows = sorted(sample.groupBy("lang").applyInPandas(learn, "lang string, odds array<double>").collect())
    odds = np.array([row["odds"] for row in rows]).reshape(len(rows), len(pieces) + 1)
    return [row["lang"] for row in rows], odds.T


def identify(documents: DataFrame, languages: Sequence[str], pieces: Sequence[str],
             odds: np.ndarray) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and its ``score``, the posterior probability."""
    shared = documents.sparkSession.sparkContext.broadcast((list(languages), list(pieces), odds))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, table = shared.value
        index = PieceIndex(known)
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            found = [words_of(text) for text in texts(block)]
            sizes = np.array([len(words) if names else 0 for words in found])
            guesses, scores = np.full(len(found), UNKNOWN, dtype=object), np.zeros(len(found))
            filled = np.flatnonzero(sizes)
            if len(filled):
                codes, distinct = pd.factorize(np.array([word for words in found for word in words], dtype=object))
                each = word_scores([MARK + word for word in distinct], index, table)
                starts = (np.cumsum(sizes) - sizes)[filled]
                total = np.stack([np.add.reduceat(each[codes, i], starts) for i in range(len(names))], axis=1)
                best = total.argmax(axis=1)
                guesses[filled] = np.array(names, dtype=object)[best]
                scores[filled] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.record_batch([block.column("doc_id"), block.column("held_out"),
                                   pa.array(guesses, pa.string()), pa.array(scores)],
                                  ["doc_id", "held_out", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
