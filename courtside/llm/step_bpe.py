"""Byte-pair encoding of many short parts at once, one merge in each per step.

A pair index spends a fixed effort on every kind of merge that occurs, which pays when each
occurs often. New words mostly bring rare merges. Here parts of the same length form a
table, and each step merges the first lowest-ranked pair of every row. Long parts, which
would need many steps, are left to the pair index.

Words that differ only in case or in the signs around them share their parts, so the ids of
parts are kept as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from courtside.llm.pair_index_bpe import PairIndexEncoder

#: Bytes of the longest parts that are merged step by step.
SHORT = 32
#: Stands for the rank of a pair that no merge joins.
NONE = np.iinfo(np.int32).max
#: Distinct parts kept at a time.
CACHE_PARTS = 400_000
#: Stands between the ids of two words. No id is that high, so the bytes of ids never hold it.
BETWEEN = b"\xff" * 4


class StepEncoder(PairIndexEncoder):
    """Gives the same ids as ``PairIndexEncoder``, sooner where most merges are rare."""

    def __init__(self, content: str, limit: int = CACHE_PARTS):
        super().__init__(content)
        self._limit, self._known = limit, {" ": BETWEEN}

    def _encode_plain(self, words: Sequence[str]) -> list[bytes]:
        if not words:
            return []
        parts = self._split(words)
        distinct = set(parts)
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > self._limit:
            self._known, new = {" ": BETWEEN}, distinct - {" "}
        missing = list(new)
        if missing:
            self._known.update(zip(missing, self._encode_parts(missing)))
        return b"".join(map(self._known.__getitem__, parts)).split(BETWEEN)

    def _encode_parts(self, parts: Sequence[str]) -> list[bytes]:
        data, symbols = self._merged((*parts, ""))
        kept = symbols >= 0
        limits = np.cumsum(kept)[data == ord("\n")] * 4
        ids = symbols[kept].astype("<u4").tobytes()
        return [ids[low:high] for low, high in pairwise([0, *limits.tolist()])]

    def _merge(self, symbols: np.ndarray) -> None:
        marks = np.flatnonzero(symbols < 0)
        starts = np.append(0, marks[:-1] + 1)
        lengths = marks - starts
        for length in range(2, SHORT + 1):
            self._merge_table(symbols, starts[lengths == length], length)
        if lengths.max() > SHORT:
            long = np.repeat(lengths > SHORT, lengths + 1)
            rest = symbols[long]
            super()._merge(rest)
            symbols[long] = rest

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._rank(left, right)
        return np.where(ranks < 0, NONE, ranks).astype(np.int32)

    def _merge_table(self, symbols: np.ndarray, starts: np.ndarray, width: int) -> None:
        """Merge the parts of ``width`` symbols at ``starts``; freed places at their ends become -2."""
        table = symbols[starts[:, None] + np.arange(width)]
        ranks = self._ranks_of(table[:, :-1], table[:, 1:])
        while len(starts) and width > 1:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            unfinished = lowest != NONE
            starts, at, lowest = starts[unfinished], at[unfinished], lowest[unfinished]
            row = np.arange(len(at))
            width -= 1
            # The right symbol of the merged pair and the pair itself leave the tables.
            table, ranks = table[unfinished], ranks[unfinished]
            table[row, at] = self._made[lowest]
            columns = np.arange(width)
            table = np.take_along_axis(table, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for beside in (at - 1, at):
                inside = (beside >= 0) & (beside < width - 1)
                rows, places = row[inside], beside[inside]
                ranks[rows, places] = self._ranks_of(table[rows, places], table[rows, places + 1])
            symbols[starts[:, None] + np.arange(width)] = table
            symbols[starts + width] = -2
