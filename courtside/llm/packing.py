"""Packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters to the plan, so the plan is made from
that histogram, whose size does not depend on the data. Taking the longest length first,
an index of the sums of one, two and three other lengths finds combinations that fill
the gap exactly; each is used as often as its lengths allow. What no exact combination
takes goes into the fullest sequence that has room (best fit). Every piece then finds its
place from its length and its rank among the pieces of that length.

A null text counts as empty and packs as its end mark alone. Repeated rows are packed one
by one. Other columns may have any name.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.step_bpe import StepEncoder
from courtside.llm.word_cache import WordCache
from courtside.session import checkpointed

CAPACITY = 2048
END_ID = b"\0\0\0\0"

Pattern = tuple[int, ...]


def pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token ids, cut where they pass ``capacity``.

    ``tokenizer`` is the content of a tokenizer file. Beside the piece's ``start``,
    ``length`` and ``ids_crc32`` come the task (``part``) and the piece's ``place``
    among those of its length in that task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part = WordCache(StepEncoder(shared.value).encode), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for block in text_blocks(batches):
            rows: list[tuple] = []
            for row, ids in enumerate(cache.ids(texts(block))):
                ids += END_ID
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[start:start + 4 * capacity]
                    length = len(cut) // 4
                    rows.append((row, piece, start // 4, length, zlib.crc32(cut), part, seen[length]))
                    seen[length] += 1
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.record_batch([block.column("doc_id").take(columns[0]), *columns[1:]],
                                  ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, part long, place long")


class SumIndex:
    """Which sums one, two or three of the available lengths can make."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.size = counts, len(counts)
        self.single = counts > 0
        self.pairs = np.zeros(self.size, dtype=np.int64)
        for length in np.flatnonzero(self.single):
            self._change(length, 1, self.single[:length + 1])

    def _change(self, length: int, by: int, partners: np.ndarray) -> None:
        """Count ``length`` with each of ``partners`` in or out of the pair sums."""
        reach = min(len(partners), self.size - length)
        self.pairs[length:length + reach] += by * partners[:reach]

    def take(self, pattern: Pattern, times: int) -> None:
        for length in pattern:
            self.counts[length] -= times
        for length in set(pattern):
            if self.single[length] and not self.counts[length]:
                self._change(length, -1, self.single)
                self.single[length] = False

    def _pairs(self, total: int) -> Iterator[Pattern]:
        """The available pairs with this sum, first those that can be used most often."""
        if total < 2 or not self.pairs[total]:
            return
        low = np.arange(1, total // 2 + 1)
        often = np.minimum(self.counts[low], self.counts[total - low])
        for place in np.argsort(-often, kind="stable")[:np.count_nonzero(often)].tolist():
            yield total - place - 1, place + 1

    def fillings(self, gap: int) -> Iterator[Pattern]:
        """One, two and three lengths that add up to ``gap``, if there are any."""
        if self.single[gap]:
            yield (gap,)
        yield from self._pairs(gap)
        firsts = np.arange(gap - 2, 0, -1)
        for first in firsts[self.single[firsts] & (self.pairs[gap - firsts] > 0)].tolist():
            for pair in self._pairs(gap - first):
                yield (first, *pair)


def plan_sequences(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Combinations of lengths, each with the number of sequences that use it."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    index = SumIndex(counts)

    def times(pattern: Pattern) -> int:
        return min(int(counts[length]) // used for length, used in Counter(pattern).items())

    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            exact = ((length, *rest) for rest in index.fillings(capacity - length))
            pattern = next((full for full in exact if times(full)), None)
            if pattern is None:
                break
            plan.append((pattern, used := times(pattern)))
            index.take(pattern, used)
    return plan + _best_fit(counts, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Longest lengths first, each into the open sequences with the least room for it."""
    opened: list[Counter[Pattern]] = [Counter() for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room <= capacity and not opened[room]:
                room += 1
            if room > capacity:
                each = capacity // length
                for size, number in ((each, left // each), (left % each, 1)):
                    if size and number:
                        opened[capacity - size * length][(length,) * size] += number
                break
            pattern, number = opened[room].popitem()
            used = min(left, number)
            opened[room - length][(*pattern, length)] += used
            if number > used:
                opened[room][pattern] = number - used
            left -= used
    return [(pattern, number) for level in opened for pattern, number in level.items()]


def _slots(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """Length, first rank, first sequence and offset of each run of equal places."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, number in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += number
            offset += length
        sequence += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each one gets."""
    cut = checkpointed(cut.sparkSession, cut)
    counts = cut.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length",
                           F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    histogram = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    slots = cut.sparkSession.sparkContext.broadcast(_slots(plan_sequences(
        {row["length"]: row["pieces"] for row in histogram}, capacity)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = slots.value
        firsts = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.empty(len(rank), dtype=np.int64)
            for one in np.unique(length):
                here, low, high = length == one, firsts[one], firsts[one + 1]
                at[here] = low + np.searchsorted(ranks[low:high], rank[here], side="right") - 1
            places = [pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])]
            names = batch.schema.names[:-1]
            yield pa.record_batch([*map(batch.column, names), *places], [*names, "sequence_id", "offset"])

    kept = ["doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32"]
    kind = cut.schema["doc_id"].dataType.simpleString()
    return (cut.join(before, ["part", "length"]).select(*kept, (F.col("before") + F.col("place")).alias("rank"))
            .mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                             "sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer: str | os.PathLike,
                   capacity: int = CAPACITY) -> DataFrame:
    """Every piece of the documents with its place in a sequence."""
    return pack(pieces(documents, Path(tokenizer).read_text(encoding="utf-8"), capacity), capacity)
