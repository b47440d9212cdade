"""Hard negatives by exact scores, from matrix products in a residue number system.

Components become whole numbers, and a score is their inner product. Both matrices are taken
modulo several small primes. Each product of remainders is exact in single precision, where
matrix products are fastest, and the Chinese remainder theorem puts the remainders together
to the exact signed score.

The anchors lie in files that tasks map into memory. Each task goes through them in blocks for
its own rows and hands on only the best candidates of each anchor, so all rows meet all anchors
without a join, and no task holds more than a block of each.

Rows with a null id, label or vector, or with a null or non-finite component, take no part. Of
rows that share an id, the one with the smallest label and vector counts. Shorter vectors count
as if zeros followed. Equal scores are ordered by id. Scores are exact modulo 2 ** 64. Anchors
without positives, and positives without negatives in their window, give no rows, nor do empty
tables. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.mapped_table import MappedTable, new_table
from courtside.session import checkpointed

#: Components multiplied at a time. With remainders of at most LARGEST_PRIME / 2 either side of
#: zero, their sum stays below 2 ** 24, up to which single precision holds every whole number.
SLICE, LARGEST_PRIME = 256, 509
#: Rows and anchors whose scores a task holds at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 128


def _primes(bound: int) -> list[int]:
    """Primes from the largest down whose product tells apart all numbers within ``bound`` of zero."""
    chosen, product = [], 1
    for number in range(LARGEST_PRIME, 2, -2):
        if product > 2 * bound:
            break
        if all(number % factor for factor in range(3, int(number ** 0.5) + 1, 2)):
            chosen.append(number)
            product *= number
    return chosen


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -prime / 2 to prime / 2."""
    rest = values % prime
    return np.where(rest > prime // 2, rest - prime, rest)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of whole numbers given as doubles, exact modulo 2 ** 64."""
    bound = left.shape[1] * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    primes, digits = _primes(bound), []
    for at, prime in enumerate(primes):
        a, b = (_centred(side, prime).astype(np.float32) for side in (left, right))
        rest = np.zeros((len(a), len(b)), np.int64)
        for start in range(0, a.shape[1], SLICE):
            rest += (a[:, start:start + SLICE] @ b[:, start:start + SLICE].T).astype(np.int64)
        scale = 1
        for digit, earlier in zip(digits, primes):
            rest -= digit * scale
            scale = scale * earlier % prime
        digits.append(_centred(rest % prime * pow(scale, -1, prime), prime))
    total = np.zeros((len(left), len(right)), np.int64)
    for digit, prime in zip(reversed(digits), reversed(primes)):
        total = total * prime + digit
    return total


def _best(scores: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` of ``places`` with the highest scores; of equal ones, the first."""
    if len(places) > count:
        places = places[scores[places] >= np.partition(scores[places], -count)[-count]]
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def _candidates(rows: DataFrame, anchors: MappedTable, schema: str, scale: float,
                choose: Callable[[np.void, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """What ``choose`` picks for each anchor from the scores of each task's rows.

    It is given the anchor's record and the rows' scores, ids and labels, in order of id.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            table = table.sort_by("vec_id")
            ids, labels = (table.column(name).to_numpy() for name in ("vec_id", "label"))
            vectors = _whole(table.column("vector").combine_chunks().flatten().to_numpy(), scale)
            vectors = vectors.reshape(len(ids), -1)
            for block in anchors.blocks(BLOCK_ANCHORS):
                products = exact_products(_whole(block["vector"], scale), vectors)
                picked = [row for anchor, scores in zip(block, products)
                          for row in choose(anchor, scores, ids, labels)]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*picked)]
                                                 or [pa.array([], pa.int64())] * len(names), names)

    names = [part.split()[0] for part in schema.split(", ")]
    return rows.mapInArrow(run, schema)


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= BLOCK_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting, count = [], 0
    if count:
        yield pa.Table.from_batches(waiting)


def _whole(values: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(scale * values.astype(np.float64))


def _stored(anchors: DataFrame, name: str, fields: dict[str, object]) -> MappedTable:
    table = new_table(anchors, name, fields)
    table.write(table.deal(anchors.select(F.xxhash64("vec_id").alias("key"), *fields))).count()
    return table


def _ranked(candidates: DataFrame, group: list[str], score: str, id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), id)
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90, scale: float = 256.0) -> DataFrame:
    """The best negatives of each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; its components times ``scale`` are
    rounded down. An anchor's positives are the rows of its label with the highest scores. The
    negatives of a positive are the highest scores of other labels from ``low`` to ``high``
    percent of the positive's.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.
    """
    usable = vectors.select("vec_id", "label", F.col("vector").cast("array<float>")).where(
        "vec_id is not null and label is not null and vector is not null").where(F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = checkpointed(vectors.sparkSession, single.select("vec_id", "row.*"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padding = F.array_repeat(F.lit(0.0).cast("float"), width - F.size("vector"))
    rows = rows.select("vec_id", F.col("label").cast("long"), F.concat("vector", padding).alias("vector"))

    def same_label(anchor, scores, ids, labels):
        places = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        for place in _best(scores, places, positives):
            yield anchor["vec_id"], ids[place], scores[place]

    def in_window(anchor, scores, ids, labels):
        others = np.flatnonzero(labels != anchor["label"])
        known = anchor["known"]
        for positive, score in zip(anchor["ids"][:known].tolist(), anchor["scores"][:known].tolist()):
            places = others[(scores[others] >= -(-score * low // 100)) & (scores[others] <= score * high // 100)]
            for place in _best(scores, places, negatives):
                yield anchor["vec_id"], positive, ids[place], score, scores[place]

    anchors = rows.where(is_anchor)
    fields = {"vec_id": "<i8", "label": "<i8", "vector": ("<f4", (width,))}
    near = _candidates(rows, _stored(anchors, "anchors", fields),
                       "anchor_id long, positive_id long, positive_score long", scale, same_label)
    best = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)

    def filled(column: str) -> Column:
        values = F.transform("best", lambda positive: positive[column])
        return F.concat(values, F.array_repeat(F.lit(0).cast("long"), positives - F.size("best")))

    known = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(
        F.struct("rank", "positive_id", "positive_score"))).alias("best"))
    known = known.select("vec_id", F.size("best").cast("long").alias("known"),
                         filled("positive_id").alias("ids"), filled("positive_score").alias("scores"))
    few = ("<i8", (positives,))
    hard = _candidates(rows, _stored(anchors.join(known, "vec_id"), "anchors_with_positives",
                                     fields | {"known": "<i8", "ids": few, "scores": few}),
                       "anchor_id long, positive_id long, negative_id long, positive_score long, "
                       "negative_score long", scale, in_window)
    return _ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
