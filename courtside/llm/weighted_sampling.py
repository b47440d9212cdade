"""Document fingerprints by consistent weighted sampling.

A document is a set of terms, each word with the one before it, weighted by how often
they occur. For every sample, each term draws gamma and uniform numbers from its own
hash, and the term with the least resulting value is chosen together with its quantised
weight. Two documents choose the same with a probability equal to their generalised
Jaccard similarity, so the share of equal samples estimates it.

A null text counts as empty: no terms, and a fingerprint like that of any other text
without a word. Other columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts

SAMPLES = 64
BLOCK_BYTES = 2_000_000
#: Terms drawn for at a time, few enough for a processor's cache.
BLOCK_TERMS = 2_000
#: Text in a range of ids, and the most ranges there can be.
RANGE_BYTES = 32_000_000
MAX_RANGES = 20_000


def _terms(text: str) -> list[int]:
    """A hash of each word with the one before it."""
    words = text.encode("utf-8", "surrogatepass").split()
    return [xxhash.xxh3_64_intdigest(word, before)
            for before, word in zip([0, *map(xxhash.xxh32_intdigest, words)], words)]


def _bits(terms: np.ndarray, stream: int, samples: int) -> np.ndarray:
    """64 random bits for each term and sample, the same wherever the term occurs."""
    steps = (np.arange(samples, dtype=np.uint64) * np.uint64(2) + np.uint64(stream + 1)) * np.uint64(0x9E3779B97F4A7C15)
    keys = terms[:, None] + steps
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def _uniform(bits: np.ndarray, place: int) -> np.ndarray:
    """One of the three numbers in (0, 1) that 64 bits give."""
    part = (bits >> np.uint64(21 * place)).astype(np.uint32) & np.uint32((1 << 21) - 1)
    return (part.astype(np.float32) + np.float32(0.5)) * np.float32(1 / (1 << 21))


def _draws(terms: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """Per weighted term and sample, its value above the mark that choosing it leaves."""
    first, second = _bits(terms, 0, samples), _bits(terms, 1, samples)
    gamma = -np.log(_uniform(first, 0) * _uniform(first, 1))
    shift = _uniform(first, 2)
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / gamma + shift)
    value = np.log(-np.log(_uniform(second, 0) * _uniform(second, 1))) - gamma * (level - shift + 1)
    order = value.view(np.int32)
    order = np.where(order < 0, ~order, order | np.int32(-2**31)).view(np.uint32)  # sorts as the floats do
    mark = (terms[:, None] + level.astype(np.int64).view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return order.astype(np.uint64) << np.uint64(32) | mark >> np.uint64(32)


def signatures(documents: Sequence[str], samples: int = SAMPLES) -> np.ndarray:
    """One row of 16-bit samples per text; all zeros without a word."""
    hashed = [_terms(text) for text in documents]
    owner = np.repeat(np.arange(len(hashed)), [len(terms) for terms in hashed])
    terms = np.fromiter((term for own in hashed for term in own), dtype=np.uint64, count=len(owner))
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    first = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(terms) != 0))[:len(owner)])
    weights = np.diff(first, append=len(owner))
    owner, terms = owner[first], terms[first]

    least = np.full((len(hashed), samples), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(terms), BLOCK_TERMS):
        part = slice(start, start + BLOCK_TERMS)
        begins = np.flatnonzero(np.diff(owner[part], prepend=-1))
        lowest = np.minimum.reduceat(_draws(terms[part], weights[part], samples), begins, axis=0)
        owners = owner[part][begins]
        least[owners] = np.minimum(least[owners], lowest)
    marks = least.astype(np.uint16)
    marks[[not own for own in hashed]] = 0
    return marks


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The share of equal samples, row by row."""
    return (first == second).mean(axis=1)


def as_text(marks: np.ndarray) -> list[str]:
    """Each signature as lowercase hexadecimal digits."""
    return [row.tobytes().hex() for row in marks.astype(">u2")]


def fingerprints(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document's whole text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            marks = as_text(signatures(texts(block), samples))
            yield pa.record_batch([block.column("doc_id"), pa.array(marks)], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def _beside_next(documents: DataFrame) -> DataFrame:
    """Documents in ascending order within partitions, each followed by its successor.

    Ids are cut into ranges at fixed bounds. The first document of a range is also
    sent, as a ``border`` row, to the end of the range before it, and the first of all
    to the end of the last.
    """
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    keyed = documents.select("doc_id", "text", key.alias("key"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(MAX_RANGES, size // RANGE_BYTES + 1)
    cuts = ranges > 1 and keyed.where("doc_id is not null").agg(F.percentile_approx(
        "key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    splitter = Bucketizer(splits=[float("-inf"), *sorted(set(cuts or [0.0])), float("inf")],
                          inputCol="key", outputCol="range", handleInvalid="keep")
    ranged = splitter.transform(keyed)
    # Ranges go by doubles, which large ids share; the order within them goes by the ids themselves.
    first = F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))["doc_id"]
    firsts = ranged.groupBy("range").agg(first.alias("doc_id")).orderBy("range").collect()
    before = [(row["doc_id"], firsts[at - 1]["range"]) for at, row in enumerate(firsts)]
    kind = documents.schema["doc_id"].dataType.simpleString()
    borders = F.broadcast(documents.sparkSession.createDataFrame(before, f"first_id {kind}, before double"))
    copies = F.when(F.col("before").isNull(), F.array(F.struct("range", F.lit(0).alias("border")))).otherwise(
        F.array(F.struct("range", F.lit(0).alias("border")),
                F.struct(F.col("before").alias("range"), F.lit(1).alias("border"))))
    return (ranged.join(borders, F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
            .select("doc_id", "text", F.explode(copies).alias("at")).select("doc_id", "text", "at.*")
            .repartitionByRange(max(1, len(firsts)), "range")
            .sortWithinPartitions("range", "border", "doc_id", "text")
            .select("doc_id", "text", "range", "border"))


def edited_fingerprints(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How each fingerprint answers to an edit of the last half of its text.

    The last half of the characters, rounded down, gives way to the first as many of
    the next document in ascending order of id; the first follows the last. Rows of one
    id follow each other by text. ``near_edited`` and ``near_next`` estimate the
    similarity to the edited text and to the next document.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            rows = waiting + list(zip(block.column("doc_id").to_pylist(), texts(block),
                                      block.column("border").to_pylist()))
            waiting = rows[-1:]
            yield _compared(rows, samples)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _beside_next(documents).mapInArrow(
        run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def _compared(rows: list[tuple], samples: int) -> pa.RecordBatch:
    """One output row for each of ``rows`` that another follows and that is no border."""
    marks = signatures([text for _, text, _ in rows], samples)
    own = [at for at, (_, _, border) in enumerate(rows[:-1]) if not border]
    edited = []
    for at in own:
        text, following = rows[at][1], rows[at + 1][1]
        half = len(text) // 2
        edited.append(text[:len(text) - half] + following[:half])
    changed = signatures(edited, samples)
    following = marks[[at + 1 for at in own]]
    return pa.record_batch({
        "doc_id": pa.array([rows[at][0] for at in own], pa.int64()),
        "n_chars": pa.array([len(rows[at][1]) for at in own], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        "fingerprint": pa.array(as_text(marks[own]), pa.string()),
        "edited_fingerprint": pa.array(as_text(changed), pa.string()),
        "near_edited": pa.array(likeness(marks[own], changed), pa.float64()),
        "near_next": pa.array(likeness(marks[own], following), pa.float64())})
