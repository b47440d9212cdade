"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the pairs of neighbouring words. The counts lie in sorted arrays of hashes in
the shared folder (``MappedTable``), which the scoring tasks map into memory, so the model may
be far larger than a task's memory and grows with the text it is learned from.

A text is its words, with A-Z in lower case, and one end mark; a start mark precedes the first
word and is never predicted. The probabilities of all words learned, the end mark and one
stand-in for all other words add up to one after any word.

A null text counts as empty: it is an end mark alone. Repeated rows are learned and scored one
by one. Without rows to learn from, every word has probability one. Long texts are read whole.
Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.mapped_table import MappedTable, new_table

#: Hashes of the marks around a text. No word is empty or holds a space.
START, END = xxhash.xxh64_intdigest(b" "), xxhash.xxh64_intdigest(b"")
#: Tokens whose pairs a task counts before it hands them on, and words whose hashes it keeps.
COUNTED_TOKENS, KEPT_WORDS = 4_000_000, 1_000_000
#: Bytes of text scored at once, which need about 30 times as much memory meanwhile.
SCORED_BYTES = 1_000_000
#: Pairs in a row of a shuffle.
TRAVELLING_PAIRS = 10_000
#: Discounts for things seen once, twice and more often, where the text is too small to tell.
PLAIN_DISCOUNTS = (0.5, 1.0, 1.5)

PAIR = {"seen": "<u4"}
WORD = {"seen": "<i8", "before": "<f4", "once": "<f4", "twice": "<f4", "more": "<f4"}


class WordHashes(dict):
    """The hash of each word, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _tokens(block: pa.RecordBatch, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the block's tokens, and the place of each text's first one."""
    if len(hashes) > KEPT_WORDS:
        hashes.clear()
    hashes[b""] = END
    words, starts = [], []
    for text in texts(block):
        starts.append(len(words))
        words += text.encode("utf-8", "surrogatepass").lower().split()
        words.append(b"")
    return (np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)),
            np.array(starts, np.int64))


def _previous(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    before = np.roll(tokens, 1)
    before[starts] = START
    return before


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for a pair, as ``count_pairs`` gives it: the second hash is turned by a bit."""
    return left ^ (right << np.uint64(1) | right >> np.uint64(63))


def count_pairs(documents: DataFrame, table: MappedTable) -> DataFrame:
    """``key``, ``left``, ``right`` and ``seen`` of each pair of neighbouring tokens, dealt for ``table``.

    Pairs travel in arrays, ordered by their first word: the hashes of most of these are then
    repeats, which shuffle files hardly hold at all.
    """
    names = ["left", "right", "seen"]

    def counted(tokens: list[np.ndarray], before: list[np.ndarray]) -> pa.RecordBatch:
        left, right = np.concatenate(before), np.concatenate(tokens)
        keys, first, seen = np.unique(_pair_key(left, right), return_index=True, return_counts=True)
        shards = table.shards(keys)
        order = np.lexsort((left[first], shards))
        shards, first = shards[order], first[order]
        changes = np.flatnonzero(np.diff(shards, prepend=-1))
        starts = np.union1d(changes, np.arange(0, len(shards), TRAVELLING_PAIRS))
        ends = pa.array([*starts, len(shards)], pa.int32())
        return pa.record_batch(
            [pa.array(shards[starts]), *(pa.ListArray.from_arrays(ends, pa.array(values)) for values in (
                left[first].view(np.int64), right[first].view(np.int64), seen[order]))], ["shard", *names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tokens, before, size = WordHashes(), [], [], 0
        for block in text_blocks(batches):
            found, starts = _tokens(block, hashes)
            tokens.append(found)
            before.append(_previous(found, starts))
            size += len(found)
            if size > COUNTED_TOKENS:
                yield counted(tokens, before)
                tokens, before, size = [], [], 0
        if size:
            yield counted(tokens, before)

    packed = documents.select("text").mapInArrow(
        run, "shard long, left array<long>, right array<long>, seen array<long>")
    pairs = table.deal(packed).select("shard", F.inline(F.arrays_zip(*names)))
    turned = F.shiftleft("right", 1).bitwiseOR(F.shiftrightunsigned("right", 63))
    return pairs.groupBy("shard", "left", "right").agg(F.sum("seen").alias("seen")).select(
        "shard", F.col("left").bitwiseXOR(turned).alias("key"), *names)


def _discounts(once: int, twice: int, thrice: int, four: int) -> tuple[float, ...]:
    """What to take off counts of one, two and more, from how many things have each count."""
    if not once or not twice or not thrice:
        return PLAIN_DISCOUNTS
    share = once / (once + 2 * twice)
    plain = (1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice)
    return tuple(min(max(value, 0.1), at) for at, value in enumerate(plain, 1))


def _discounted(seen: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.maximum(seen - np.array((0.0, *discounts))[np.minimum(seen, 3).astype(np.int64)], 0.0)


@dataclass(frozen=True)
class LanguageModel:
    """Word and pair counts with the totals that turn them into probabilities."""

    pairs: MappedTable
    words: MappedTable
    tokens: int
    distinct: int
    distinct_pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    unseen: float

    def log_probabilities(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The base-10 log probability of each token, and how often it was learned."""
        word = self.words.find(np.append(tokens, np.array([START, END], np.uint64)))
        marks, word = word[-2:], word[:-2]
        marks["seen"] = marks["seen"].max()   # a text has one of each
        left = np.roll(word, 1)
        left[starts] = marks[0]
        alone = ((_discounted(word["before"], self.word_discounts) + self.unseen / (self.distinct + 1))
                 / max(self.distinct_pairs, 1))
        pair = self.pairs.find(_pair_key(_previous(tokens, starts), tokens))["seen"]
        kept = sum(discount * left[name].astype(float)
                   for discount, name in zip(self.pair_discounts, ("once", "twice", "more")))
        after = (_discounted(pair, self.pair_discounts) + kept * alone) / np.maximum(left["seen"], 1)
        return np.log10(np.where(left["seen"] > 0, after, alone)), word["seen"]


def fit(documents: DataFrame) -> LanguageModel:
    """The model of all rows of ``documents``."""
    pairs, words = new_table(documents, "pair_counts", PAIR), new_table(documents, "word_counts", WORD)
    # Each pair tells of both its words: what comes before the second, and what follows the first.
    roles = F.inline(F.array(
        F.struct(F.col("right").alias("key"), F.lit(0).alias("class"), F.col("seen").alias("seen")),
        F.struct(F.col("left").alias("key"), F.least("seen", F.lit(5)).cast("int").alias("class"), F.col("seen"))))

    def number(condition: str) -> Column:
        return F.count_if(F.expr(condition))

    by_word = pairs.write(count_pairs(documents, pairs)).select(roles).groupBy("key").agg(
        F.sum(F.when(F.col("class") == 0, F.col("seen")).otherwise(0)).alias("seen"),
        number("class = 0").alias("before"), number("class = 1").alias("once"),
        number("class = 2").alias("twice"), number("class >= 3").alias("more"),
        number("class = 3").alias("thrice"), number("class = 4").alias("four"))
    totals: Row = words.write(words.deal(by_word)).agg(
        F.sum("seen").alias("tokens"), number("before > 0").alias("distinct"),
        *(F.sum(name).alias(name) for name in ("before", "once", "twice", "thrice", "four")),
        *(number(f"before = {times}").alias(f"before_{times}") for times in range(1, 5)),
        number("before > 2").alias("before_more")).first()
    count = {name: value or 0 for name, value in totals.asDict().items()}
    word_discounts = _discounts(*(count[f"before_{times}"] for times in range(1, 5)))
    left_over = sum(discount * count[name] for discount, name in zip(
        word_discounts, ("before_1", "before_2", "before_more")))
    return LanguageModel(pairs, words, count["tokens"], count["distinct"], count["before"],
                         _discounts(count["once"], count["twice"], count["thrice"], count["four"]),
                         word_discounts, left_over or 1.0)


def scored_blocks(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """The columns of ``score`` for ``batches`` of ``doc_id`` and ``text``."""
    hashes = WordHashes()
    for block in text_blocks(batches, limit=SCORED_BYTES):
        tokens, starts = _tokens(block, hashes)
        logs, seen = model.log_probabilities(tokens, starts)
        base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        yield pa.record_batch(
            [block.column("doc_id"), np.diff(starts, append=len(tokens)),
             np.add.reduceat((seen > 0).astype(np.int64), starts),
             np.add.reduceat(base, starts), np.add.reduceat(logs, starts)],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    ``score`` is the base-10 log probability of the text, and ``base_score`` that by smoothed
    word counts alone. ``n_known`` tokens were learned. The perplexity of a text is
    10 ** (-score / n_tokens).
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: scored_blocks(batches, model),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
