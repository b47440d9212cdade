"""Document quality rules: counted heuristics, then an n-gram likelihood ratio.

Words and word pairs are hashed into a fixed number of slots. Two multinomials
over the slots are estimated, one from trusted documents and one from the whole
collection. A document's score is the mean log ratio of the two over its words
and pairs, so that length does not matter. Every document is kept or rejected by
one fixed threshold on that score, after the counted rules.

Everything runs as DataFrame expressions inside the executors' JVMs.

A null text counts as empty: no words, score zero, and rejected because it is too
short. Repeated rows are measured one by one. Labels with a null id or a null
quality are not trusted; without any trusted document every score is zero and
only the counted rules decide. Other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import WHITE_SPACE, constant_array, words

SLOTS = 1 << 16
#: Pseudo-occurrences in trusted documents that pull a rarely seen slot towards a ratio of one.
PRIOR = 3.0
#: Mean log ratio below which a document is rejected.
MIN_SCORE = -0.12

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _slot(value: Column) -> Column:
    return value.bitwiseAND(SLOTS - 1).cast("int")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The ids labelled good."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def slot_counts(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``slot``, how often it was ``seen`` in all documents, and how often in ``trusted`` ones.

    Labels grow with the collection, so both sides of the join are shuffled at every size. The
    documents travel as two bytes for each word and pair instead of as texts.
    """
    hashed = documents.select("doc_id", F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("hashes"))
    pairs = F.zip_with(F.slice("hashes", 1, F.greatest(F.size("hashes") - 1, F.lit(0))),
                       F.slice("hashes", 2, F.size("hashes")), lambda word, following: F.xxhash64(word, following))
    travelling = hashed.select("doc_id", F.transform(
        F.concat("hashes", pairs), lambda hash: (_slot(hash) - SLOTS // 2).cast("smallint")).alias("slots"))
    marked = travelling.join(trusted.select("doc_id", F.lit(1).alias("trusted")).hint("merge"), "doc_id", "left")
    return (marked.select("trusted", F.explode_outer("slots").alias("slot")).where("slot is not null").groupBy("slot")
            .agg(F.count("*").alias("seen"), F.count("trusted").alias("trusted"))
            .withColumn("slot", F.col("slot") + F.lit(SLOTS // 2)))


def slot_weights(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of the trusted to the whole-collection multinomial, by slot.

    The counts cover every document, and every trusted one. The driver gets one row a slot.
    """
    counts = slot_counts(documents, trusted).collect()
    weights = [0.0] * SLOTS
    share = sum(row["trusted"] for row in counts) / max(1, sum(row["seen"] for row in counts))
    if share:
        for row in counts:
            weights[row["slot"]] = math.log((row["trusted"] + PRIOR) / (share * row["seen"] + PRIOR))
    return weights


def measure(documents: DataFrame, weights: list[float], carried: Sequence[str] = ("*",),
            min_score: float = MIN_SCORE) -> DataFrame:
    """Each document's ``carried`` columns as a struct ``row``, its counts and verdict.

    Columns: ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside three-word windows that the text has twice or
    more; ``base_failed``; ``score``; ``kept``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    hashed = documents.select(
        F.struct(*carried).alias("row"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[^{WHITE_SPACE}]+", ""))).alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.transform(words(text), lambda word: F.xxhash64(word)).alias("hashes"))

    hashes, pairs, n_words = F.col("hashes"), F.col("pairs"), F.size("hashes")
    paired = hashed.select("*", F.zip_with(
        F.slice(hashes, 1, F.greatest(n_words - 1, F.lit(0))), F.slice(hashes, 2, n_words),
        lambda word, following: F.xxhash64(word, following)).alias("pairs"))
    windows = F.zip_with(
        F.slice(pairs, 1, F.greatest(n_words - 2, F.lit(0))), F.slice(hashes, 3, n_words),
        lambda pair, following: F.xxhash64(pair, following))
    weight = constant_array(weights)

    def add(total: Column, hash: Column) -> Column:
        return total + weight[_slot(hash)]

    scored = paired.select(
        "row", "word_chars", "n_symbols", "n_dup_lines", n_words.alias("n_words"),
        windows.alias("windows"),
        (F.aggregate(pairs, F.aggregate(hashes, F.lit(0.0), add), add)
         / F.greatest(2 * n_words - 1, F.lit(1))).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    count = [F.col(name).cast("long").alias(name)
             for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")]
    return (scored.select("row", *count, _repeated_words().alias("n_repeat_words"), "score")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def _repeated_words() -> Column:
    """Words inside the elements of ``windows`` that occur twice or more.

    Most texts repeat no window, which a count of the distinct ones shows. In the
    others sorting brings equal ones together, each with its place in the text.
    """
    windows = F.col("windows")
    ordered = F.sort_array(F.transform(windows, lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
    starts = F.transform(F.array(ordered), lambda window: F.transform(
        F.array(F.filter(F.sequence(F.lit(0), F.size(windows) - 2), lambda i: (
            window[i]["hash"] == window[i + 1]["hash"]))),
        lambda same: F.array_sort(F.array_distinct(F.concat(
            F.transform(same, lambda i: window[i]["at"].cast("bigint")),
            F.transform(same, lambda i: window[i + 1]["at"].cast("bigint")))))))[0][0]
    # A window adds its three words, less those shared with the one before.
    counted = F.aggregate(
        starts, F.struct(F.lit(0).cast("bigint").alias("words"),
                         F.lit(-3).cast("bigint").alias("last")),
        lambda state, at: F.struct(
            (state["words"] + F.least(F.lit(3).cast("bigint"), at - state["last"])).alias("words"),
            at.alias("last")),
        lambda state: state["words"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), counted).otherwise(
        F.lit(0)).cast("long")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    measured = measure(documents, slot_weights(documents, trusted_ids(labels)))
    # A plain filter would be pushed below the measures, with a copy of them all for each use.
    kept = measured.select(F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return kept.where("row is not null").select("row.*")
