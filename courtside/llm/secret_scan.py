"""Secrets in text: known formats, and strings that look random.

Three fixed patterns find assignments to secret-sounding names, access key ids and
long hexadecimal runs. Two character Markov models, one of random strings and one
of ordinary identifiers, judge the other long tokens: a token whose transitions
favour the random model by a wide margin is a secret too.

Spans count code points from zero and exclude their end. Everything runs as
DataFrame expressions inside the executors' JVMs.

A null or empty text has no spans. Repeated rows are scanned one by one. Without any
text to learn identifiers from, only the fixed patterns apply. Other columns may
have any name.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import constant_array

#: Kinds of span, in the order that settles equal starts.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
MIN_VALUE = 12
#: Shorter matches can be left to the pattern: a run is matched whole either way.
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"
TOKEN = "[A-Za-z0-9+/_=-]{16,}"

#: Log odds in favour of the random model that make a token a secret.
MIN_LOG_ODDS = 10.0

ASCII = 128
ALPHABET = 66
#: Pseudo-transitions from each character.
PRIOR = 10.0
SPAN = "array<struct<start:int,kind:int,end:int>>"
MASK = "[SECRET]"


def _matches(text: Column, pattern: str, kind: int,
             keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Spans of the pattern's matches whose ``group`` passes ``keep``.

    The text between the matches gives their places: each one starts after all the
    gaps and matches before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"),
                         (found if not group else F.regexp_extract_all(
                             text, F.lit(pattern), F.lit(group))).alias("value"))
    none = F.array().cast(SPAN)

    def step(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        kept = part["match"].isNotNull() & (keep(part["value"]) if keep else F.lit(True))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("end"), F.when(kept, F.concat(state["spans"], span.cast(SPAN)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("spans")), step,
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _transitions(token: Column) -> Column:
    """One code for each pair of neighbouring characters."""
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: (
        F.ascii(F.substring(token, i, F.lit(1))) * ASCII
        + F.ascii(F.substring(token, i + 1, F.lit(1)))))


def transition_odds(documents: DataFrame) -> list[float]:
    """Log odds of each character pair: random strings against identifiers.

    Identifiers are the distinct words of all documents, without those that hold a known
    secret. Each one also labels a random string: the Base64 form of its SHA-256 digest.
    The driver gets one row for each pair of characters.
    """
    identifiers = F.regexp_extract_all("text", F.lit("[A-Za-z_][A-Za-z0-9_-]{2,}"), F.lit(0))
    words = (documents.select(F.explode_outer(F.array_distinct(identifiers)).alias("word"))
             .where(f"word is not null and not word rlike '{HEX_RUN}|{ACCESS_KEY}'").distinct())
    samples = words.select(F.explode_outer(F.array(
        F.struct(F.lit(0).alias("random"), F.col("word").alias("token")),
        F.struct(F.lit(1).alias("random"),
                 F.base64(F.unhex(F.sha2("word", 256))).alias("token")))).alias("sample"))
    counts = (samples.select("sample.random", F.explode_outer(_transitions(F.col("sample.token"))).alias("pair"))
              .groupBy("random", "pair").count().collect())
    seen = {(row["random"], row["pair"]): row["count"] for row in counts}
    before: Counter[tuple[int, int]] = Counter()
    after: Counter[tuple[int, int]] = Counter()
    for (random, pair), count in seen.items():
        before[random, pair // ASCII] += count
        after[random, pair % ASCII] += count
    total = {kind: sum(row["count"] for row in counts if row["random"] == kind) for kind in (0, 1)}

    def log_chance(random: int, pair: int) -> float:
        """Of the second character after the first, drawn towards how common it is at all."""
        common = (after[random, pair % ASCII] + 1) / (total[random] + ALPHABET)
        return math.log((seen.get((random, pair), 0) + PRIOR * common) / (before[random, pair // ASCII] + PRIOR))

    return [log_chance(1, pair) - log_chance(0, pair) if seen else 0.0 for pair in range(ASCII * ASCII)]


def find_secrets(documents: DataFrame, odds: Sequence[float], carried: Sequence[str] = ("*",),
                 min_log_odds: float = MIN_LOG_ODDS) -> DataFrame:
    """Each document's ``carried`` columns as a struct ``row``, with its ``spans``.

    ``known`` has the spans of the fixed patterns and ``spans`` has all, sorted by
    start and then kind. A random-looking token that meets a known span adds nothing.
    """
    odds_of = constant_array(odds)

    def looks_random(token: Column) -> Column:
        return F.aggregate(_transitions(token), F.lit(0.0),
                           lambda total, pair: total + odds_of[pair]) >= min_log_odds

    text = F.coalesce("text", F.lit(""))
    found = documents.select(
        F.struct(*carried).alias("row"), text.alias("text"),
        F.array_sort(F.concat(
            _matches(text, ASSIGNMENT, 0, lambda value: F.length(value) >= MIN_VALUE, group=2),
            _matches(text, ACCESS_KEY, 1), _matches(text, HEX_RUN, 2))).alias("known"),
        _matches(text, TOKEN, 3, looks_random).alias("random"))
    added = F.filter("random", lambda span: ~F.exists("known", lambda other: (
        (other["start"] < span["end"]) & (span["start"] < other["end"]))))
    return found.select("row", "text", "known", F.array_sort(F.concat("known", added)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", names[span["kind"]], span["start"].cast("string"), span["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """``text`` with each span, or group of overlapping spans, replaced by ``mask``."""
    def step(state: Column, span: Column) -> Column:
        begun = span["start"] >= state["end"]
        between = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(begun, F.concat(state["text"], between, F.lit(mask)))
            .otherwise(state["text"]).alias("text"))

    rebuilt = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), step,
        lambda state: F.concat(state["text"], F.substring(text, state["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
