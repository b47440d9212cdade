"""SimHash near-duplicates, with candidates found by pigeonring filtering.

Two fingerprints within ``MAX_DISTANCE`` bits are linked. Cut into one more segment
than that, placed in a ring, some run of segments starts with an equal one and stays
within a proportional budget of differing bits at every length. The first segment and
half of the second (which may differ in one bit, so one of its halves is equal) make
the key that candidates meet on; the longer runs are tested before the whole distance.

Null texts count as empty. Texts without a word have fingerprint zero, which links like
any other. Equal fingerprints meet once, however many texts share them. Rows that
repeat an id are one document. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.components import components
from courtside.session import checkpointed

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), SEED)
                       for i in range(max(1, len(words) - size + 1))], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a bigint) of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            marks = pa.array([fingerprint(text, size) for text in texts(block)], pa.int64())
            yield pa.record_batch([block.column("doc_id"), marks], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _segments(parts: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, from the lowest bit on."""
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _low(width: int) -> Column:
    return F.lit((1 << width) - 1 if width < 63 else -1).cast("bigint")


def links(marks: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``first_id``, ``second_id`` of distinct fingerprints that are linked.

    ``marks`` has one row per ``fingerprint`` with its ``first_id``. Every pair comes
    at least once.
    """
    parts = max_distance + 1
    ring = _segments(parts)
    keys, budgets = [], []
    for start, (shift, width) in enumerate(ring):
        mark = F.col("fingerprint")
        turned = mark if not shift else F.shiftrightunsigned(mark, shift).bitwiseOR(
            F.shiftleft(mark, 64 - shift))
        next_width = ring[(start + 1) % parts][1]
        halves = ((width, next_width // 2), (width + next_width // 2, next_width - next_width // 2))
        for half, (low, bits) in enumerate(halves):
            keys.append(F.struct(
                F.lit(start).alias("start"), turned.alias("turned"),
                F.shiftleft(F.shiftleft(turned.bitwiseAND(_low(width)), bits).bitwiseOR(
                    F.shiftrightunsigned(turned, low).bitwiseAND(_low(bits))), 8)
                .bitwiseOR(F.lit(2 * start + half)).alias("key")))
        widths = [ring[(start + i) % parts][1] for i in range(parts)]
        budgets.append([sum(widths[:length]) for length in range(2, parts)])
    keyed = marks.select("first_id", F.explode(F.array(*keys)).alias("part")).select("first_id", "part.*")

    different = F.col("a.turned").bitwiseXOR(F.col("b.turned"))
    near = F.bit_count(different) <= max_distance
    for place in reversed(range(parts - 2)):
        masks = F.array(*(_low(budget[place]) for budget in budgets))
        allowed = (place + 2) * max_distance // parts
        near = (F.bit_count(different.bitwiseAND(masks[F.col("a.start")])) <= allowed) & near
    return (keyed.alias("a").join(keyed.alias("b"), (F.col("a.key") == F.col("b.key"))
                                  & (F.col("a.first_id") < F.col("b.first_id")) & near)
            .select(F.col("a.first_id").alias("first_id"), F.col("b.first_id").alias("second_id")))


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Links chain: a document's component holds all that it reaches. Rows with a null id
    get the component of their fingerprint, which is null if no id shares it.
    """
    marked = checkpointed(documents.sparkSession, fingerprints(documents, size))
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = components(links(marks.where("first_id is not null"), max_distance))
    placed = (marks.join(joined, F.col("first_id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return marked.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, size: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without those that are linked to one of a smaller id."""
    copies = (near_duplicates(documents, size, max_distance)
              .where("doc_id > component_id").select("doc_id").distinct())
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
