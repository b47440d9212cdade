"""Which tokens of two tokenizers cover the same bytes, counted over a whole collection.

Texts are shuffled whole, so each distinct one is cut into tokens and aligned once, however
many copies it has. Links between tokens count once for every copy. The measures that depend on
the counts are joined back to the ids of the documents.

Neither tokenizer joins what a single space parts, so a text is aligned in the stretches between
such spaces, and each distinct stretch once per block. Spark stores the blocks, counts all links,
and reads the blocks again with the counts.

Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no
tokens. Rows that repeat an id are measured one by one. Very long texts are aligned whole. An
empty table gives no rows. Other columns may have any name.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.mapped_table import new_table
from courtside.llm.pair_index_bpe import byte_symbols
from courtside.session import checkpointed, run_path

#: Stretches whose alignment a task keeps, and the most copied texts that are joined by themselves.
KEPT_STRETCHES, COPIED_TEXTS = 100_000, 1_000
#: A text is cut at these spaces.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: Stretches in a text for the tokenizers, joined by the spaces that were between them, and how
#: many such texts they get at a time.
JOINED, JOINED_AT_ONCE = 500, 20
#: Bytes of text whose alignment is a row.
BLOCK_BYTES = 4_000_000
#: Numbers of A and B tokens and of groups, the groups as text, and the links. A link is its A
#: id times 2 ** 32 plus its B id.
Aligned = tuple[int, int, int, str, np.ndarray]
#: An odd number, by which keys are multiplied to spread them over 64 bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = ("digests array<string>, copies array<bigint>, groups_sha256 array<string>, "
         + "".join(f"{name} array<bigint>, " for name in MEASURES)
         + "stretches array<int>, text_ends array<bigint>, links array<bigint>, link_ends array<bigint>")


class Aligner:
    """Aligns stretches of text by a byte-level tokenizer file (A) and a piece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self._a.encode_special_tokens = True
        values = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self._a_bytes = [bytes(values[symbol] for symbol in self._a.id_to_token(number)
                               if symbol in values) for number in range(self._a.get_vocab_size())]
        self._b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(number)
                         else piece.replace("▁", " ").encode()
                         for number, piece in ((number, self._b.id_to_piece(number))
                                               for number in range(self._b.get_piece_size()))]
        self._a_sizes, self._b_sizes = (np.array([*map(len, tokens)]) for tokens in (self._a_bytes, self._b_bytes))
        most = max(len(self._a_bytes), len(self._b_bytes))
        self._written = [f"{number}{mark}" for mark in ",|;" for number in range(most)]
        self._lengths = np.array([*map(len, self._written)])
        self._most = most

    def align(self, stretches: list[str]) -> list[Aligned | None]:
        """The tokens of each stretch, with a space before it; None where bytes differ."""
        # White space at an end would change how the next stretch is cut.
        plain = [at for at, stretch in enumerate(stretches) if stretch == stretch.strip()]
        odd = [[at] for at, stretch in enumerate(stretches) if stretch != stretch.strip()]
        parts = [plain[start:start + JOINED] for start in range(0, len(plain), JOINED)] + odd
        found: list[Aligned | None] = [None] * len(stretches)
        while parts:
            now, parts = parts[:JOINED_AT_ONCE], parts[JOINED_AT_ONCE:]
            joined = [" ".join([stretches[at] for at in part]) for part in now]
            a_parts = self._a.encode_batch_fast([f" {text}" for text in joined], add_special_tokens=False)
            b_parts, failed = self._b.encode(joined, num_threads=1), []
            for part, text, encoded, b_ids in zip(now, joined, a_parts, b_parts):
                a_ids, whole = encoded.ids, f" {text}".encode()
                if (b"".join(map(self._a_bytes.__getitem__, a_ids)) == whole
                        == b"".join(map(self._b_bytes.__getitem__, b_ids))):
                    ends = np.cumsum([len(stretches[at].encode()) + 1 for at in part])
                    for at, result in zip(part, self._linked(np.array(a_ids), np.array(b_ids), ends)):
                        found[at] = result
                elif len(part) > 1:
                    middle = len(part) // 2
                    failed += [part[:middle], part[middle:]]
            parts = failed + parts
        return found

    def _linked(self, a_ids: np.ndarray, b_ids: np.ndarray, ends: np.ndarray) -> Iterator[Aligned]:
        """The alignment of joined stretches that end at the bytes ``ends``."""
        a_ends, b_ends = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        first = np.searchsorted(b_ends, a_ends - self._a_sizes[a_ids], side="right")
        beyond = np.searchsorted(b_ends - self._b_sizes[b_ids], a_ends)
        overlaps = beyond - first
        a_of_link = np.repeat(np.arange(len(a_ids)), overlaps)
        b_of_link = np.arange(len(a_of_link)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
        links = (a_ids[a_of_link].astype(np.int64) << 32) + b_ids[b_of_link]

        # Groups as text: A ids, a bar, B ids, a semicolon.
        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group = np.concatenate((2 * np.searchsorted(group_ends, a_ends), 2 * np.searchsorted(group_ends, b_ends) + 1))
        order = np.argsort(group, kind="stable")
        ids, group = np.concatenate((a_ids, b_ids))[order], group[order]
        last = np.diff(group, append=-1) != 0
        ids += self._most * np.where(last, 1 + group % 2, 0)
        text = "".join(map(self._written.__getitem__, ids.tolist()))
        a_cuts, b_cuts = np.searchsorted(a_ends, ends, "right"), np.searchsorted(b_ends, ends, "right")
        group_cuts = np.searchsorted(group_ends, ends, "right")
        link_cuts = np.cumsum(overlaps)[a_cuts - 1]
        text_cuts = np.cumsum(self._lengths[ids])[a_cuts + b_cuts - 1]
        cuts = np.stack((a_cuts, b_cuts, group_cuts, link_cuts, text_cuts), axis=1)
        before = [0] * 5
        for cut in cuts.tolist():
            yield (cut[0] - before[0], cut[1] - before[1], cut[2] - before[2],
                   text[before[4]:cut[4]], links[before[3]:cut[3]])
            before = cut


class _Places(dict):
    """Numbers the keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


def _aligned_blocks(distinct: DataFrame, byte_level: str | os.PathLike, pieces: str | os.PathLike) -> DataFrame:
    """A row for each block of texts, with the measures of each and the links of its stretches."""
    files = distinct.sparkSession.sparkContext.broadcast(
        (Path(byte_level).read_text(encoding="utf-8"), Path(pieces).read_bytes()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs the tasks side by side; threads cost memory
        aligner, known = Aligner(*files.value), {}
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            places = _Places()
            cut = [[*map(places.__getitem__, _BETWEEN.split(text))] if text else [] for text in texts(block)]
            if len(known) > KEPT_STRETCHES:
                known = {}
            new = [stretch for stretch in places if stretch not in known]
            known.update(zip(new, aligner.align(new)))
            found = [known[stretch] for stretch in places]
            failed = {place for place, result in enumerate(found) if result is None}
            if failed:
                cut = [[] if not failed.isdisjoint(text) else text for text in cut]
            found = [result or (0, 0, 0, "", np.array([], np.int64)) for result in found]
            written = [result[3] for result in found]
            digests = [hashlib.sha256("".join(map(written.__getitem__, text))[:-1].encode()).hexdigest()
                       if text else "" for text in cut]
            stretches = np.fromiter(chain.from_iterable(cut), np.int32)
            ends = np.cumsum([len(text) for text in cut])
            links = [result[4] for result in found]
            numbers = np.array([(*result[:3], len(result[4])) for result in found], np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_pylist([{
                "digests": block.column("digest").to_pylist(), "copies": block.column("copies").to_numpy(),
                "groups_sha256": digests,
                **{name: _totals(numbers[stretches, at], ends) for at, name in enumerate(MEASURES)},
                "stretches": stretches, "text_ends": ends, "links": np.concatenate([*links, np.array([], np.int64)]),
                "link_ends": np.cumsum([len(part) for part in links], dtype=np.int64)}], schema)

    spark = distinct.sparkSession
    schema = pa.schema([(part.split()[0], pa.list_({"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}[
        part.split("<")[1][:-1]])) for part in BLOCK.split(", ")])
    path = run_path(spark, f"aligned_texts-{uuid.uuid4().hex}")
    distinct.mapInArrow(run, BLOCK).write.parquet(path)
    return spark.read.parquet(path)


def _totals(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of ``values`` up to each end from the one before."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends)).astype(np.int64)])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: batch.column(name)[at].values.to_numpy(zero_copy_only=False) for name in batch.schema.names}


def _count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        copies = np.repeat(row["copies"], np.diff(row["text_ends"], prepend=0))
        times = np.zeros(len(row["link_ends"]), np.int64)
        np.add.at(times, row["stretches"], copies)
        links, places = np.unique(row["links"], return_inverse=True)
        seen = np.zeros(len(links), np.int64)
        np.add.at(seen, places, np.repeat(times, np.diff(row["link_ends"], prepend=0)))
        yield pa.record_batch([_key(links).view(np.int64), links & 0xFFFFFFFF, seen], ["key", "b", "seen"])


def _key(links: np.ndarray) -> np.ndarray:
    return links.astype(np.uint64) * _SPREAD


def measure(documents: DataFrame, byte_level: str | os.PathLike, pieces: str | os.PathLike) -> DataFrame:
    """How each text's tokens in A (``byte_level``) and B (``pieces``) overlap, by ``doc_id``.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` that end at the same byte; ``groups_sha256``
    is a digest of their ids. ``n_links`` pairs of tokens overlap. ``count_sum`` adds up how
    often the collection links each such pair of ids, and ``n_best`` links are as common as
    any of their B id.
    """
    spark = documents.sparkSession
    marked = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    distinct = marked.groupBy("text").agg(F.count("*").alias("copies"))
    blocks = _aligned_blocks(distinct.select("text", "copies", F.sha2("text", 256).alias("digest")),
                             byte_level, pieces)

    seen = (blocks.select("copies", "text_ends", "stretches", "links", "link_ends")
            .mapInArrow(_count_links, "key long, b long, seen long")
            .groupBy("key", "b").agg(F.sum("seen").alias("seen")))
    # A B id has at most as many links as A has ids.
    best = F.col("seen") == F.max("seen").over(Window.partitionBy("b"))
    counts = new_table(documents, "link_counts", {"seen": "<i8", "best": "<i8"})
    counts.write(counts.deal(seen.select("key", "seen", best.cast("long").alias("best")))).count()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = counts.find(_key(row["links"]))
            sums = [_totals(_totals(found[name], row["link_ends"])[row["stretches"]], row["text_ends"])
                    for name in ("best", "seen")]
            yield pa.record_batch([pa.array(row[name]) for name in carried] + sums,
                                  ["digest", *carried[1:], "n_best", "count_sum"])

    carried = ["digests", "copies", "groups_sha256", *MEASURES]
    measures = checkpointed(spark, blocks.select(*carried, "stretches", "text_ends", "links", "link_ends").mapInArrow(
        run, "digest string, copies long, groups_sha256 string, "
        + "".join(f"{name} long, " for name in MEASURES) + "n_best long, count_sum long"))

    # The most copied texts may hold most documents, so these are joined without a shuffle.
    ids = marked.select("doc_id", F.sha2("text", 256).alias("digest"))
    copied = F.broadcast(measures.orderBy(F.desc("copies"), "digest").limit(COPIED_TEXTS))
    others = ids.join(copied, "digest", "left_anti").join(measures, "digest")
    return ids.join(copied, "digest").unionByName(others).select(
        "doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")
