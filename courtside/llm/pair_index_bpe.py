"""Byte-pair encoding with an index from each pair to its positions.

The new words of a whole block are encoded together. Every pair of neighbouring symbols
points to all its positions, and the merges that occur are applied in ascending rank: one
merge rewrites all positions of its pair and moves the pairs beside them to new lists.

Decoding joins the tokens as the tokenizer file's own decoder does. A null text counts as
empty: no ids, and an empty decoded text. Other columns may have any name.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from courtside.llm.blocks import text_blocks, texts
from courtside.llm.word_cache import WordCache


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else one from 256 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printing else next(others)) for byte in range(256)]


class PairIndexEncoder:
    """Encodes words by the merges of a byte-level tokenizer file, given as its content.

    Normalising follows the file through the tokenizer library and splitting uses the
    file's pattern; all merging happens here, on arrays that hold all words at once.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self._normalise = Tokenizer.from_str(content).normalizer.normalize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._parts = regex.compile(f"{pattern}| ")
        self._special = {token["content"]: np.array([token["id"]], "<u4").tobytes()
                         for token in spec["added_tokens"]}
        marks = "|".join(map(regex.escape, self._special))
        self._unusual = regex.compile(rf"({marks})|\p{{White_Space}}+")

        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self._inner = np.array([ids[symbol] for symbol in byte_symbols()], np.int32)
        self._last = np.array([ids[symbol + end] for symbol in byte_symbols()], np.int32)
        merges = np.array([(ids[left], ids[right], ids[left + right])
                           for left, right in spec["model"]["merges"]])
        self._size = len(ids)
        self._left, self._right, self._made = merges.T
        codes = self._left * self._size + self._right
        self._ranks = np.argsort(codes)
        self._codes = codes[self._ranks]

    def encode(self, words: Sequence[str]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit numbers."""
        if all(words) and not self._unusual.search("".join(words)):
            return self._encode_plain(words)
        pieces = {at: [piece for piece in self._unusual.split(word) if piece]
                  for at, word in enumerate(words) if not word or self._unusual.search(word)}
        plain = [word for at, word in enumerate(words) if at not in pieces]
        extra = [piece for at in pieces for piece in pieces[at] if piece not in self._special]
        encoded = self._encode_plain(plain + extra)
        ordinary, rest = iter(encoded[:len(plain)]), iter(encoded[len(plain):])
        return [b"".join(self._special.get(piece) or next(rest) for piece in pieces[at])
                if at in pieces else next(ordinary) for at in range(len(words))]

    def _encode_plain(self, words: Sequence[str]) -> list[bytes]:
        """``encode`` for words that are not empty and hold no space or special token."""
        if not words:
            return []
        data, symbols = self._merged((*self._split(words), " "))
        kept = symbols >= 0
        limits = np.cumsum(kept)[data == ord(" ")] * 4
        ids = symbols[kept].astype("<u4").tobytes()
        return [ids[low:high] for low, high in pairwise([0, *limits.tolist()])]

    def _split(self, words: Sequence[str]) -> list[str]:
        """The normalised parts of all words, with a space between those of two words."""
        joined = " ".join(words)
        if "Σ" in joined or not unicodedata.is_normalized("NFC", joined):
            joined = self._normalise(joined)   # Python alone lowers a final sigma by context
        else:
            joined = joined.lower()
        return self._parts.findall(joined)

    def _merged(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the parts, one to a line, and the symbols left there by all merges."""
        data = np.frombuffer("\n".join(parts).encode(), dtype=np.uint8)
        ends = np.append(data[1:] == ord("\n"), False)
        symbols = np.where(ends, self._last[data], self._inner[data])
        symbols[(data == ord("\n")) | (data == ord(" "))] = -1
        self._merge(symbols)
        return data, symbols

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or -1 without one."""
        codes = left.astype(np.int64)
        codes *= self._size
        codes += right
        codes[(left < 0) | (right < 0)] = -1
        at = np.searchsorted(self._codes, codes)
        np.minimum(at, len(self._codes) - 1, out=at)
        return np.where(self._codes[at] == codes, self._ranks[at], -1)

    def _merge(self, symbols: np.ndarray) -> None:
        """Apply all merges in place; a symbol merged into its left neighbour becomes -2.

        The last symbol must be a separator.
        """
        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(places: np.ndarray, ranks: np.ndarray) -> None:
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, low, high in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(places[low:high])

        following = np.arange(1, len(symbols) + 1, dtype=np.int32)
        previous = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        add(np.arange(len(symbols) - 1, dtype=np.int32), self._rank(symbols[:-1], symbols[1:]))
        while active:
            rank = heapq.heappop(active)
            places = np.concatenate(index.pop(rank))
            left, right = self._left[rank], self._right[rank]
            places = places[symbols[places] == left]   # others changed since they were listed
            places = places[symbols[following[places]] == right]
            if left == right:
                places = _apart(np.unique(places), following)
            after = following[places]
            symbols[places], symbols[after] = self._made[rank], -2
            beyond = following[after]
            following[places], previous[beyond] = beyond, places
            before = previous[places]
            both = np.concatenate((before[before >= 0], places))
            add(both, self._rank(symbols[both], symbols[following[both]]))


def _apart(places: np.ndarray, following: np.ndarray) -> np.ndarray:
    """``places`` from the left, without those that start inside the one before."""
    kept, taken = [], -1
    for place, after in zip(places.tolist(), following[places].tolist()):
        if place != taken:
            kept.append(place)
            taken = after
    return np.array(kept, dtype=np.int64)


def encode(documents: DataFrame, tokenizer: str | os.PathLike) -> DataFrame:
    """``doc_id`` and the ``ids`` of every document's whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(PairIndexEncoder(shared.value).encode)
        for block in text_blocks(batches):
            ids = list(cache.ids(texts(block)))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.record_batch([block.column("doc_id"),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                                  ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | os.PathLike) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``ids``, special tokens included."""
    spec = json.loads(Path(tokenizer).read_text(encoding="utf-8"))
    if spec["decoder"] is not None:
        raise ValueError("only tokenizer files without a decoder are supported: tokens joined by spaces")
    tokens = {number: token for token, number in spec["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                block = batch.slice(start, 500)
                decoded = [" ".join(map(find, ids)) for ids in block.column("ids").to_pylist()]
                yield pa.record_batch([*block.columns, pa.array(decoded, pa.string())],
                                      [*block.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
