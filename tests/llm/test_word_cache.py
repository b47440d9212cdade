"""Memory that looking up the words of many texts takes."""

from __future__ import annotations

import tracemalloc

from courtside.llm.word_cache import WordCache


def test_texts_are_not_held_as_words_all_at_once():
    texts = ["the quick brown fox\njumps over the lazy dog " * 100] * 500
    cache = WordCache(lambda words: [word.encode() for word in words])
    tracemalloc.start()
    try:
        ids = sum(map(len, cache.ids(texts)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids == sum(len(text.replace("\n", "").replace(" ", "")) for text in texts)
    assert peak < 2_000_000
