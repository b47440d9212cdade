"""Token ids of texts through a cache of their words.

The tokenizer files this serves never merge across white space, so the ids of a text
are those of its words in order, and each distinct word is encoded once.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

#: Once so many distinct words are kept, the next texts start afresh.
CACHE_WORDS = 400_000


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class _Numbers(dict[str, int]):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordCache:
    """Ids of texts as little-endian unsigned 32-bit numbers.

    ``encode`` gives such bytes for each of a list of words. Words are what single
    spaces or line ends separate; other white space inside them is left to ``encode``.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[bytes]], limit: int = CACHE_WORDS):
        self._encode, self._limit = encode, limit
        self._numbers, self._known = _Numbers({"": 0}), [b""]

    def ids(self, texts: Sequence[str]) -> Iterator[bytes]:
        if len(self._known) > self._limit:
            self._numbers, self._known = _Numbers({"": 0}), [b""]
        # Only the numbers of all words are held together: the words take far more memory.
        number = self._numbers.__getitem__
        numbered = [array("i", list(map(number, _words(text)))) for text in texts]
        new = list(islice(self._numbers, len(self._known), None))
        self._known.extend(self._encode(new))
        del new
        find = self._known.__getitem__
        for numbers in numbered:
            yield b"".join(map(find, numbers))
