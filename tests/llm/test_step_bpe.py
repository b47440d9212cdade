"""Encoding one merge at a time in each of many short parts."""

from __future__ import annotations

import os
import random
from pathlib import Path

from courtside.llm.pair_index_bpe import PairIndexEncoder
from courtside.llm.step_bpe import SHORT, StepEncoder

TOKENIZER = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


def made_up_words(count: int, lengths: tuple[int, ...], seed: int = 5) -> list[str]:
    """Words made up for these tests."""
    draw = random.Random(seed)
    return ["".join(draw.choices("aaeeiottnnrsßéΣ漢T.,'1", k=draw.choice(lengths))) for _ in range(count)]


def test_ids_are_those_of_the_pair_index():
    words = made_up_words(2000, (1, 2, 3, 8, SHORT - 1, SHORT, SHORT + 1, 200))
    words += ["a" * length for length in range(1, 2 * SHORT)]
    content = TOKENIZER.read_text(encoding="utf-8")
    known = StepEncoder(content, limit=500)
    expected = PairIndexEncoder(content).encode(words)
    assert known.encode(words) == expected
    assert known.encode(words[:100]) == expected[:100]


def test_new_words_of_known_parts_are_not_merged_again(monkeypatch):
    content = TOKENIZER.read_text(encoding="utf-8")
    encoder, signed = StepEncoder(content), ["(Winner,", "TEAMS).", "winner's"]
    encoder.encode(["winner", "teams", "(", ",", ").", "it's"])
    expected = PairIndexEncoder(content).encode(signed)
    monkeypatch.setattr(encoder, "_merge", None)
    assert encoder.encode(signed) == expected
