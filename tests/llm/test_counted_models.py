"""The language model, token alignment and hard negatives against plain versions of them.

The texts and vectors are made up for the test. They hold nulls, empty texts, ties, repeated
rows, white space of all kinds and columns that share names with results.
"""

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm import kneser_ney, residue_negatives, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
WORDS = "the river and stone under cold morning light walks slowly past an old mill".split()


def prose(seed, size):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[:3 + seed % 12]) for _ in range(size))


TEXTS = [None, "", " \n\t ", "The THE the", "É é", *(prose(seed, 5 + 20 * seed) for seed in range(12)), prose(5, 105),
         "a  b\n c d ", " two  spaces\n\nnew line", "unseen▁mark", "<|endoftext|> <s> 😀①", "x" * 3000,
         "word " * 4000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(at, text, "k", 1) for at, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-3:], "doc_id long, text string, key string, seen int").repartition(3)


def tokens(text):
    return (text or "").encode().lower().split() + [b""]


def plain_discounts(times):
    n1, n2, n3, n4 = (times[count] for count in range(1, 5))
    if not n1 or not n2 or not n3:
        return 0.5, 1.0, 1.5
    share = n1 / (n1 + 2 * n2)
    found = 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3
    return [min(max(value, 0.1), at) for at, value in enumerate(found, 1)]


class PlainModel:
    def __init__(self, texts):
        self.pairs, self.words = Counter(), Counter()
        for text in texts:
            self.pairs.update(zip([b" ", *tokens(text)], tokens(text)))
            self.words.update(tokens(text))
        self.before = Counter(right for _, right in self.pairs)
        self.following = defaultdict(list)
        for (left, _), seen in self.pairs.items():
            self.following[left].append(seen)
        self.of_pairs = plain_discounts(Counter(self.pairs.values()))
        self.of_words = plain_discounts(Counter(self.before.values()))

    def probability(self, left, right):
        def off(discounts, seen):
            return discounts[min(seen, 3) - 1] if seen else 0

        spare = sum(off(self.of_words, seen) for seen in self.before.values())
        alone = (max(self.before[right] - off(self.of_words, self.before[right]), 0)
                 + spare / (len(self.before) + 1)) / len(self.pairs)
        after = self.following.get(left)
        if not after:
            return alone
        seen = self.pairs[left, right]
        return (max(seen - off(self.of_pairs, seen), 0)
                + sum(off(self.of_pairs, other) for other in after) * alone) / sum(after)


def test_language_model_equals_a_plain_one(documents):
    learned = [text for at, text in enumerate(TEXTS + TEXTS[-3:]) if at % len(TEXTS) % 3]
    plain = PlainModel(learned)
    model = kneser_ney.fit(documents.where("doc_id % 3 != 0"))
    assert (model.tokens, model.distinct) == (sum(plain.words.values()), len(plain.words))
    rows = kneser_ney.score(documents, model).collect()
    assert sorted(row.doc_id for row in rows) == sorted([*range(len(TEXTS)), *range(len(TEXTS))[-3:]])
    for row in rows:
        words = tokens(TEXTS[row.doc_id])
        want = sum(math.log10(plain.probability(*pair)) for pair in zip([b" ", *words], words))
        base = sum(math.log10((plain.words[word] + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                   for word in words)
        assert row.score == pytest.approx(want, rel=1e-5, abs=1e-6) and row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known) == (len(words), sum(word in plain.words for word in words))


def test_probabilities_after_each_word_add_up_to_one():
    plain = PlainModel(TEXTS)
    for left in (b" ", b"the", b"word", b"never seen"):
        assert sum(plain.probability(left, right) for right in [*plain.words, b"never seen"]) == pytest.approx(1)


def test_scoring_many_texts_takes_little_memory(documents):
    model = kneser_ney.fit(documents)
    batch = pa.record_batch([pa.array(range(800)), pa.array([prose(1, 2000)] * 800)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        scored = sum(block.num_rows for block in kneser_ney.scored_blocks([batch], model))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored == 800 and most < 100e6


def test_language_model_of_an_empty_table(documents):
    model = kneser_ney.fit(documents.limit(0))
    assert {row.score for row in kneser_ney.score(documents, model).collect()} == {0.0}
    assert kneser_ney.score(documents.limit(0), model).count() == 0


def plain_alignment(texts):
    """Tokens, groups and links of each text by a walk over its bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    aligned = []
    for text in texts:
        whole = f" {text or ''}"
        first = a.encode(whole, add_special_tokens=False)
        assert ByteLevel().decode(first.tokens) == whole
        b_ids = b.encode(text or "")
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(b_bytes) != whole.encode():
            aligned.append(None)
            continue
        # A byte-level token has a character for each byte.
        a_of = [at for at, token in enumerate(first.tokens) for _ in token]
        b_of = [at for at, token in enumerate(b_bytes) for _ in token]
        groups, a_group, b_group = [], [], []
        for at, (i, j) in enumerate(zip(a_of, b_of)):
            last = at + 1 == len(a_of)
            a_ended, b_ended = last or a_of[at + 1] != i, last or b_of[at + 1] != j
            a_group += [str(first.ids[i])] * a_ended
            b_group += [str(b_ids[j])] * b_ended
            if a_ended and b_ended:
                groups.append(f"{','.join(a_group)}|{','.join(b_group)}")
                a_group, b_group = [], []
        links = [(first.ids[i], b_ids[j]) for i, j in dict.fromkeys(zip(a_of, b_of))]
        aligned.append((len(first.ids), len(b_ids), groups, links))
    return aligned


def test_alignment_equals_a_walk_over_bytes(documents):
    aligned = plain_alignment(TEXTS)
    rows = [*range(len(TEXTS)), *range(len(TEXTS))[-3:]]
    counts = Counter(link for at in rows if aligned[at] for link in aligned[at][3])
    most = Counter()
    for (_, b_id), seen in counts.items():
        most[b_id] = max(most[b_id], seen)
    want = []
    for at in rows:
        if not aligned[at]:
            want.append((at, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = aligned[at]
        want.append((at, n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[1]] for link in links),
                     sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    got = token_alignment.measure(documents, BYTE_LEVEL, PIECES)
    assert sorted(map(tuple, got.collect())) == want[:-6] + sorted(want[-6:])
    assert token_alignment.measure(documents.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_exact_products_of_large_and_small_numbers():
    rng = np.random.default_rng(1)
    for width, size in ((1, 5), (64, 300), (700, 10_000), (3, 2 ** 29), (0, 1)):
        left, right = (rng.integers(-size, size + 1, (4, width)).astype(float) for _ in range(2))
        want = left.astype(np.int64) @ right.astype(np.int64).T
        assert np.array_equal(residue_negatives.exact_products(left, right), want)


def test_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    rows = [(int(at), int(at % 3), rng.integers(-2, 6, 5).astype(float).tolist(), "r") for at in range(150)]
    rows += [(151, None, [1.0] * 5, "r"), (152, 1, None, "r"), (153, 1, [1.0, None], "r"), (None, 1, [1.0] * 5, "r"),
             (154, 1, [math.nan] * 5, "r"), (155, 1, [3.0, 3.0], "r"), (156, 2, [], "r"), *[rows[7]] * 40]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>, rank string").repartition(5)
    got = residue_negatives.mine(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, scale=2.0)

    usable = {at: (label, [2 * x for x in vector] + [0] * (5 - len(vector))) for at, label, vector, _ in rows
              if at is not None and label is not None and vector is not None
              and all(x is not None and math.isfinite(x) for x in vector)}
    want = set()
    for anchor in (at for at in usable if at % 10 == 0):
        label, vector = usable[anchor]
        scores = {at: int(np.dot(vector, other)) for at, (_, other) in usable.items()}
        order = sorted(scores, key=lambda at: (-scores[at], at))
        for positive in [at for at in order if usable[at][0] == label and at != anchor][:3]:
            hard = [at for at in order if usable[at][0] != label
                    and 30 * scores[positive] <= 100 * scores[at] <= 90 * scores[positive]]
            want |= {(anchor, positive, rank, at, scores[positive], scores[at])
                     for rank, at in enumerate(hard[:4], 1)}
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
    assert residue_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0
